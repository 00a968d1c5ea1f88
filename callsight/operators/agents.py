"""How agents work: stretches of calling within a day, effort beside bookings per month, and a fair contact index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions import timeofday as tod
from callsight.functions.numbers import whole_sum
from callsight.functions.text import name_key
from callsight.operators.calls import attempt_order
from callsight.operators.daily import contact_label

# Name keys of scorecard rows that sum up other rows, and of rows without a name.
NOT_AGENTS = ["total", ""]


def with_name_keys(rows: DataFrame) -> DataFrame:
    """Rows that name an agent, with ``name_key``.

    Names are normalised once per distinct spelling and joined back, so the
    Python step does not see every row.
    """
    names = rows.select("agent").where(F.col("agent").isNotNull()).distinct()
    return rows.join(names.select("agent", name_key(F.col("agent")).alias("name_key")), "agent")


def agent_work_stretches(current: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """Per dealer, day and agent: stretches of calls with no pause longer than ``pause_minutes``.

    Calls are first counted per second of the day. So however many calls an agent
    has, at most 86,400 rows of one day meet in a task to be put in order.
    """
    timed = current.withColumn("secs", tod.seconds_of_day(F.col("call_time"))).where(F.col("secs").isNotNull())
    agent_day = ["dealer_id", "call_date", "name_key"]
    seconds = with_name_keys(timed.select("dealer_id", "call_date", "agent", "secs")).groupBy(*agent_day, "secs").agg(
        F.count(F.lit(1)).alias("calls"))
    in_order = Window.partitionBy(*agent_day).orderBy("secs")
    before = F.lag("secs").over(in_order)
    begins = (before.isNull() | (F.col("secs") - before > 60 * pause_minutes)).cast("int")
    numbered = seconds.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(in_order).cast("int"))
    stretches = numbered.groupBy(*agent_day, "stretch").agg(
        F.min("secs").alias("start"), F.max("secs").alias("end"), F.sum("calls").alias("calls"))
    idle = F.col("start") - F.lag("end").over(Window.partitionBy(*agent_day).orderBy("stretch"))
    return stretches.select(*agent_day, "stretch", tod.format_24h(F.col("start")).alias("start_time"),
                            tod.format_24h(F.col("end")).alias("end_time"), "calls", idle.cast("bigint").alias("idle_seconds"))


def agent_month_appraisal(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per dealer, month and agent: calls, days, contacts and leads beside the bookings on both scorecards."""
    agent_month = ["dealer_id", "month", "name_key"]
    month = lambda day: F.trunc(day, "month").alias("month")
    effort = (with_name_keys(current).where(~F.col("name_key").isin(NOT_AGENTS))
              .groupBy("dealer_id", month("call_date"), "name_key").agg(
                  F.bit_count(F.bit_or(F.expr("shiftleft(1L, dayofmonth(call_date))"))).alias("days_worked"),
                  F.count(F.lit(1)).alias("calls"), F.count_if(contact_label()).alias("contacts"),
                  F.count_distinct(F.when(contact_label(), F.col("assignment_id"))).alias("leads_reached")))
    on_board = lambda board: whole_sum(F.when(F.col("board") == board, F.col("fresh"))).alias(f"{board}_bookings")
    bookings = (with_name_keys(history).where(~F.col("name_key").isin(NOT_AGENTS))
                .groupBy("dealer_id", month("report_date"), "name_key").agg(on_board("insurance"), on_board("service")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("days_worked", "calls", "contacts", "leads_reached")]
    per_lead = F.when(F.col("leads_reached") > 0, F.col("insurance_bookings") / F.col("leads_reached"))
    return effort.join(bookings, agent_month, "full_outer").select(
        *agent_month, *counts, "insurance_bookings", "service_bookings", per_lead.alias("bookings_per_lead"))


def agent_contact_index(current: DataFrame) -> DataFrame:
    """Per dealer and agent: contacts against those expected from when and whom the agent called.

    A call's situation is its hour and its attempt number within the lead;
    unparsable times share one hour, and calls without a lead one number. An
    agent expects, for each call, the share of contacts that all the dealer's
    agents had in that situation. Calls without an agent's name still count as
    attempts, but not in the shares.
    """
    columns = ["dealer_id", "agent", "call_time", "disposition"]
    attempts = attempt_order(current.select(*columns, "assignment_id", "call_date", "call_id")).select(*columns, "attempt")
    without_lead = current.where(F.col("assignment_id").isNull()).select(*columns, F.lit(0).alias("attempt"))
    hour = F.coalesce(tod.hour_of_day(F.col("call_time")), F.lit(-1))
    situation = ["dealer_id", "hour", "attempt"]
    # Counted per spelling first: names are then normalised, and joined to their situation, as counts only.
    counts = (attempts.unionByName(without_lead).where(F.col("agent").isNotNull())
              .groupBy("dealer_id", "agent", hour.alias("hour"), "attempt")
              .agg(F.count(F.lit(1)).alias("calls"), F.count_if(contact_label()).alias("contacts")))
    named = with_name_keys(counts).where(F.col("name_key") != "")
    shares = named.groupBy(*situation).agg((F.sum("contacts") / F.sum("calls")).alias("contact_share"))
    index = named.join(shares, situation).groupBy("dealer_id", "name_key").agg(
        F.sum("calls").alias("calls"), F.sum("contacts").alias("contacts"),
        F.sum(F.col("calls") * F.col("contact_share")).alias("expected"))
    return index.withColumn("contact_index", F.when(F.col("expected") > 0, F.col("contacts") / F.col("expected")))
