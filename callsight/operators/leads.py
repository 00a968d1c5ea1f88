"""Renewal leads over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions import timeofday as tod
from callsight.operators.calls import attempt_order, current_calls
from callsight.operators.daily import contact_label


def lead_contact_cohorts(current: DataFrame) -> DataFrame:
    """Per dealer and week of first call: how many leads were reached by how many days later.

    Every lead adds a member to day 0 of its cohort, and a contact to the day on
    which it was reached. Only these sums, at most one row per cohort and day,
    are put in order.
    """
    leads = current.where(F.col("assignment_id").isNotNull()).groupBy("dealer_id", "assignment_id").agg(
        F.min("call_date").alias("first_date"), F.min(F.when(contact_label(), F.col("call_date"))).alias("reached_on"))
    day = F.date_diff("reached_on", "first_date")
    entry = lambda day, members, reached: F.struct(day.alias("day"), members.alias("members"), reached.alias("reached"))
    entries = F.when(day > 0, F.array(entry(F.lit(0), F.lit(1), F.lit(0)), entry(day, F.lit(0), F.lit(1)))).otherwise(
        F.array(entry(F.lit(0), F.lit(1), day.isNotNull().cast("int"))))
    days = (leads.select("dealer_id", F.to_date(F.date_trunc("week", "first_date")).alias("cohort_week"), F.inline(entries))
            .groupBy("dealer_id", "cohort_week", "day").agg(F.sum("members").alias("members"), F.sum("reached").alias("reached")))
    cohort = Window.partitionBy("dealer_id", "cohort_week")
    so_far = F.sum("reached").over(cohort.orderBy("day"))
    size = F.sum("members").over(cohort)
    return days.select("dealer_id", "cohort_week", "day", size.alias("leads"), "reached",
                       so_far.alias("reached_so_far"), (so_far / size).alias("share"))


def lead_retry_outcomes(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Per dealer, outcome of the previous call and days since then: how often the next call reached the customer."""
    retries = attempt_order(current, "call_date", "disposition_id").where(F.col("before").isNotNull())
    outcomes = retries.groupBy("dealer_id", F.col("before.disposition_id").alias("disposition_id"),
                               F.date_diff("call_date", "before.call_date").alias("days_waited")).agg(
        F.count(F.lit(1)).alias("retries"), F.count_if(contact_label()).alias("reached"))
    return outcomes.join(codes.select("disposition_id", "label"), "disposition_id", "left").select(
        "dealer_id", "disposition_id", "days_waited", "label", "retries", "reached",
        (F.col("reached") / F.col("retries")).alias("share"))


def next_day_call_lists(calls: DataFrame, codes: DataFrame, run_date: dt.date) -> DataFrame:
    """Leads whose customer was not reached by the end of ``run_date``, for the agent who called last.

    Only records that had arrived by then count, so a list can be made again later.
    """
    midnight = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
    known = current_calls(calls.where((F.col("call_date") <= F.lit(run_date)) & (
        F.col("updated_at") < F.lit(midnight).cast("timestamp_ntz"))))
    secs = F.coalesce(tod.seconds_of_day(F.col("call_time")), F.lit(tod.DAY_SECONDS))
    leads = known.where(F.col("assignment_id").isNotNull()).groupBy("dealer_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("call_date").alias("first_date"), F.max("call_date").alias("last_date"),
        F.count_if(contact_label()).alias("contacts"),
        F.max_by(F.struct("agent", "disposition_id"), F.struct("call_date", secs, "call_id")).alias("last"))
    return (leads.where(F.col("contacts") == 0).withColumn("disposition_id", F.col("last.disposition_id"))
            .join(codes.select("disposition_id", F.col("label").alias("last_outcome")), "disposition_id", "left")
            .select("dealer_id", "assignment_id", F.col("last.agent").alias("agent"), "attempts", "first_date", "last_date",
                    "last_outcome"))
