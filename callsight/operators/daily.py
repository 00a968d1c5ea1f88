"""Dealer- and day-level summaries of call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions import timeofday as tod
from callsight.functions.numbers import EXCLUDED_CODES, code_counts, percent_text
from callsight.functions.text import WHITESPACE_RUN
from callsight.operators.calls import calls_with_brand

DAY_KEYS = ["dealer_id", "call_date"]


def contact_label():
    """True when the disposition label is exactly 'Contacts'."""
    return F.col("disposition") == "Contacts"


def dealer_daily_call_summary(calls: DataFrame, excluded=EXCLUDED_CODES) -> DataFrame:
    """Per dealer and day: volume, agents, initiated calls, contacts and contact rate."""
    agg = calls.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("call_id").alias("call_ids"),
        F.count_distinct("agent").alias("agents"),
        F.count_if(F.col("initiation") == "initiated").alias("initiated_calls"),
        F.count_if(contact_label()).alias("contacts"),
        F.count_distinct(F.when(contact_label(), F.col("assignment_id"))).alias("unique_contacts"),
        F.sum(code_counts(F.col("disposition_id"), excluded)).alias("_num"),
        F.count("call_id").alias("_den"),
    )
    return agg.select(*DAY_KEYS, "calls", "call_ids", "agents", "initiated_calls", "contacts",
                      "unique_contacts", percent_text(F.col("_num"), F.col("_den")).alias("contact_pct"))


def brand_daily_calls(calls: DataFrame, brands: DataFrame) -> DataFrame:
    """Per brand and day over brand-joined calls (NULL brand one group)."""
    joined = calls_with_brand(calls.select("dealer_id", "call_date", "model", "disposition"), brands)
    return joined.groupBy("brand", "call_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(contact_label()).alias("contacts"),
        F.count_distinct("dealer_id").alias("dealers"),
    )


def hourly_call_volume(calls: DataFrame) -> DataFrame:
    """Per dealer, day and parsed hour: calls and contact-labelled calls."""
    hour = tod.hour_of_day(F.col("call_time"))
    return (calls.select(*DAY_KEYS, hour.alias("hour"), "disposition")
            .where(F.col("hour").isNotNull())
            .groupBy(*DAY_KEYS, "hour")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(contact_label()).alias("contacts")))


def disposition_code_mix(calls: DataFrame, codes: DataFrame, excluded=EXCLUDED_CODES) -> DataFrame:
    """How each dealer's calls spread over disposition codes."""
    counts = calls.groupBy("dealer_id", "disposition_id").agg(F.count(F.lit(1)).alias("calls"))
    dims = (codes.select("disposition_id", "label", "primary_disposition"))
    out = counts.join(dims, "disposition_id", "left")
    dealer_total = F.sum("calls").over(Window.partitionBy("dealer_id"))
    excluded_flag = F.when(F.col("disposition_id").isNotNull(),
                           F.col("disposition_id").isin(list(excluded)))
    return out.select("dealer_id", "disposition_id", "label", "primary_disposition",
                      excluded_flag.alias("excluded"), "calls",
                      (F.col("calls") / dealer_total).alias("share"))


def contact_label_code_disagreement(calls: DataFrame, excluded=EXCLUDED_CODES) -> DataFrame:
    """Cross-count of the label-based and the code-based contact definitions."""
    has_code = F.col("disposition_id").isNotNull()
    code = has_code & ~F.col("disposition_id").isin(list(excluded))
    label = F.coalesce(contact_label(), F.lit(False))
    return calls.groupBy(*DAY_KEYS).agg(
        F.count_if(has_code & label & code).alias("both"),
        F.count_if(has_code & label & ~code).alias("label_only"),
        F.count_if(has_code & ~label & code).alias("code_only"),
        F.count_if(has_code & ~label & ~code).alias("neither"),
        F.count_if(~has_code).alias("null_code"),
    )


def call_time_quality(calls: DataFrame) -> DataFrame:
    """Per dealer and day, records by the state of their text time."""
    t = F.col("call_time")
    blank = t.isNotNull() & (F.regexp_replace(t, WHITESPACE_RUN, "") == "")
    parsable = tod.is_parsable(t)
    return calls.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_time"),
        F.count_if(blank).alias("blank"),
        F.count_if(parsable).alias("parsable"),
        F.count_if(parsable & t.rlike(r"^[0-9]:")).alias("one_digit_hour"),
        F.count_if(t.isNotNull() & ~blank & ~parsable).alias("unparsable"),
    )


def late_arrivals(calls: DataFrame) -> DataFrame:
    """Per dealer, records by how many days after the call day they arrived."""
    days_late = F.datediff(F.to_date("updated_at"), F.col("call_date"))
    counts = calls.groupBy("dealer_id", days_late.alias("days_late")).agg(
        F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("dealer_id"))
    return counts.select("dealer_id", "days_late", "rows", share.alias("share"))


def report_restatement(calls: DataFrame, build_hour: int = 20) -> DataFrame:
    """Dealer-days whose records changed after that day's activity report was built."""
    built_at = F.to_timestamp_ntz(F.col("call_date")) + F.make_interval(hours=F.lit(build_hour))
    return (calls.where(F.col("updated_at") > built_at)
            .groupBy(*DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("updated_at").alias("last_update")))


def assignment_attempts(current: DataFrame) -> DataFrame:
    """Per renewal lead: calls, first and last day, and the attempt that first reached the customer.

    Calls are ordered by call_date, parsed call_time (NULL last), then call_id.
    Rather than sorting every lead's calls in one task, the first contact's
    order key is found with an aggregate and its attempt number is the count of
    calls at or before it, so a lead with very many calls never skews one task.
    """
    secs = tod.seconds_of_day(F.col("call_time"))
    keyed = (current.where(F.col("assignment_id").isNotNull())
             .select("dealer_id", "assignment_id", "call_date", "disposition",
                     F.struct(F.col("call_date"), secs.isNull().alias("no_time"), secs.alias("secs"),
                              F.col("call_id")).alias("ord")))
    per_lead = keyed.groupBy("dealer_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("call_date").alias("first_date"),
        F.max("call_date").alias("last_date"),
        F.min(F.when(contact_label(), F.col("ord"))).alias("_first_contact_ord"),
    )
    reached = per_lead.where(F.col("_first_contact_ord").isNotNull()).select(
        "dealer_id", "assignment_id", "_first_contact_ord")
    positions = (keyed.join(reached, ["dealer_id", "assignment_id"])
                 .where(F.col("ord") <= F.col("_first_contact_ord"))
                 .groupBy("dealer_id", "assignment_id")
                 .agg(F.count(F.lit(1)).cast("int").alias("first_contact")))
    return (per_lead.drop("_first_contact_ord")
            .join(positions, ["dealer_id", "assignment_id"], "left")
            .select("dealer_id", "assignment_id", "attempts", "first_date", "last_date",
                    "first_contact"))
