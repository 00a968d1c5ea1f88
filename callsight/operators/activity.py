"""Per-agent daily activity: counts, unique contacts, first and last call,
code-based contact rate and the report order.

All measures are built-in aggregates, computed in one ``groupBy`` with map-side
partial aggregation; the only extra exchange is the one Spark adds for the exact
distinct count of renewal leads. Every aggregate buffer is numeric (brand as a
rank, the report order as an order key), so Spark plans hash aggregates rather
than sorting all rows by agent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions import timeofday as tod
from callsight.functions.numbers import EXCLUDED_CODES, code_counts, percent_text
from callsight.operators.calls import calls_with_brand

DAY_KEYS = ["dealer_id", "call_date"]


def _eq(col: str, value: str, case_sensitive: bool) -> Column:
    if case_sensitive:
        return F.col(col) == F.lit(value)
    return F.lower(F.col(col)) == F.lit(value.lower())


def _measures(case_sensitive: bool = True, excluded=EXCLUDED_CODES,
              with_order: bool = False) -> list[Column]:
    contact = _eq("disposition", "Contacts", case_sensitive)
    secs = tod.seconds_of_day(F.col("call_time"))
    order = []
    if with_order:
        packed, other = tod.first_text_marks(F.col("call_time"))
        order = [F.min(packed).alias("_min_packed"), F.min(other).alias("_min_other")]
    return order + [
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(_eq("initiation", "initiated", case_sensitive)).alias("initiated_calls"),
        F.count_distinct(F.when(contact, F.col("assignment_id"))).alias("unique_contacts"),
        F.count_if(contact).alias("contacts"),
        F.sum(code_counts(F.col("disposition_id"), excluded)).alias("numerator"),
        F.count("call_id").alias("denominator"),
        F.min(secs).alias("_first_secs"),
        F.max(secs).alias("_last_secs"),
    ]


def brand_ranks(brands: DataFrame) -> DataFrame:
    """Each distinct brand with its rank in code-point order (1 = smallest).

    Aggregating the rank instead of the text keeps the per-agent aggregate a
    hash aggregate; the rank maps back to the brand through this small table.
    """
    distinct = brands.where(F.col("brand").isNotNull()).select("brand").distinct()
    return distinct.withColumn("brand_rank", F.dense_rank().over(Window.orderBy("brand")))


def _order_within_day(df: DataFrame, keys: list[str]) -> DataFrame:
    """Report position: by the parsed smallest raw time text, NULL first, then agent."""
    w = Window.partitionBy(*keys).orderBy(F.col("sort_time").asc_nulls_first(),
                                          F.col("agent").asc_nulls_first())
    return df.withColumn("position", F.row_number().over(w))


def agent_activity(calls: DataFrame, brands: DataFrame, keys: list[str] | None = None,
                   case_sensitive: bool = True, excluded=EXCLUDED_CODES) -> DataFrame:
    """The activity report's table: one row per agent and report key.

    ``keys`` defaults to dealer and call date, so one job builds every dealer's
    report for every day in the input.
    """
    keys = DAY_KEYS if keys is None else keys
    ranks = brand_ranks(brands)
    joined = calls_with_brand(calls,
                              brands.join(ranks, "brand", "left"),
                              case_sensitive)
    agg = joined.groupBy(*keys, "agent").agg(F.min("brand_rank").alias("_brand_rank"),
                                             *_measures(case_sensitive, excluded, with_order=True))
    agg = agg.join(ranks.withColumnRenamed("brand_rank", "_brand_rank"),
                   "_brand_rank", "left")
    sort_secs = tod.first_text_seconds(F.col("_min_packed"), F.col("_min_other"))
    agg = agg.withColumn("sort_time", tod.format_24h(sort_secs))
    out = _order_within_day(agg, keys)
    return out.select(
        *keys, "position", "brand", "agent",
        tod.format_12h(F.col("_first_secs")).alias("first_call"),
        tod.format_12h(F.col("_last_secs")).alias("last_call"),
        "total_calls", "initiated_calls", "unique_contacts", "contacts",
        percent_text(F.col("numerator"), F.col("denominator")).alias("contact_pct"),
    )


def agent_activity_case_insensitive(calls: DataFrame, brands: DataFrame,
                                    excluded=EXCLUDED_CODES) -> DataFrame:
    """Activity as a case-blind database collation computes it.

    The model join, the agent grouping and the two label tests ignore letter
    case (Unicode lower-casing); spaces and Unicode form still matter.
    """
    ranks = brand_ranks(brands)
    joined = calls_with_brand(calls,
                              brands.join(ranks, "brand", "left"),
                              case_sensitive=False)
    agg = (joined.withColumn("agent_key", F.lower("agent"))
           .groupBy(*DAY_KEYS, "agent_key")
           .agg(F.min("brand_rank").alias("_brand_rank"), *_measures(False, excluded)))
    agg = agg.join(ranks.withColumnRenamed("brand_rank", "_brand_rank"),
                   "_brand_rank", "left")
    return agg.select(*DAY_KEYS, "agent_key", "brand", "total_calls", "initiated_calls",
                      "unique_contacts", "contacts",
                      percent_text(F.col("numerator"), F.col("denominator")).alias("contact_pct"))


def agent_activity_by_brand(calls: DataFrame, brands: DataFrame,
                            excluded=EXCLUDED_CODES) -> DataFrame:
    """Activity split by brand: an agent selling several brands gets a row per brand."""
    joined = calls_with_brand(calls, brands)
    agg = joined.groupBy(*DAY_KEYS, "brand", "agent").agg(*_measures(True, excluded))
    return agg.select(*DAY_KEYS, "brand", "agent", "total_calls", "initiated_calls",
                      "unique_contacts", "contacts",
                      percent_text(F.col("numerator"), F.col("denominator")).alias("contact_pct"))


def agent_call_counts(calls: DataFrame) -> DataFrame:
    """Row counts per agent and day without the brand join."""
    return calls.groupBy(*DAY_KEYS, "agent").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("initiation") == "initiated").alias("initiated_calls"),
        F.count_if(F.col("disposition") == "Contacts").alias("contacts"),
        F.count("call_id").alias("with_call_id"),
    )


def agent_unique_contacts(calls: DataFrame) -> DataFrame:
    """Distinct renewal leads reached with a contact, per agent and day."""
    contact = F.col("disposition") == "Contacts"
    return calls.groupBy(*DAY_KEYS, "agent").agg(
        F.count_distinct(F.when(contact, F.col("assignment_id"))).alias("unique_contacts"))


def agent_first_last_call(calls: DataFrame) -> DataFrame:
    """Earliest and latest valid time of day per agent and day."""
    timed = calls.select(*DAY_KEYS, "agent", tod.seconds_of_day(F.col("call_time")).alias("_s"))
    agg = timed.groupBy(*DAY_KEYS, "agent").agg(F.min("_s").alias("_f"), F.max("_s").alias("_l"))
    return agg.select(*DAY_KEYS, "agent",
                      tod.format_24h(F.col("_f")).alias("first_time"),
                      tod.format_24h(F.col("_l")).alias("last_time"),
                      tod.format_12h(F.col("_f")).alias("first_label"),
                      tod.format_12h(F.col("_l")).alias("last_label"))


def agent_contact_rate(calls: DataFrame, brands: DataFrame, excluded=EXCLUDED_CODES) -> DataFrame:
    """Code-based contact rate over calls with an id, on brand-joined rows."""
    joined = calls_with_brand(calls, brands)
    agg = joined.groupBy(*DAY_KEYS, "agent").agg(
        F.sum(code_counts(F.col("disposition_id"), excluded)).alias("numerator"),
        F.count("call_id").alias("denominator"))
    return agg.withColumn("contact_pct", percent_text(F.col("numerator"), F.col("denominator")))


def agent_activity_order(calls: DataFrame) -> DataFrame:
    """Report order of agents within a dealer and day, from the smallest raw time text."""
    agg = calls.groupBy(*DAY_KEYS, "agent").agg(F.min("call_time").alias("min_text"))
    agg = agg.withColumn("sort_time", tod.format_24h(tod.seconds_of_day(F.col("min_text"))))
    return _order_within_day(agg, DAY_KEYS).select(*DAY_KEYS, "agent", "min_text",
                                                   "sort_time", "position")


def agent_weekly_activity(calls: DataFrame, brands: DataFrame, excluded=EXCLUDED_CODES) -> DataFrame:
    """Per dealer, week (starting Monday) and agent: the activity measures over the week.

    Distinct leads are counted over the whole week, not summed over days, and
    the contact rate is recomputed from the week's counts.
    """
    week = F.date_trunc("week", F.col("call_date")).cast("date").alias("week_start")
    joined = calls_with_brand(calls, brands).withColumn("week_start", week)
    agg = joined.groupBy("dealer_id", "week_start", "agent").agg(
        F.count_distinct("call_date").alias("days"), *_measures(True, excluded))
    return agg.select("dealer_id", "week_start", "agent", "days", "total_calls", "initiated_calls",
                      "unique_contacts", "contacts",
                      percent_text(F.col("numerator"), F.col("denominator")).alias("contact_pct"))
