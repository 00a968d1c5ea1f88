"""Approximate counts and quantiles, heavy models and the audit sample.

The sketches are Spark's own: HyperLogLog++ (``approx_count_distinct``) and the
Greenwald-Khanna quantile summary (``percentile_approx``). Both are mergeable
aggregate buffers, so they run with map-side partial aggregation and one hot
dealer or agent never needs its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions import timeofday as tod

DAY_KEYS = ["dealer_id", "call_date"]


def approx_unique_contacts(calls: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per agent and day, the distinct renewal leads reached with a contact, estimated."""
    contact = F.col("disposition") == "Contacts"
    return calls.groupBy(*DAY_KEYS, "agent").agg(
        F.approx_count_distinct(F.when(contact, F.col("assignment_id")), rsd)
        .alias("est_unique_contacts"))


def approx_distinct_leads(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct leads per dealer over the whole input (day NULL) and per dealer and day.

    Both levels come from one grouping-sets aggregate, so the input is read and
    shuffled once.
    """
    agg = (calls.groupingSets([["dealer_id"], ["dealer_id", "call_date"]], "dealer_id", "call_date")
           .agg(F.count(F.lit(1)).alias("calls"),
                F.approx_count_distinct("assignment_id", rsd).alias("est_leads")))
    return agg.select("dealer_id", F.col("call_date").alias("day"), "calls", "est_leads")


def approx_call_time_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile time of day (seconds after midnight) per dealer and day."""
    secs = tod.seconds_of_day(F.col("call_time"))
    agg = (calls.select(*DAY_KEYS, secs.alias("secs")).where(F.col("secs").isNotNull())
           .groupBy(*DAY_KEYS)
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("secs", [0.1, 0.5, 0.9], accuracy).alias("_q")))
    return agg.select(*DAY_KEYS, "n", *[F.col("_q")[i].cast("int").alias(name)
                                        for i, name in enumerate(["p10", "p50", "p90"])])


def approx_heavy_models(calls: DataFrame, share: float = 0.05) -> DataFrame:
    """Per dealer, the models making up at least ``share`` of its calls.

    The (dealer, model) key space is small, so an exact partial-aggregated
    count is cheaper than a frequency sketch and its estimate has no error.
    """
    counts = calls.groupBy("dealer_id", "model").agg(F.count(F.lit(1)).alias("est_calls"))
    total = F.sum("est_calls").over(Window.partitionBy("dealer_id"))
    return (counts.withColumn("_total", total)
            .where(F.col("est_calls") >= F.lit(share) * F.col("_total"))
            .select("dealer_id", "model", "est_calls"))


def call_audit_sample(current: DataFrame, seed: int = 42, per_group: int = 3) -> DataFrame:
    """Up to ``per_group`` calls per agent and day, each subset equally likely.

    Every call gets a pseudo-random key from a hash of the seed and its id; the
    calls with the smallest keys form the sample, which is a uniform subset and
    the same for the same seed. The ``row_number() <= k`` filter is planned as a
    group limit before the shuffle, so a busy agent sends at most ``k`` rows per
    partition across the network.
    """
    key = F.xxhash64(F.lit(seed), F.col("call_id"))
    w = Window.partitionBy("dealer_id", "call_date", "agent").orderBy(key, F.col("call_id"))
    return (current.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_group)
            .select("call_id", "dealer_id", "call_date", "agent", "call_time", "disposition",
                    "disposition_id", "assignment_id"))
