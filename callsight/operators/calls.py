"""Row-level operators on call records: selection, parsing, flags, brand join,
current state and exact-repeat removal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions import timeofday as tod
from callsight.functions.numbers import EXCLUDED_CODES, code_counts
from callsight.operators.tables import stored
from callsight.schemas import CALL_COLUMNS


def calls_for_date(calls: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """Every call record dated ``as_of``, repeats kept, however late it arrived.

    A plain predicate on ``call_date``: it reaches the Parquet scan as a pushed
    filter, and prunes partitions when the call table is partitioned by date.
    """
    day = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return calls.where(F.col("call_date") == day).select(*CALL_COLUMNS)


def call_time_parse(calls: DataFrame) -> DataFrame:
    """Each record's text time as a 24-hour time and a 12-hour label."""
    secs = tod.seconds_of_day(F.col("call_time"))
    return calls.select(
        "call_id", "dealer_id", "call_time",
        tod.is_parsable(F.col("call_time")).alias("parsable"),
        tod.format_24h(secs).alias("time_24"),
        tod.format_12h(secs).alias("label"),
    )


def contact_code_flag(calls: DataFrame, excluded=EXCLUDED_CODES) -> DataFrame:
    """1 for records whose disposition code counts toward the contact rate."""
    return calls.select("call_id", "dealer_id", "disposition_id",
                        code_counts(F.col("disposition_id"), excluded).alias("contact_flag"))


def calls_with_brand(calls: DataFrame, brands: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """Attach every brand listed for the call's model; unmatched calls keep one row.

    A model listed twice doubles its calls, as a plain left join does. Spark
    broadcasts the brand list while its size in bytes allows, and then does not
    shuffle the call table.
    """
    carried = [c for c in brands.columns if c != "model"]
    if case_sensitive:
        dim = brands.select(F.col("model").alias("_dim_model"), *carried)
        on = calls["model"] == F.col("_dim_model")
    else:
        dim = brands.select(F.lower("model").alias("_dim_model"), *carried)
        on = F.lower(calls["model"]) == F.col("_dim_model")
    dim = dim.where(F.col("_dim_model").isNotNull())
    return calls.join(dim, on, "left").drop("_dim_model")


def _greatest_version(cols: list[str]) -> Column:
    """Struct ordering: updated_at first, then the other columns in table order.

    Struct comparison puts NULL below any value and compares text by code point,
    which is exactly the tie rule for two versions with the same updated_at.
    """
    ordered = ["updated_at"] + [c for c in cols if c != "updated_at"]
    return F.max(F.struct(*[F.col(c) for c in ordered])).alias("_v")


def current_calls(calls: DataFrame) -> DataFrame:
    """Current state: one row per non-NULL call_id, holding its greatest version.

    A ``max`` over a struct is a plain hash aggregate with map-side partial
    aggregation, so a call_id repeated many times never gathers its rows in one
    task, and the result does not depend on arrival order or batch splitting.
    """
    rest = [c for c in CALL_COLUMNS if c != "call_id"]
    latest = (calls.where(F.col("call_id").isNotNull())
              .groupBy("call_id")
              .agg(_greatest_version(rest)))
    return latest.select("call_id", *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*CALL_COLUMNS)


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Each distinct record once (NULLs compare equal), all eleven columns."""
    return calls.select(*CALL_COLUMNS).dropDuplicates()


def attempt_order(calls: DataFrame, *before: str) -> DataFrame:
    """``calls`` of renewal leads with their ``attempt`` number within the lead.

    Calls are ordered by call_date, then parsed call_time (NULL last), then
    call_id. ``before`` names columns wanted from the lead's previous call, given
    as the struct ``before``, NULL for its first call. Calls without a lead are
    left out.

    The rows are sorted over all tasks and stored with the number of their part.
    A lead with very many calls then spans several parts of about equal size,
    each numbered on its own. Only a part's first lead can have begun in an
    earlier part, so what has to be carried over is at most one row per part.
    """
    lead = ["dealer_id", "assignment_id"]
    secs = F.coalesce(tod.seconds_of_day(F.col("call_time")), F.lit(tod.DAY_SECONDS))
    order = ["call_date", "_secs", "call_id"]
    rows = calls.where(F.col("assignment_id").isNotNull()).withColumn("_secs", secs)
    parts = stored(rows.repartitionByRange(*lead, *order).withColumn("_part", F.spark_partition_id()), "calls-by-lead")

    previous = F.struct(*[F.col(c) for c in before or ("call_id",)])
    in_lead = Window.partitionBy(*lead).orderBy("_part")
    carried = (parts.groupBy(*lead, "_part").agg(F.count(F.lit(1)).alias("_n"), F.max_by(previous, F.struct(*order)).alias("_last"))
               .select(*lead, "_part", F.sum("_n").over(in_lead.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
                       F.lag("_last").over(in_lead).alias("_carried"))
               .where(F.col("_earlier") > 0))
    in_part = Window.partitionBy("_part", *lead).orderBy(*order)
    numbered = (parts.withColumn("attempt", F.row_number().over(in_part)).withColumn("before", F.lag(previous).over(in_part))
                .join(F.broadcast(carried), [*lead, "_part"], "left"))
    return numbered.select(*calls.columns, (F.col("attempt") + F.coalesce("_earlier", F.lit(0))).alias("attempt"),
                           *([F.coalesce("before", "_carried").alias("before")] if before else []))
