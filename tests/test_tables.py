"""Stored tables: ingest, current-state merge, export files and reruns."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from callsight.operators import calls as call_ops, ingest, pages_store
from callsight.schemas import CALL_COLUMNS, CALL_HISTORY
from callsight.sources.tables import read_calls, read_pages
from reference_rows import assert_same_rows, scale_dir

BASE = "sf0.001"


def rows(df):
    return [tuple(r) for r in df.select(*CALL_COLUMNS).collect()]


def test_ingest_quarantines_collapses_and_is_idempotent(spark, tmp_dir):
    raw = read_calls(spark, scale_dir(BASE))
    extra = spark.createDataFrame([
        (None, 5, "x", dt.date(2026, 9, 1), "1:00:00", "m", "initiated", "Contacts", 1, 1,
         dt.datetime(2026, 9, 1, 1)),
        (99, None, "x", dt.date(2026, 9, 1), "1:00:00", "m", "initiated", "Contacts", 1, 1,
         dt.datetime(2026, 9, 1, 1)),
    ], CALL_HISTORY)
    delivery = raw.unionByName(extra)
    table, quarantine = os.path.join(tmp_dir, "calls"), os.path.join(tmp_dir, "q")
    ingest.ingest_calls(spark, delivery, table, quarantine)
    first = spark.read.schema(CALL_HISTORY).parquet(table)
    expected = raw.where(F.col("call_id").isNotNull()).distinct()
    assert_same_rows(rows(first), rows(expected))
    reasons = {r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {"missing_key", "null_call_id"}
    ingest.ingest_calls(spark, delivery, table, quarantine)
    assert_same_rows(rows(spark.read.schema(CALL_HISTORY).parquet(table)), rows(expected))
    assert spark.read.parquet(quarantine).count() == spark.read.parquet(quarantine).distinct().count()


def test_upsert_is_order_free_and_idempotent(spark, tmp_dir):
    calls = read_calls(spark, scale_dir(BASE))
    expected = call_ops.current_calls(calls)
    parts = calls.randomSplit([0.3, 0.3, 0.4], seed=3)
    path = os.path.join(tmp_dir, "current")
    for part in reversed(parts):
        ingest.upsert_calls(spark, part, path)
    ingest.upsert_calls(spark, parts[0], path)
    assert_same_rows(rows(ingest.read_current_calls(spark, path)), rows(expected))
    before = set(os.listdir(path))
    ingest.compact_calls(spark, path)
    ingest.upsert_calls(spark, parts[1], path)
    assert_same_rows(rows(ingest.read_current_calls(spark, path)), rows(expected))
    # Earlier folders stay as they are; the snapshot stands for them.
    assert {os.path.basename(f) for f in ingest.superseded_folders(spark, path)} == before
    assert len(os.listdir(path)) == len(before) + 2


def test_pages_ingest_keeps_latest_capture(spark, tmp_dir):
    pages = read_pages(spark, scale_dir("sf0.01"))
    root = os.path.join(tmp_dir, "pages")
    ingest_twice = [pages.where(F.col("page_id") % 2 == 0), pages.where(F.col("page_id") % 2 == 1), pages]
    for batch in ingest_twice:
        pages_store.ingest_pages(spark, batch, root)
    got = pages_store.current_summary(spark, root)
    keys = pages.groupBy("dealer_id", "board", "report_date").agg(
        F.count(F.lit(1)).alias("captures"), F.max(F.struct("captured_at", "page_id")).alias("m"))
    expected = keys.select("dealer_id", "board", "report_date", F.col("m.page_id"), F.col("m.captured_at"),
                           "captures", (F.to_date("m.captured_at") > F.col("report_date")).alias("late"))
    assert_same_rows(got.collect(), expected.collect())
