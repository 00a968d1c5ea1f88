"""Physical plan checks: filters reach the scan, dimensions are broadcast,
no Python runs where built-in expressions suffice, per-page work has no shuffle."""

from __future__ import annotations

import datetime as dt

from callsight.operators import activity, calls as call_ops, extract, scorecard
from callsight.sources.tables import read_brands, read_calls, read_pages
from reference_rows import scale_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_is_pushed_and_brands_broadcast(spark):
    base = scale_dir("sf0.001")
    calls = call_ops.calls_for_date(read_calls(spark, base), dt.date(2026, 9, 15))
    df = activity.agent_activity(calls, read_brands(spark, base))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(call_date), EqualTo(call_date,2026-09-15)]" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    base = scale_dir("sf0.001")
    df = activity.agent_unique_contacts(read_calls(spark, base))
    text = plan(df)
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "assignment_id" in read_schema and "model" not in read_schema and "updated_at" not in read_schema


def test_page_work_needs_no_shuffle_before_the_latest_capture(spark):
    base = scale_dir("sf0.001")
    tables = extract.page_tables(read_pages(spark, base))
    cells = plan(extract.html_table_cells(tables))
    # Only the round-robin spread of a small scan may appear; no keyed shuffle.
    assert "hashpartitioning" not in cells
    # Filters on extracted fields stay above the extraction, not in the scan.
    scan = [line for line in cells.split("\n") if "FileScan" in line][0]
    assert "RLIKE" not in scan and "regexp" not in scan
    kpis = scorecard.scorecard_kpis(tables)
    assert plan(kpis).count("hashpartitioning") <= 1
