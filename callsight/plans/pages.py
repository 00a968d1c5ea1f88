"""Jobs over the saved dashboard pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.operators import agents, calls as call_ops, extract, pages_store, scorecard
from callsight.session import new_output_dir
from callsight.sources.tables import read_calls, read_pages


def page_tables(spark: SparkSession, base: str, board: str | None = None, from_date: dt.date | str | None = None,
                to_date: dt.date | str | None = None) -> DataFrame:
    """Extracted tables of the saved pages; board and dates are filtered before any page is parsed."""
    pages = read_pages(spark, base)
    if board is not None:
        pages = pages.where(F.col("board") == board)
    if from_date is not None:
        pages = pages.where(F.col("report_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        pages = pages.where(F.col("report_date") <= F.lit(to_date).cast("date"))
    return extract.page_tables(pages)


def html_table_headers(spark: SparkSession, base: str) -> DataFrame:
    return extract.html_table_headers(page_tables(spark, base))


def html_table_cells(spark: SparkSession, base: str) -> DataFrame:
    return extract.html_table_cells(page_tables(spark, base))


def page_data_avail(spark: SparkSession, base: str) -> DataFrame:
    return extract.page_data_avail(page_tables(spark, base))


def rejected_pages(spark: SparkSession, base: str) -> DataFrame:
    return extract.rejected_pages(page_tables(spark, base))


def html_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return extract.html_scorecard(page_tables(spark, base))


def scorecard_measures_typed(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.scorecard_measures_typed(scorecard.scorecard_rows(page_tables(spark, base)))


def scorecard_bad_cells(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.scorecard_bad_cells(scorecard.scorecard_rows(page_tables(spark, base)))


def scorecard_kpis(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.scorecard_kpis(page_tables(spark, base, "insurance"))


def _ranking(spark: SparkSession, base: str, board: str, which: str) -> DataFrame:
    ranked = scorecard.ranked_pages(page_tables(spark, base, board), board)
    metric = "fresh_appt" if board == "insurance" else "fresh_bookings"
    return scorecard.ranking_rows(ranked, which, metric)


def insurance_top_agents(spark: SparkSession, base: str) -> DataFrame:
    return _ranking(spark, base, "insurance", "top")


def insurance_bottom_agents(spark: SparkSession, base: str) -> DataFrame:
    return _ranking(spark, base, "insurance", "bottom")


def service_top_agents(spark: SparkSession, base: str) -> DataFrame:
    return _ranking(spark, base, "service", "top")


def service_bottom_agents(spark: SparkSession, base: str) -> DataFrame:
    return _ranking(spark, base, "service", "bottom")


def top_bottom_overlap(spark: SparkSession, base: str) -> DataFrame:
    latest = extract.current_pages(page_tables(spark, base))
    return scorecard.top_bottom_overlap(scorecard.ranked_pages(latest, "insurance", latest=False)).unionByName(
        scorecard.top_bottom_overlap(scorecard.ranked_pages(latest, "service", latest=False)))


def scorecard_history(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.scorecard_history(page_tables(spark, base))


def scorecard_header_drift(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.scorecard_header_drift(page_tables(spark, base))


def data_avail_vs_calls(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.data_avail_vs_calls(page_tables(spark, base))


def page_refresh_changes(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.page_refresh_changes(page_tables(spark, base))


def kpi_day_over_day(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.kpi_day_over_day(scorecard_kpis(spark, base))


def agent_period_fresh_ranking(spark: SparkSession, base: str, from_date: dt.date | str | None = None,
                               to_date: dt.date | str | None = None) -> DataFrame:
    """Ten agents per dealer with the most fresh bookings; the whole period by default."""
    history = scorecard.scorecard_history(page_tables(spark, base, "insurance", from_date, to_date))
    return scorecard.agent_period_fresh_ranking(history, from_date, to_date)


def top_agent_streaks(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.top_agent_streaks(insurance_top_agents(spark, base))


def activity_scorecard_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return scorecard.activity_scorecard_reconciliation(read_calls(spark, base),
                                                       scorecard_history(spark, base))


def pages_ingest(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Load every capture and keep the current capture per dealer, board and day."""
    root = store_path or new_output_dir(spark, "pages")
    pages_store.ingest_pages(spark, read_pages(spark, base), root)
    return pages_store.current_summary(spark, root)


def scorecard_total_check(spark: SparkSession, base: str) -> DataFrame:
    """Column sums of each latest accepted scorecard against its own Total row."""
    return scorecard.scorecard_total_check(page_tables(spark, base))


def agent_month_appraisal(spark: SparkSession, base: str) -> DataFrame:
    """Calling effort per agent and month beside the bookings on both scorecards."""
    return agents.agent_month_appraisal(call_ops.current_calls(read_calls(spark, base)), scorecard_history(spark, base))
