"""Jobs over the call records: each reads the stored tables under ``base``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.operators import activity, agents, calls as call_ops, config, daily, deliveries, ingest, leads, quality
from callsight.schemas import CALL_COLUMNS, CALL_HISTORY
from callsight.session import new_output_dir
from callsight.sources.tables import (read_brands, read_calls, read_codes, read_config,
                                      read_dealers, read_pages)


def latest_call_date(calls: DataFrame) -> Column:
    """The last call day present, as a scalar subquery (no round trip through the driver)."""
    return calls.agg(F.max("call_date")).scalar()


def agent_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per dealer, day and agent: the activity report's table with its order."""
    return activity.agent_activity(read_calls(spark, base), read_brands(spark, base))


def calls_for_date(spark: SparkSession, base: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One day's call records with all their columns; the last call day by default."""
    calls = read_calls(spark, base)
    return call_ops.calls_for_date(calls, as_of if as_of is not None else latest_call_date(calls))


def call_time_parse(spark: SparkSession, base: str) -> DataFrame:
    return call_ops.call_time_parse(read_calls(spark, base))


def contact_code_flag(spark: SparkSession, base: str) -> DataFrame:
    return call_ops.contact_code_flag(read_calls(spark, base))


def calls_with_brand(spark: SparkSession, base: str) -> DataFrame:
    return call_ops.calls_with_brand(read_calls(spark, base), read_brands(spark, base))


def agent_call_counts(spark: SparkSession, base: str) -> DataFrame:
    return activity.agent_call_counts(read_calls(spark, base))


def agent_unique_contacts(spark: SparkSession, base: str) -> DataFrame:
    return activity.agent_unique_contacts(read_calls(spark, base))


def agent_first_last_call(spark: SparkSession, base: str) -> DataFrame:
    return activity.agent_first_last_call(read_calls(spark, base))


def agent_contact_rate(spark: SparkSession, base: str) -> DataFrame:
    return activity.agent_contact_rate(read_calls(spark, base), read_brands(spark, base))


def agent_activity_order(spark: SparkSession, base: str) -> DataFrame:
    return activity.agent_activity_order(read_calls(spark, base))


def agent_activity_case_insensitive(spark: SparkSession, base: str) -> DataFrame:
    return activity.agent_activity_case_insensitive(read_calls(spark, base), read_brands(spark, base))


def agent_activity_by_brand(spark: SparkSession, base: str) -> DataFrame:
    return activity.agent_activity_by_brand(read_calls(spark, base), read_brands(spark, base))


def dealer_daily_call_summary(spark: SparkSession, base: str) -> DataFrame:
    return daily.dealer_daily_call_summary(read_calls(spark, base))


def brand_daily_calls(spark: SparkSession, base: str) -> DataFrame:
    return daily.brand_daily_calls(read_calls(spark, base), read_brands(spark, base))


def hourly_call_volume(spark: SparkSession, base: str) -> DataFrame:
    return daily.hourly_call_volume(read_calls(spark, base))


def disposition_code_mix(spark: SparkSession, base: str) -> DataFrame:
    return daily.disposition_code_mix(read_calls(spark, base), read_codes(spark, base))


def contact_label_code_disagreement(spark: SparkSession, base: str) -> DataFrame:
    return daily.contact_label_code_disagreement(read_calls(spark, base))


def call_time_quality(spark: SparkSession, base: str) -> DataFrame:
    return daily.call_time_quality(read_calls(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return daily.late_arrivals(read_calls(spark, base))


def report_restatement(spark: SparkSession, base: str, build_hour: int = 20) -> DataFrame:
    return daily.report_restatement(read_calls(spark, base), build_hour)


def repeated_call_ids(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_call_ids(read_calls(spark, base))


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_references(read_calls(spark, base), read_pages(spark, base),
                                     read_config(spark, base), read_dealers(spark, base),
                                     read_codes(spark, base))


def duplicate_brand_models(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_brand_models(read_brands(spark, base), read_calls(spark, base))


def unmatched_models(spark: SparkSession, base: str) -> DataFrame:
    return quality.unmatched_models(read_calls(spark, base), read_brands(spark, base))


def agent_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return quality.agent_name_variants(read_calls(spark, base))


def recipient_address_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.recipient_address_check(read_config(spark, base))


def current_calls(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every call (latest version per call_id), computed in one pass."""
    return call_ops.current_calls(read_calls(spark, base))


def calls_upsert(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge all delivered versions into the current-state table and read it back."""
    path = table_path or new_output_dir(spark, "calls_current")
    ingest.upsert_calls(spark, read_calls(spark, base), path)
    return ingest.read_current_calls(spark, path)


def calls_ingest(spark: SparkSession, base: str, table_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Load the delivered records into the date-partitioned call table and read it back."""
    path = table_path or new_output_dir(spark, "calls")
    qpath = quarantine_path or new_output_dir(spark, "calls_quarantine")
    ingest.ingest_calls(spark, read_calls(spark, base), path, qpath)
    return spark.read.schema(CALL_HISTORY).parquet(path).select(*CALL_COLUMNS)


def assignment_attempts(spark: SparkSession, base: str) -> DataFrame:
    return daily.assignment_attempts(call_ops.current_calls(read_calls(spark, base)))


def agent_weekly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per dealer, week and agent: calls, contacts, distinct leads and contact rate."""
    return activity.agent_weekly_activity(read_calls(spark, base), read_brands(spark, base))


def agent_work_stretches(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of steady calling per agent and day, with the pauses between them."""
    return agents.agent_work_stretches(current_calls(spark, base))


def lead_contact_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Share of each week's new leads that was reached, day by day."""
    return leads.lead_contact_cohorts(current_calls(spark, base))


def delivery_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of days for which a switched-on report got no source data."""
    return deliveries.delivery_gaps(config.report_config_current(read_config(spark, base)),
                                    read_calls(spark, base), read_pages(spark, base))


def agent_contact_index(spark: SparkSession, base: str) -> DataFrame:
    """Each agent's contacts against those expected from the hours and attempts they called at."""
    return agents.agent_contact_index(current_calls(spark, base))


def lead_retry_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How often another call reaches a lead's customer, by the last outcome and the days waited."""
    return leads.lead_retry_outcomes(current_calls(spark, base), read_codes(spark, base))


def next_day_call_lists(spark: SparkSession, base: str, run_date: dt.date | str | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Write each agent's leads to call after ``run_date``, by default the last call day, and read them back.

    The lists of a date have a folder of their own, with one folder per dealer.
    Running a date again replaces that folder as a whole, so a dealer whose
    leads have all been reached since keeps no old list.
    """
    calls = read_calls(spark, base)
    day = run_date if run_date is not None else calls.agg(F.max("call_date")).first()[0]
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    lists = leads.next_day_call_lists(calls, read_codes(spark, base), day or dt.date.today())
    path = f"{(out_root or new_output_dir(spark, 'call-lists')).rstrip('/')}/run_date={day}"
    (lists.hint("rebalance", "dealer_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("dealer_id").parquet(path))
    return spark.read.schema(lists.schema).parquet(path).select(*lists.columns)
