"""Catalogue of the jobs by name, for the command line and the test suite."""

from __future__ import annotations

from callsight.plans import calls, pages

JOBS = {
    "agent_activity": calls.agent_activity,
    "calls_for_date": calls.calls_for_date,
    "call_time_parse": calls.call_time_parse,
    "contact_code_flag": calls.contact_code_flag,
    "calls_with_brand": calls.calls_with_brand,
    "agent_call_counts": calls.agent_call_counts,
    "agent_unique_contacts": calls.agent_unique_contacts,
    "agent_first_last_call": calls.agent_first_last_call,
    "agent_contact_rate": calls.agent_contact_rate,
    "agent_activity_order": calls.agent_activity_order,
    "agent_activity_case_insensitive": calls.agent_activity_case_insensitive,
    "agent_activity_by_brand": calls.agent_activity_by_brand,
    "duplicate_brand_models": calls.duplicate_brand_models,
    "unmatched_models": calls.unmatched_models,
    "dealer_daily_call_summary": calls.dealer_daily_call_summary,
    "brand_daily_calls": calls.brand_daily_calls,
    "disposition_code_mix": calls.disposition_code_mix,
    "contact_label_code_disagreement": calls.contact_label_code_disagreement,
    "call_time_quality": calls.call_time_quality,
    "agent_name_variants": calls.agent_name_variants,
    "orphan_references": calls.orphan_references,
    "scorecard_header_drift": pages.scorecard_header_drift,
    "html_table_headers": pages.html_table_headers,
    "html_table_cells": pages.html_table_cells,
    "html_scorecard": pages.html_scorecard,
    "page_data_avail": pages.page_data_avail,
    "scorecard_measures_typed": pages.scorecard_measures_typed,
    "scorecard_bad_cells": pages.scorecard_bad_cells,
    "rejected_pages": pages.rejected_pages,
    "scorecard_kpis": pages.scorecard_kpis,
    "insurance_top_agents": pages.insurance_top_agents,
    "insurance_bottom_agents": pages.insurance_bottom_agents,
    "recipient_address_check": calls.recipient_address_check,
    "hourly_call_volume": calls.hourly_call_volume,
    "assignment_attempts": calls.assignment_attempts,
    "repeated_call_ids": calls.repeated_call_ids,
    "late_arrivals": calls.late_arrivals,
    "calls_ingest": calls.calls_ingest,
    "calls_upsert": calls.calls_upsert,
    "pages_ingest": pages.pages_ingest,
    "report_restatement": calls.report_restatement,
    "service_top_agents": pages.service_top_agents,
    "service_bottom_agents": pages.service_bottom_agents,
    "scorecard_history": pages.scorecard_history,
    "kpi_day_over_day": pages.kpi_day_over_day,
    "top_bottom_overlap": pages.top_bottom_overlap,
    "agent_period_fresh_ranking": pages.agent_period_fresh_ranking,
    "top_agent_streaks": pages.top_agent_streaks,
    "data_avail_vs_calls": pages.data_avail_vs_calls,
    "activity_scorecard_reconciliation": pages.activity_scorecard_reconciliation,
    "page_refresh_changes": pages.page_refresh_changes,
    "scorecard_total_check": pages.scorecard_total_check,
    "agent_weekly_activity": calls.agent_weekly_activity,
    "agent_work_stretches": calls.agent_work_stretches,
    "lead_contact_cohorts": calls.lead_contact_cohorts,
    "delivery_gaps": calls.delivery_gaps,
    "agent_contact_index": calls.agent_contact_index,
    "lead_retry_outcomes": calls.lead_retry_outcomes,
    "next_day_call_lists": calls.next_day_call_lists,
    "agent_month_appraisal": pages.agent_month_appraisal,
}
