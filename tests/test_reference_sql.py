"""Every job that has reference SQL returns exactly the rows of that SQL.

The SQL restates each result as join-then-group over the raw tables, so it
checks the jobs' pre-aggregation, NULL handling and exact rounding
independently.  Runs on the sf0.01 tables and on the small table set with
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from adpulse.plans import analytics, cleaning, integrity, journeys, maintenance, outcomes, quality, refresh, targeting
from helpers import rows, same_rows, sql_rows
from conftest import data_dir

JOBS = {
    analytics: [
        "campaign_performance", "ad_performance", "user_engagement", "kpi_totals", "kpi_event_mix",
        "kpi_overall_ctr", "kpi_platform_engagement", "top_campaigns_by_impressions", "top_campaigns_by_clicks",
        "campaign_cost_metrics", "segment_by_country", "segment_by_age_group", "churned_users",
        "daily_campaign_performance", "platform_type_matrix", "campaign_weekly_trend", "dim_user", "dim_campaign", "dim_ad", "fact_ad_event",
    ],
    journeys: ["campaign_pacing", "user_retention_cohorts", "attribute_conversions", "campaign_audience_funnel"],
    quality: [
        "dq_row_counts", "dq_duplicate_users", "dq_duplicate_campaigns", "dq_duplicate_ads", "dq_duplicate_events",
        "dq_incomplete_users", "dq_ads_missing_campaign", "dq_incomplete_events", "dq_inverted_campaign_dates",
        "dq_events_outside_campaign", "dq_orphan_ads", "dq_orphan_events_by_ad", "dq_orphan_events_by_user",
        "data_quality_report",
    ],
    cleaning: [
        "clean_trim_users", "clean_trim_campaigns", "clean_trim_ads", "clean_trim_events", "clean_gender",
        "clean_budget", "clean_age", "clean_all_tables",
    ],
    integrity: [
        "enforce_column_rules", "enforce_primary_keys", "enforce_foreign_keys", "cascade_delete",
        "delete_users_set_null", "cascade_key_update",
    ],
    maintenance: ["apply_change_requests"],
    targeting: ["ad_targeting_match"],
    outcomes: ["flag_repeat_clicks", "ad_edit_impact"],
    refresh: [
        "refresh_daily_fact", "refresh_daily_fact_incremental", "campaign_performance_stream", "campaign_risk_flags",
        "export_daily_fact_csv", "daily_refresh_job", "audit_ad_updates", "layout_events_by_date", "layout_events_for_lookups",
        "layout_users_by_segment",
    ],
}

CASES = [(module, name) for module, names in JOBS.items() for name in names]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[name for _, name in CASES])
def test_job_matches_reference_sql(spark, module, name, table_set):
    tables_dir = os.path.join(data_dir(), table_set)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {table_set} tables")
    got = rows(getattr(module, name)(spark, tables_dir))
    expected = sql_rows(tables_dir, getattr(module, f"{name.upper()}_SQL"))
    assert same_rows(got, expected), f"{name}: {len(got)} rows against {len(expected)} expected"
