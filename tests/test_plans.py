"""Plan-shape checks: no Python in the plans, aggregation below joins,
pruned and pushed-down scans, and partition pruning on written layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.plans import analytics, quality
from adpulse.sources import storage
from adpulse.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    analytics.campaign_cost_metrics, analytics.user_engagement, analytics.segment_by_country,
    analytics.kpi_platform_engagement, analytics.daily_campaign_performance, quality.dq_events_outside_campaign,
    quality.dq_orphan_events_by_user,
])
def test_no_python_in_the_plan(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "Python" not in text and "ArrowEval" not in text


def test_events_are_aggregated_before_any_join(spark, sf0001):
    text = analytics.campaign_performance(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    event_scan = text.rfind("ad_events")
    first_aggregate_above = text.rfind("Aggregate", 0, event_scan)
    join_above = text.rfind("Join", first_aggregate_above, event_scan)
    assert first_aggregate_above != -1 and join_above == -1


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(analytics.kpi_event_mix(spark, sf0001))
    assert "ReadSchema: struct<event_type:string>" in text


def test_null_filter_is_pushed_to_the_scan(spark, sf0001):
    text = plan(quality.dq_incomplete_events(spark, sf0001))
    assert "PushedFilters: [Or(Or(IsNull(ad_id),IsNull(timestamp)),IsNull(event_type))]" in text


def test_date_layout_prunes_partitions(spark, sf0001, scratch):
    storage.layout_events_by_date(read_table(spark, sf0001, "ad_events"), scratch)
    one_day = spark.read.parquet(scratch).where("event_date = DATE'2025-03-04'")
    text = plan(one_day)
    assert "PartitionFilters: [isnotnull(event_date" in text
    files = {r[0] for r in one_day.select(F.input_file_name()).distinct().collect()}
    assert files and all("event_date=2025-03-04" in f for f in files)


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_preparation_places_every_loaded_row_once_and_leaves_valid_tables(spark, table_set):
    import os

    from adpulse.config import new_work_dir
    from adpulse.plans import jobs
    from adpulse.schemas import CORE_TABLES, PRIMARY_KEYS
    from conftest import data_dir

    out = new_work_dir(spark, "prepare_test")
    counts = {(r.table_name, r.stage): r.rows
              for r in jobs.prepare_clean_tables_into(spark, os.path.join(data_dir(), table_set), out).collect()}
    clean = {name: spark.read.parquet(f"{out}/clean/{name}") for name in CORE_TABLES}
    for name in CORE_TABLES:
        enforced = spark.read.parquet(f"{out}/enforced/{name}")
        assert enforced.count() == counts[(name, "loaded")]
        set_aside = enforced.where(F.col("stage") != "kept").count()
        if name in ("ads", "ad_events"):
            set_aside += spark.read.parquet(f"{out}/foreign_keys/{name}").where(F.col("status") == "rejected").count()
        assert clean[name].count() == counts[(name, "clean")] == counts[(name, "loaded")] - set_aside
        key = PRIMARY_KEYS[name]
        assert clean[name].where(F.col(key).isNull()).count() == 0
        assert clean[name].select(key).distinct().count() == clean[name].count()
    assert clean["ads"].join(clean["campaigns"], "campaign_id", "left_anti").count() == 0
    assert clean["ad_events"].join(clean["ads"], "ad_id", "left_anti").count() == 0
    named = clean["ad_events"].where(F.col("user_id").isNotNull())
    assert named.join(clean["users"], "user_id", "left_anti").count() == 0


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_report_job_publishes_the_same_rows_as_each_report(spark, table_set):
    import os

    from adpulse.config import new_work_dir
    from adpulse.plans import jobs
    from conftest import data_dir
    from helpers import rows, same_rows

    tables = os.path.join(data_dir(), table_set)
    out = new_work_dir(spark, "report_job_test")
    counts = {r.report_name: r.row_count for r in jobs.kpi_report_job_into(spark, tables, out).collect()}
    names = ["campaign_performance", "kpi_totals", "kpi_event_mix", "kpi_overall_ctr", "kpi_platform_engagement",
             "top_campaigns_by_impressions", "top_campaigns_by_clicks", "campaign_cost_metrics",
             "segment_by_country", "segment_by_age_group", "churned_users"]
    assert sorted(counts) == sorted(names)
    for name in names:
        published = rows(spark.read.parquet(f"{out}/{name}"))
        assert same_rows(published, rows(getattr(analytics, name)(spark, tables))), name
        assert counts[name] == len(published)


def test_foreign_key_labelling_scans_events_once_and_broadcasts_only_within_the_limit(spark, sf0001, monkeypatch):
    from adpulse.functions import rows as row_helpers
    from adpulse.operators import integrity
    from adpulse.sources.tables import read_core

    t = read_core(spark, sf0001)
    _, events = integrity.label_foreign_keys(t.users, t.campaigns, t.ads, t.events)
    text = events._jdf.queryExecution().executedPlan().toString()
    assert text.count("ad_events.parquet") == 1
    assert text.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in text

    monkeypatch.setattr(row_helpers, "BROADCAST_KEY_LIMIT", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, shuffled = integrity.label_foreign_keys(t.users, t.campaigns, t.ads, t.events)
        plan_text = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan_text
        assert shuffled.count() == events.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
