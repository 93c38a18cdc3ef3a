"""Whole jobs that chain the operators: preparation, reporting and the SQL
entry point."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.config import new_work_dir
from adpulse.operators import integrity, performance, reports, star
from adpulse.operators.merge import new_landed_events, upsert_latest
from adpulse.operators.quality import run_quality_checks
from adpulse.functions.rows import label_by_key
from adpulse.plans.cleaning import write_clean_tables
from adpulse.plans.integrity import write_foreign_key_split
from adpulse.plans.loading import ingest_landed_files_into, loaded_rows
from adpulse.schemas import CORE_TABLES, PRIMARY_KEYS, TABLES
from adpulse.sources.batches import BatchStore
from adpulse.sources.storage import run_together, write_parquet, write_parts
from adpulse.sources.tables import read_core, read_table


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(*[F.lit(v).alias(k) for k, v in labels.items()], "rows")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def prepare_clean_tables_into(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Load, check, clean and enforce the four core tables, in that order.

    1. Load: landed files are ingested (each file name once) and merged into
       the stored tables: upserts for users, campaigns and ads, new ids only
       for events.
    2. Check: the twelve quality checks run on the merged raw tables.
    3. Clean: every cleaning rule, in order.
    4. Enforce: column rules, then primary keys, then foreign keys.

    Clean tables go to ``out_dir/clean/<table>``.  Rows rejected by the
    column rules or the primary key stay, with their reason, under
    ``out_dir/enforced/<table>/stage=column_rules`` and ``stage=primary_key``;
    rows rejected by the foreign keys under
    ``out_dir/foreign_keys/<table>/status=rejected``.  Returns one row per
    (table_name, stage) with the number of rows at that stage.
    """
    stored = read_core(spark, tables_dir).as_dict()
    ingest_landed_files_into(spark, read_table(spark, tables_dir, "landed_files"), f"{out_dir}/ingest")
    landed = {feed: loaded_rows(BatchStore(spark, f"{out_dir}/ingest"), feed) for feed in CORE_TABLES}

    merged = {feed: upsert_latest(stored[feed], landed[feed], PRIMARY_KEYS[feed]) for feed in ("users", "campaigns", "ads")}
    merged["ad_events"] = stored["ad_events"].unionByName(
        new_landed_events(stored["ad_events"].select("event_id"), landed["ad_events"], TABLES["ad_events"].fieldNames())
    )
    run_together([lambda n=name: write_parquet(merged[n], f"{out_dir}/raw/{n}") for name in CORE_TABLES])
    raw = {name: spark.read.schema(TABLES[name]).parquet(f"{out_dir}/raw/{name}") for name in CORE_TABLES}

    checks = run_quality_checks(raw["users"], raw["campaigns"], raw["ads"], raw["ad_events"])
    run_together([lambda c=check, r=rows: write_parquet(r, f"{out_dir}/checks/{c}") for check, rows in checks.items()])

    write_clean_tables(spark, raw, f"{out_dir}/cleaned")
    cleaned = {name: spark.read.schema(TABLES[name]).parquet(f"{out_dir}/cleaned/{name}") for name in CORE_TABLES}

    def enforce(name: str) -> DataFrame:
        # Column rules, then the primary key on the rows that keep them:
        # every row is written once under its stage.
        ruled = integrity.column_rule_reasons(name, cleaned[name])
        by_key = label_by_key(ruled.where(F.col("reasons").isNull()).drop("reasons"), PRIMARY_KEYS[name])
        write_parts({
            "column_rules": ruled.where(F.col("reasons").isNotNull()).withColumnRenamed("reasons", "reason"),
            "kept": by_key.where("reason is null"), "primary_key": by_key.where("reason is not null"),
        }, f"{out_dir}/enforced/{name}", "stage")
        stored_schema = StructType([*TABLES[name].fields, StructField("reason", StringType()),
                                    StructField("stage", StringType())])
        return (spark.read.schema(stored_schema).parquet(f"{out_dir}/enforced/{name}")
                .where(F.col("stage") == "kept").select(*TABLES[name].fieldNames()))

    keyed = dict(zip(CORE_TABLES, run_together([lambda n=name: enforce(n) for name in CORE_TABLES])))

    ads_ok, events_ok, _ = write_foreign_key_split(
        spark, keyed["users"], keyed["campaigns"], keyed["ads"], keyed["ad_events"], f"{out_dir}/foreign_keys"
    )
    clean = {"users": keyed["users"], "campaigns": keyed["campaigns"], "ads": ads_ok, "ad_events": events_ok}
    run_together([lambda n=name: write_parquet(clean[n], f"{out_dir}/clean/{n}") for name in CORE_TABLES])

    stages = []
    for name in CORE_TABLES:
        stages.append(_count(stored[name], table_name=name, stage="stored"))
        stages.append(_count(raw[name], table_name=name, stage="loaded"))
        stages.append(_count(spark.read.parquet(f"{out_dir}/clean/{name}"), table_name=name, stage="clean"))
    return _union(stages)


def prepare_clean_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole preparation job over the stored and landed tables."""
    return prepare_clean_tables_into(spark, tables_dir, new_work_dir(spark, "prepare_clean_tables"))


def kpi_report_job_into(spark: SparkSession, tables_dir: str, out_dir: str,
                        as_of: datetime.datetime | None = None) -> DataFrame:
    """Compute and publish every headline report to ``out_dir/<report>``.

    Events are read twice in all: once into counts per (ad, event type) and
    once into per-user activity.  Both are written to ``out_dir/shared`` and
    every report is derived from them, as is the campaign performance table
    that several reports share (written first and read back).  Returns
    ``(report_name, row_count)`` counted from what was written.
    """
    t = read_core(spark, tables_dir)
    write_parquet(performance.event_type_counts(t.events), f"{out_dir}/shared/event_type_counts")
    write_parquet(reports.user_activity(t.events), f"{out_dir}/shared/user_activity")
    types = spark.read.parquet(f"{out_dir}/shared/event_type_counts")
    activity = spark.read.parquet(f"{out_dir}/shared/user_activity")
    write_parquet(
        performance.campaign_performance_from(t.campaigns, t.ads, performance.ad_counts_from_types(types, "total_")),
        f"{out_dir}/campaign_performance",
    )
    perf = spark.read.parquet(f"{out_dir}/campaign_performance")
    published = {
        "kpi_totals": reports.totals_from_types(t.users, types),
        "kpi_event_mix": reports.event_mix_from_types(types),
        "kpi_overall_ctr": reports.overall_ctr_from_types(types),
        "kpi_platform_engagement": reports.platform_engagement_from(t.ads, performance.ad_counts_from_types(types)),
        "top_campaigns_by_impressions": reports.top_campaigns(perf, "total_impressions"),
        "top_campaigns_by_clicks": reports.top_campaigns(perf, "total_clicks"),
        "campaign_cost_metrics": reports.campaign_cost_metrics(perf),
        "segment_by_country": reports.order_country_segments(reports.segments_from(t.users, activity, "country")),
        "segment_by_age_group": reports.order_age_segments(reports.segments_from(t.users, activity, "age_group")),
        "churned_users": reports.churned_from(t.users, activity, as_of),
    }
    run_together([lambda n=name, r=report: write_parquet(r, f"{out_dir}/{n}") for name, report in published.items()])
    counts = [_count(perf, report_name="campaign_performance")]
    for name in published:
        counts.append(_count(spark.read.parquet(f"{out_dir}/{name}"), report_name=name))
    return _union(counts).withColumnRenamed("rows", "row_count")


def kpi_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole analysis job: every KPI, ranking, cost metric, segment and churn."""
    return kpi_report_job_into(spark, tables_dir, new_work_dir(spark, "kpi_report"))


def register_analytic_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the performance and star-schema results as session views.

    Returns ``(view_name, row_count)`` for every published view, counted
    through the views themselves.
    """
    t = read_core(spark, tables_dir)
    sources = {
        "dim_user": star.dim_user(t.users),
        "dim_campaign": star.dim_campaign(t.campaigns),
        "dim_ad": star.dim_ad(t.ads),
        "fact_ad_event": star.fact_ad_event(t.events),
        "campaign_performance": performance.campaign_performance(t.campaigns, t.ads, t.events),
        "ad_performance": performance.ad_performance(t.ads, t.campaigns, t.events),
        "user_engagement": performance.user_engagement(t.users, t.events),
    }
    counts = []
    for key, df in sources.items():
        view = star.VIEW_NAMES[key]
        star.publish(df, view)
        counts.append(spark.sql(f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}"))
    return _union(counts)
