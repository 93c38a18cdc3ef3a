"""Derived tables: daily fact (full and incremental), live campaign totals,
risk flags, the ad audit trail, the CSV export, storage layouts and the
scheduled daily job."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adpulse.config import new_work_dir
from adpulse.operators import performance, summaries
from adpulse.schemas import AUDIT_LOG, RISK_FLAGS
from adpulse.sources import storage
from adpulse.plans.analytics import _CAMPAIGN_PERFORMANCE_BODY, DAILY_CAMPAIGN_PERFORMANCE_SQL
from adpulse.sources.tables import read_core, read_table
from adpulse.streaming import campaign_totals as totals_stream
from adpulse.streaming import daily_fact as daily_stream


def refresh_daily_fact_at(spark: SparkSession, tables_dir: str, fact_path: str) -> DataFrame:
    """Replace the fact at ``fact_path`` with a full recompute; read it back."""
    t = read_core(spark, tables_dir)
    storage.write_daily_fact(summaries.daily_campaign_performance(t.campaigns, t.ads, t.events), fact_path)
    return storage.read_daily_fact(spark, fact_path)


def refresh_daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily fact from scratch; stale rows do not survive."""
    return refresh_daily_fact_at(spark, tables_dir, new_work_dir(spark, "daily_fact") + "/fact")


def stored_events(tables_dir: str) -> str:
    """The event table as a stream source.  As a pattern, the path serves a
    table stored as one file and one stored as a folder of files alike."""
    return f"{tables_dir.rstrip('/')}/{{ad_events.parquet}}"


def refresh_daily_fact_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the daily fact up to date from the event files as a stream."""
    work = new_work_dir(spark, "daily_fact_incremental")
    t = read_core(spark, tables_dir)
    daily_stream.refresh_daily_fact_incremental(
        spark, stored_events(tables_dir), t.campaigns, t.ads, f"{work}/state", f"{work}/fact"
    )
    return storage.read_daily_fact(spark, f"{work}/fact")


def campaign_performance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime campaign totals maintained from the event stream."""
    work = new_work_dir(spark, "campaign_totals_stream")
    t = read_core(spark, tables_dir)
    snapshot = totals_stream.maintain_ad_totals(spark, stored_events(tables_dir), work)
    return totals_stream.campaign_totals(totals_stream.read_ad_totals(spark, snapshot), t.campaigns, t.ads)


def write_risk_flags(spark: SparkSession, tables_dir: str, path: str, as_of: datetime.datetime | None = None) -> DataFrame:
    t = read_core(spark, tables_dir)
    flags = summaries.campaign_risk_flags(performance.campaign_performance(t.campaigns, t.ads, t.events), as_of)
    storage.write_parquet(flags, path)
    return spark.read.schema(RISK_FLAGS).parquet(path)


def campaign_risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every campaign by lifetime CTR and replace the risk table."""
    return write_risk_flags(spark, tables_dir, new_work_dir(spark, "risk_flags") + "/campaign_risk_flags")


def audit_ad_updates_into(spark: SparkSession, tables_dir: str, audit_path: str, ads_path: str) -> DataFrame:
    """Apply the stored ad edits, append the audit rows of those not yet logged to
    ``audit_path`` (numbered after the largest id already there) and write the
    edited ads to ``ads_path``.  Returns the audit rows appended by this run."""
    log = storage.read_parquet_or_empty(spark, StructType([*AUDIT_LOG.fields, StructField("change_id", LongType())]), audit_path)
    last_id = log.agg(F.max("audit_id")).first()[0] or 0
    audit, updated = summaries.audit_ad_updates(
        read_table(spark, tables_dir, "ads"), read_table(spark, tables_dir, "ad_changes"), last_id=last_id, logged=log
    )
    audit = audit.checkpoint()
    audit.write.mode("append").parquet(audit_path)
    storage.write_parquet(updated, ads_path)
    return audit.select(*AUDIT_LOG.fieldNames())


def audit_ad_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply requested ad edits in order and log one audit row per edit."""
    work = new_work_dir(spark, "audit_ad_updates")
    audit_ad_updates_into(spark, tables_dir, f"{work}/audit_log", f"{work}/ads")
    return storage.read_parquet_or_empty(spark, AUDIT_LOG, f"{work}/audit_log")


def export_daily_fact_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily fact as quoted, headerless, LF-ended CSV; read the
    files back as text split into fields."""
    t = read_core(spark, tables_dir)
    path = new_work_dir(spark, "daily_fact_csv") + "/csv"
    storage.export_daily_fact_csv(summaries.daily_campaign_performance(t.campaigns, t.ads, t.events), path)
    return storage.read_exported_csv(spark, path)


def layout_events_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store events divided by date and ordered by type; read them back."""
    path = new_work_dir(spark, "events_by_date") + "/ad_events"
    storage.layout_events_by_date(read_table(spark, tables_dir, "ad_events"), path)
    return storage.read_events_by_date(spark, path)


def layout_events_for_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store events for lookups by ad, person or day; read them back."""
    path = new_work_dir(spark, "events_for_lookups") + "/ad_events"
    storage.layout_events_for_lookups(read_table(spark, tables_dir, "ad_events"), path)
    return spark.read.parquet(path)


def layout_users_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store users clustered by country and age group; read them back."""
    path = new_work_dir(spark, "users_by_segment") + "/users"
    storage.layout_users_by_segment(read_table(spark, tables_dir, "users"), path)
    return spark.read.parquet(path)


def daily_refresh_job_at(spark: SparkSession, tables_dir: str, out_dir: str,
                         as_of: datetime.datetime | None = None) -> DataFrame:
    """Rebuild the fact, rebuild the risk table, export the fact as CSV.

    Every output is replaced as a whole, so re-running after a failed run is
    safe.  Returns ``(table_name, row_count)`` counted from what was written.
    """
    fact = refresh_daily_fact_at(spark, tables_dir, f"{out_dir}/daily_fact")
    risk = write_risk_flags(spark, tables_dir, f"{out_dir}/campaign_risk_flags", as_of)
    storage.export_daily_fact_csv(storage.read_daily_fact(spark, f"{out_dir}/daily_fact"), f"{out_dir}/daily_fact_csv")
    counts = [
        fact.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("daily_fact").alias("table_name"), "row_count"),
        risk.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("risk_flags").alias("table_name"), "row_count"),
        storage.count_exported_lines(spark, f"{out_dir}/daily_fact_csv").select(
            F.lit("daily_fact_csv").alias("table_name"), "row_count"
        ),
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def daily_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled daily job over the stored tables."""
    return daily_refresh_job_at(spark, tables_dir, new_work_dir(spark, "daily_refresh_job"))


# ---------------------------------------------------------------- reference SQL

REFRESH_DAILY_FACT_SQL = DAILY_CAMPAIGN_PERFORMANCE_SQL
REFRESH_DAILY_FACT_INCREMENTAL_SQL = DAILY_CAMPAIGN_PERFORMANCE_SQL

CAMPAIGN_PERFORMANCE_STREAM_SQL = _CAMPAIGN_PERFORMANCE_BODY + """
SELECT campaign_id, total_ads, total_impressions, total_clicks, total_likes, total_shares, total_conversions
FROM perf"""

CAMPAIGN_RISK_FLAGS_SQL = _CAMPAIGN_PERFORMANCE_BODY + """
SELECT campaign_id,
       CASE WHEN total_impressions = 0 THEN 'High' WHEN total_clicks * 200 < total_impressions THEN 'High'
            WHEN total_clicks * 100 < total_impressions THEN 'Medium' ELSE 'Low' END AS risk_level,
       CASE WHEN total_impressions = 0 THEN 'No impressions'
            WHEN total_clicks * 200 < total_impressions THEN 'Very low CTR (<0.5%)'
            WHEN total_clicks * 100 < total_impressions THEN 'Low CTR (<1%)' ELSE 'Healthy performance' END AS reason,
       TIMESTAMP '2025-12-01 00:00:00' AS updated_at
FROM perf"""

EXPORT_DAILY_FACT_CSV_SQL = f"""
SELECT CAST(campaign_id AS VARCHAR) AS campaign_id, strftime(event_date, '%Y-%m-%d') AS event_date,
       CAST(impressions AS VARCHAR) AS impressions, CAST(clicks AS VARCHAR) AS clicks, CAST(likes AS VARCHAR) AS likes,
       CAST(shares AS VARCHAR) AS shares, CAST(conversions AS VARCHAR) AS conversions
FROM ({DAILY_CAMPAIGN_PERFORMANCE_SQL})"""

DAILY_REFRESH_JOB_SQL = f"""
SELECT 'daily_fact' AS table_name, count(*) AS row_count FROM ({DAILY_CAMPAIGN_PERFORMANCE_SQL})
UNION ALL SELECT 'risk_flags', count(DISTINCT campaign_id) FROM campaigns
UNION ALL SELECT 'daily_fact_csv', count(*) FROM ({DAILY_CAMPAIGN_PERFORMANCE_SQL})"""

AUDIT_AD_UPDATES_SQL = """
WITH stored AS (
    SELECT ad_id, CASE WHEN count(*) > count(ad_platform) THEN NULL ELSE min(ad_platform) END AS stored_platform
    FROM ads GROUP BY ad_id
),
ordered AS (
    SELECT c.*, s.stored_platform,
           row_number() OVER (ORDER BY c.changed_at, c.change_id) AS audit_id,
           row_number() OVER (PARTITION BY c.ad_id ORDER BY c.changed_at, c.change_id) AS nth,
           lag(c.ad_platform) OVER (PARTITION BY c.ad_id ORDER BY c.changed_at, c.change_id) AS previous_platform
    FROM ad_changes c JOIN stored s ON s.ad_id = c.ad_id
)
SELECT audit_id, 'ads' AS entity_name, CAST(ad_id AS VARCHAR) AS entity_id, 'UPDATE' AS action, changed_by, changed_at,
       'Old platform=' || CASE WHEN nth = 1 THEN stored_platform ELSE previous_platform END
           || ', New platform=' || ad_platform AS details
FROM ordered"""

LAYOUT_EVENTS_BY_DATE_SQL = 'SELECT *, CAST("timestamp" AS DATE) AS event_date FROM ad_events'
LAYOUT_EVENTS_FOR_LOOKUPS_SQL = LAYOUT_EVENTS_BY_DATE_SQL
LAYOUT_USERS_BY_SEGMENT_SQL = "SELECT * FROM users"
