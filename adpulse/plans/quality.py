"""Data-quality checks on the raw tables, one job per check plus the report.

Run them on the tables as stored, before cleaning or enforcement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import new_work_dir
from adpulse.operators import quality
from adpulse.sources.storage import run_together, write_parquet
from adpulse.sources.tables import read_core, read_table


def dq_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return quality.dq_row_counts(t.users, t.campaigns, t.ads, t.events)


def dq_duplicate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_duplicate_users(read_table(spark, tables_dir, "users"))


def dq_duplicate_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_duplicate_campaigns(read_table(spark, tables_dir, "campaigns"))


def dq_duplicate_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_duplicate_ads(read_table(spark, tables_dir, "ads"))


def dq_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_duplicate_events(read_table(spark, tables_dir, "ad_events"))


def dq_incomplete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_incomplete_users(read_table(spark, tables_dir, "users"))


def dq_ads_missing_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_ads_missing_campaign(read_table(spark, tables_dir, "ads"))


def dq_incomplete_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_incomplete_events(read_table(spark, tables_dir, "ad_events"))


def dq_inverted_campaign_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_inverted_campaign_dates(read_table(spark, tables_dir, "campaigns"))


def dq_events_outside_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return quality.dq_events_outside_campaign(t.events, t.ads, t.campaigns)


def dq_orphan_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return quality.dq_orphan_ads(t.ads, t.campaigns)


def dq_orphan_events_by_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return quality.dq_orphan_events_by_ad(t.events, t.ads)


def dq_orphan_events_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return quality.dq_orphan_events_by_user(t.events, t.users)


def write_quality_checks(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every check's rows to ``out_dir/<check>`` and report counts.

    Returns ``(check_name, found)``: rows found per check, where the row
    count check reports the sum of its four counts.  Counts are read back
    from what was written.
    """
    t = read_core(spark, tables_dir)
    checks = quality.run_quality_checks(t.users, t.campaigns, t.ads, t.events)
    run_together([lambda n=name, r=rows: write_parquet(r, f"{out_dir}/{n}") for name, rows in checks.items()])
    found = []
    for name in quality.QUALITY_CHECKS:
        written = spark.read.parquet(f"{out_dir}/{name}")
        measure = F.sum("row_count") if name == "dq_row_counts" else F.count(F.lit(1))
        found.append(written.agg(F.coalesce(measure, F.lit(0)).cast("bigint").alias("found"))
                     .select(F.lit(name).alias("check_name"), "found"))
    report = found[0]
    for more in found[1:]:
        report = report.unionByName(more)
    return report


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all twelve checks on the raw tables, keep their rows, report counts."""
    return write_quality_checks(spark, tables_dir, new_work_dir(spark, "data_quality_report"))


# ---------------------------------------------------------------- reference SQL

DQ_ROW_COUNTS_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'ads', count(*) FROM ads
UNION ALL SELECT 'ad_events', count(*) FROM ad_events"""

DQ_DUPLICATE_USERS_SQL = "SELECT user_id, count(*) AS cnt FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
DQ_DUPLICATE_CAMPAIGNS_SQL = ("SELECT campaign_id, count(*) AS cnt FROM campaigns WHERE campaign_id IS NOT NULL "
                              "GROUP BY 1 HAVING count(*) > 1")
DQ_DUPLICATE_ADS_SQL = "SELECT ad_id, count(*) AS cnt FROM ads WHERE ad_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
DQ_DUPLICATE_EVENTS_SQL = ("SELECT event_id, count(*) AS cnt FROM ad_events WHERE event_id IS NOT NULL "
                           "GROUP BY 1 HAVING count(*) > 1")
DQ_INCOMPLETE_USERS_SQL = "SELECT * FROM users WHERE user_gender IS NULL OR user_age IS NULL"
DQ_ADS_MISSING_CAMPAIGN_SQL = "SELECT * FROM ads WHERE campaign_id IS NULL"
DQ_INCOMPLETE_EVENTS_SQL = 'SELECT * FROM ad_events WHERE ad_id IS NULL OR "timestamp" IS NULL OR event_type IS NULL'
DQ_INVERTED_CAMPAIGN_DATES_SQL = "SELECT * FROM campaigns WHERE end_date < start_date"

DQ_EVENTS_OUTSIDE_CAMPAIGN_SQL = """
WITH links AS (SELECT DISTINCT ad_id, campaign_id FROM ads WHERE campaign_id IS NOT NULL),
windows AS (SELECT DISTINCT campaign_id, start_date, end_date FROM campaigns
            WHERE start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT e.event_id, e.ad_id, w.campaign_id, e."timestamp", w.start_date, w.end_date
FROM ad_events e JOIN links l ON l.ad_id = e.ad_id JOIN windows w ON w.campaign_id = l.campaign_id
WHERE e."timestamp" IS NOT NULL
  AND (CAST(e."timestamp" AS DATE) < w.start_date OR CAST(e."timestamp" AS DATE) > w.end_date)"""

DQ_ORPHAN_ADS_SQL = """
SELECT a.* FROM ads a LEFT JOIN (SELECT DISTINCT campaign_id FROM campaigns) c ON c.campaign_id = a.campaign_id
WHERE c.campaign_id IS NULL"""

DQ_ORPHAN_EVENTS_BY_AD_SQL = """
SELECT e.* FROM ad_events e LEFT JOIN (SELECT DISTINCT ad_id FROM ads) a ON a.ad_id = e.ad_id
WHERE a.ad_id IS NULL"""

DQ_ORPHAN_EVENTS_BY_USER_SQL = """
SELECT e.* FROM ad_events e LEFT JOIN (SELECT DISTINCT user_id FROM users) u ON u.user_id = e.user_id
WHERE e.user_id IS NOT NULL AND u.user_id IS NULL"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT 'dq_row_counts' AS check_name, CAST(sum(row_count) AS BIGINT) AS found FROM ({DQ_ROW_COUNTS_SQL})
UNION ALL SELECT 'dq_duplicate_users', count(*) FROM ({DQ_DUPLICATE_USERS_SQL})
UNION ALL SELECT 'dq_duplicate_campaigns', count(*) FROM ({DQ_DUPLICATE_CAMPAIGNS_SQL})
UNION ALL SELECT 'dq_duplicate_ads', count(*) FROM ({DQ_DUPLICATE_ADS_SQL})
UNION ALL SELECT 'dq_incomplete_users', count(*) FROM ({DQ_INCOMPLETE_USERS_SQL})
UNION ALL SELECT 'dq_ads_missing_campaign', count(*) FROM ({DQ_ADS_MISSING_CAMPAIGN_SQL})
UNION ALL SELECT 'dq_incomplete_events', count(*) FROM ({DQ_INCOMPLETE_EVENTS_SQL})
UNION ALL SELECT 'dq_inverted_campaign_dates', count(*) FROM ({DQ_INVERTED_CAMPAIGN_DATES_SQL})
UNION ALL SELECT 'dq_events_outside_campaign', count(*) FROM ({DQ_EVENTS_OUTSIDE_CAMPAIGN_SQL})
UNION ALL SELECT 'dq_orphan_ads', count(*) FROM ({DQ_ORPHAN_ADS_SQL})
UNION ALL SELECT 'dq_orphan_events_by_ad', count(*) FROM ({DQ_ORPHAN_EVENTS_BY_AD_SQL})
UNION ALL SELECT 'dq_orphan_events_by_user', count(*) FROM ({DQ_ORPHAN_EVENTS_BY_USER_SQL})"""
