"""Performance views, KPIs, rankings, segments, churn and star projections.

Each function reads the stored tables under ``tables_dir`` and returns the
report.  ``*_SQL`` constants restate a report in DuckDB SQL over the tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import performance, reports, star, summaries
from adpulse.plans._sql import KIND, cents, ctr_sql, ratio_sql
from adpulse.sources.tables import read_core, read_table


def campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals per campaign, zeros when it has no ads or events."""
    t = read_core(spark, tables_dir)
    return performance.campaign_performance(t.campaigns, t.ads, t.events)


def ad_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals per ad with campaign name and targeting."""
    t = read_core(spark, tables_dir)
    return performance.ad_performance(t.ads, t.campaigns, t.events)


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ads seen and event counts per user."""
    t = read_core(spark, tables_dir)
    return performance.user_engagement(t.users, t.events)


def kpi_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return reports.kpi_totals(t.users, t.events)


def kpi_event_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_event_mix(read_table(spark, tables_dir, "ad_events"))


def kpi_overall_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_overall_ctr(read_table(spark, tables_dir, "ad_events"))


def kpi_platform_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return reports.kpi_platform_engagement(t.ads, t.events)


def top_campaigns_by_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_campaigns(campaign_performance(spark, tables_dir), "total_impressions")


def top_campaigns_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_campaigns(campaign_performance(spark, tables_dir), "total_clicks")


def campaign_cost_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget, CTR, cost per click and per impression per campaign."""
    return reports.campaign_cost_metrics(campaign_performance(spark, tables_dir))


def segment_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return reports.segment_by_country(t.users, t.events)


def segment_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return reports.segment_by_age_group(t.users, t.events)


def churned_users(spark: SparkSession, tables_dir: str, as_of: datetime.datetime | None = None) -> DataFrame:
    """Users without events in the 30 days before ``as_of`` (default: the
    close of the reporting period)."""
    t = read_core(spark, tables_dir)
    return reports.churned_users(t.users, t.events, as_of)


def daily_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_core(spark, tables_dir)
    return summaries.daily_campaign_performance(t.campaigns, t.ads, t.events)


def platform_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per platform and ad type, most impressions first."""
    t = read_core(spark, tables_dir)
    return reports.platform_type_matrix(t.ads, t.events)


def campaign_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week impressions, clicks and CTR per campaign."""
    t = read_core(spark, tables_dir)
    return reports.campaign_weekly_trend(summaries.daily_campaign_performance(t.campaigns, t.ads, t.events))


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.publish(star.dim_user(read_table(spark, tables_dir, "users")), star.VIEW_NAMES["dim_user"])


def dim_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.publish(star.dim_campaign(read_table(spark, tables_dir, "campaigns")), star.VIEW_NAMES["dim_campaign"])


def dim_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.publish(star.dim_ad(read_table(spark, tables_dir, "ads")), star.VIEW_NAMES["dim_ad"])


def fact_ad_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.publish(star.fact_ad_event(read_table(spark, tables_dir, "ad_events")), star.VIEW_NAMES["fact_ad_event"])


# ---------------------------------------------------------------- reference SQL

_CAMPAIGN_ROW = """
campaign_row AS (
    SELECT campaign_id, name, start_date, end_date, total_budget FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY total_budget DESC NULLS LAST,
            name DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST,
            duration_days DESC NULLS LAST) AS rn
        FROM campaigns) WHERE rn = 1
)"""

_CAMPAIGN_PERFORMANCE_BODY = f"""
WITH {_CAMPAIGN_ROW},
links AS (SELECT DISTINCT ad_id, campaign_id FROM ads WHERE campaign_id IS NOT NULL),
totals AS (
    SELECT l.campaign_id,
           count(DISTINCT l.ad_id) AS total_ads,
           count(e.event_id) FILTER (WHERE {KIND} = 'impression') AS total_impressions,
           count(e.event_id) FILTER (WHERE {KIND} = 'click') AS total_clicks,
           count(e.event_id) FILTER (WHERE {KIND} = 'like') AS total_likes,
           count(e.event_id) FILTER (WHERE {KIND} = 'share') AS total_shares,
           count(e.event_id) FILTER (WHERE {KIND} = 'conversion') AS total_conversions
    FROM links l LEFT JOIN ad_events e ON e.ad_id = l.ad_id
    GROUP BY l.campaign_id
),
perf AS (
    SELECT c.campaign_id, c.name AS campaign_name, c.start_date, c.end_date, c.total_budget,
           CAST(coalesce(t.total_ads, 0) AS BIGINT) AS total_ads,
           CAST(coalesce(t.total_impressions, 0) AS BIGINT) AS total_impressions,
           CAST(coalesce(t.total_clicks, 0) AS BIGINT) AS total_clicks,
           CAST(coalesce(t.total_likes, 0) AS BIGINT) AS total_likes,
           CAST(coalesce(t.total_shares, 0) AS BIGINT) AS total_shares,
           CAST(coalesce(t.total_conversions, 0) AS BIGINT) AS total_conversions
    FROM campaign_row c LEFT JOIN totals t ON t.campaign_id = c.campaign_id
)"""

CAMPAIGN_PERFORMANCE_SQL = _CAMPAIGN_PERFORMANCE_BODY + "\nSELECT * FROM perf"

TOP_CAMPAIGNS_BY_IMPRESSIONS_SQL = (
    _CAMPAIGN_PERFORMANCE_BODY + "\nSELECT * FROM perf ORDER BY total_impressions DESC, campaign_id LIMIT 5"
)

TOP_CAMPAIGNS_BY_CLICKS_SQL = (
    _CAMPAIGN_PERFORMANCE_BODY + "\nSELECT * FROM perf ORDER BY total_clicks DESC, campaign_id LIMIT 5"
)

CAMPAIGN_COST_METRICS_SQL = _CAMPAIGN_PERFORMANCE_BODY + f"""
SELECT campaign_id, campaign_name, total_budget, total_impressions, total_clicks,
       {ctr_sql('total_clicks', 'total_impressions')} AS ctr_percent,
       {ratio_sql(cents('total_budget'), '100 * total_clicks', 4)} AS cost_per_click,
       {ratio_sql(cents('total_budget'), '100 * total_impressions', 6)} AS cost_per_impression
FROM perf ORDER BY ctr_percent DESC NULLS LAST, campaign_id"""

AD_PERFORMANCE_SQL = f"""
WITH {_CAMPAIGN_ROW},
ad_row AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY campaign_id NULLS FIRST, ad_platform NULLS FIRST,
            ad_type NULLS FIRST, target_gender NULLS FIRST, target_age_group NULLS FIRST,
            target_interests NULLS FIRST) AS rn
        FROM ads) WHERE rn = 1
)
SELECT a.ad_id, a.campaign_id, c.name AS campaign_name, a.ad_platform, a.ad_type, a.target_gender,
       a.target_age_group, a.target_interests,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'impression') AS BIGINT) AS total_impressions,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'click') AS BIGINT) AS total_clicks,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'like') AS BIGINT) AS total_likes,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'share') AS BIGINT) AS total_shares,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'conversion') AS BIGINT) AS total_conversions
FROM ad_row a
LEFT JOIN campaign_row c ON c.campaign_id = a.campaign_id
LEFT JOIN ad_events e ON e.ad_id = a.ad_id
GROUP BY ALL"""

USER_ENGAGEMENT_SQL = f"""
WITH user_row AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY user_gender NULLS FIRST, user_age NULLS FIRST,
            age_group NULLS FIRST, country NULLS FIRST, location NULLS FIRST, interests NULLS FIRST) AS rn
        FROM users) WHERE rn = 1
)
SELECT u.*,
       CAST(count(DISTINCT e.ad_id) AS BIGINT) AS ads_seen,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'impression') AS BIGINT) AS impressions,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'click') AS BIGINT) AS clicks,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'like') AS BIGINT) AS likes,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'share') AS BIGINT) AS shares,
       CAST(count(e.event_id) FILTER (WHERE {KIND} = 'conversion') AS BIGINT) AS conversions
FROM user_row u LEFT JOIN ad_events e ON e.user_id = u.user_id
GROUP BY ALL"""

KPI_TOTALS_SQL = """
SELECT (SELECT count(*) FROM users) AS total_users, (SELECT count(*) FROM ad_events) AS total_events"""

KPI_EVENT_MIX_SQL = """
SELECT min(trim(event_type, ' ')) AS event_type, count(*) AS event_count
FROM ad_events GROUP BY lower(trim(event_type, ' '))
ORDER BY event_count DESC, event_type NULLS FIRST"""

KPI_OVERALL_CTR_SQL = f"""
SELECT CAST(sum(CASE WHEN {KIND} = 'impression' THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN {KIND} = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       {ctr_sql(f"sum(CASE WHEN {KIND} = 'click' THEN 1 ELSE 0 END)", f"sum(CASE WHEN {KIND} = 'impression' THEN 1 ELSE 0 END)")} AS ctr_percent
FROM ad_events"""

KPI_PLATFORM_ENGAGEMENT_SQL = f"""
WITH groups AS (
    SELECT lower(trim(ad_platform, ' ')) AS pkey, min(trim(ad_platform, ' ')) AS ad_platform
    FROM ads GROUP BY 1
),
links AS (SELECT DISTINCT ad_id, lower(trim(ad_platform, ' ')) AS pkey FROM ads),
counts AS (
    SELECT l.pkey,
           count(e.event_id) FILTER (WHERE {KIND} = 'impression') AS impressions,
           count(e.event_id) FILTER (WHERE {KIND} = 'click') AS clicks,
           count(e.event_id) FILTER (WHERE {KIND} = 'like') AS likes,
           count(e.event_id) FILTER (WHERE {KIND} = 'share') AS shares
    FROM links l LEFT JOIN ad_events e ON e.ad_id = l.ad_id
    GROUP BY l.pkey
)
SELECT g.ad_platform, CAST(c.impressions AS BIGINT) AS impressions, CAST(c.clicks AS BIGINT) AS clicks,
       CAST(c.likes AS BIGINT) AS likes, CAST(c.shares AS BIGINT) AS shares,
       {ctr_sql('c.clicks', 'c.impressions')} AS ctr_percent
FROM groups g JOIN counts c ON c.pkey IS NOT DISTINCT FROM g.pkey
ORDER BY impressions DESC, ad_platform NULLS FIRST"""


def _segment_sql(column: str, order: str) -> str:
    return f"""
WITH members AS (
    SELECT DISTINCT user_id, lower(trim({column}, ' ')) AS gkey FROM users
),
labels AS (SELECT lower(trim({column}, ' ')) AS gkey, min(trim({column}, ' ')) AS label FROM users GROUP BY 1),
counted AS (
    SELECT m.gkey, count(DISTINCT m.user_id) AS users_count,
           count(e.event_id) FILTER (WHERE {KIND} = 'impression') AS impressions,
           count(e.event_id) FILTER (WHERE {KIND} = 'click') AS clicks
    FROM members m LEFT JOIN ad_events e ON e.user_id = m.user_id
    GROUP BY m.gkey
)
SELECT l.label AS {column}, CAST(c.users_count AS BIGINT) AS users_count, CAST(c.impressions AS BIGINT) AS impressions,
       CAST(c.clicks AS BIGINT) AS clicks, {ctr_sql('c.clicks', 'c.impressions')} AS ctr_percent
FROM counted c JOIN labels l ON l.gkey IS NOT DISTINCT FROM c.gkey
ORDER BY {order}"""


SEGMENT_BY_COUNTRY_SQL = _segment_sql("country", "impressions DESC, country NULLS FIRST")
SEGMENT_BY_AGE_GROUP_SQL = _segment_sql("age_group", "ctr_percent DESC NULLS LAST, age_group NULLS FIRST")

CHURNED_USERS_SQL = """
WITH user_row AS (
    SELECT user_id, user_gender, age_group, country FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY user_gender NULLS FIRST,
            age_group NULLS FIRST, country NULLS FIRST) AS rn
        FROM users) WHERE rn = 1
),
last_seen AS (SELECT user_id, max("timestamp") AS last_event_time FROM ad_events GROUP BY user_id)
SELECT u.user_id, u.user_gender, u.age_group, u.country, l.last_event_time
FROM user_row u LEFT JOIN last_seen l ON l.user_id = u.user_id
WHERE l.last_event_time IS NULL OR l.last_event_time < TIMESTAMP '2025-11-01 00:00:00'
ORDER BY l.last_event_time NULLS FIRST, u.user_id"""

DAILY_CAMPAIGN_PERFORMANCE_SQL = f"""
WITH links AS (
    SELECT DISTINCT a.ad_id, a.campaign_id FROM ads a
    WHERE a.campaign_id IN (SELECT campaign_id FROM campaigns)
)
SELECT l.campaign_id, CAST(e."timestamp" AS DATE) AS event_date,
       CAST(count(*) FILTER (WHERE {KIND} = 'impression') AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE {KIND} = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE {KIND} = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE {KIND} = 'share') AS BIGINT) AS shares,
       CAST(count(*) FILTER (WHERE {KIND} = 'conversion') AS BIGINT) AS conversions
FROM ad_events e JOIN links l ON l.ad_id = e.ad_id
WHERE e."timestamp" IS NOT NULL
GROUP BY 1, 2"""

DIM_USER_SQL = "SELECT user_id, user_gender, user_age, age_group, country, location, interests FROM users"
DIM_CAMPAIGN_SQL = ("SELECT campaign_id, name AS campaign_name, start_date, end_date, duration_days, total_budget "
                    "FROM campaigns")
DIM_AD_SQL = ("SELECT ad_id, campaign_id, ad_platform, ad_type, target_gender, target_age_group, target_interests "
              "FROM ads")
FACT_AD_EVENT_SQL = ('SELECT event_id, ad_id, user_id, "timestamp", CAST("timestamp" AS DATE) AS event_date, '
                     "day_of_week, time_of_day, event_type FROM ad_events")

PLATFORM_TYPE_MATRIX_SQL = f"""
WITH cells AS (
    SELECT ad_id, lower(trim(ad_platform, ' ')) AS pkey, lower(trim(ad_type, ' ')) AS tkey,
           min(trim(ad_platform, ' ')) AS plabel, min(trim(ad_type, ' ')) AS tlabel
    FROM ads GROUP BY 1, 2, 3
),
counts AS (
    SELECT c.pkey, c.tkey, min(c.plabel) AS ad_platform, min(c.tlabel) AS ad_type,
           count(DISTINCT c.ad_id) AS ads_count,
           count(e.event_id) FILTER (WHERE {KIND} = 'impression') AS impressions,
           count(e.event_id) FILTER (WHERE {KIND} = 'click') AS clicks,
           count(e.event_id) FILTER (WHERE {KIND} = 'like') AS likes,
           count(e.event_id) FILTER (WHERE {KIND} = 'share') AS shares,
           count(e.event_id) FILTER (WHERE {KIND} = 'conversion') AS conversions
    FROM cells c LEFT JOIN ad_events e ON e.ad_id = c.ad_id
    GROUP BY c.pkey, c.tkey
)
SELECT ad_platform, ad_type, CAST(ads_count AS BIGINT) AS ads_count,
       CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       CAST(likes AS BIGINT) AS likes, CAST(shares AS BIGINT) AS shares, CAST(conversions AS BIGINT) AS conversions,
       {ctr_sql('clicks', 'impressions')} AS ctr_percent
FROM counts
ORDER BY impressions DESC, ad_platform NULLS FIRST, ad_type NULLS FIRST"""

CAMPAIGN_WEEKLY_TREND_SQL = f"""
WITH links AS (
    SELECT DISTINCT a.ad_id, a.campaign_id FROM ads a
    WHERE a.campaign_id IN (SELECT campaign_id FROM campaigns)
),
weekly AS (
    SELECT l.campaign_id, CAST(date_trunc('week', CAST(e."timestamp" AS DATE)) AS DATE) AS week_start,
           count(*) FILTER (WHERE {KIND} = 'impression') AS impressions,
           count(*) FILTER (WHERE {KIND} = 'click') AS clicks
    FROM ad_events e JOIN links l ON l.ad_id = e.ad_id
    WHERE e."timestamp" IS NOT NULL
    GROUP BY 1, 2
)
SELECT w.campaign_id, w.week_start, CAST(w.impressions AS BIGINT) AS impressions, CAST(w.clicks AS BIGINT) AS clicks,
       {ctr_sql('w.clicks', 'w.impressions')} AS ctr_percent,
       CAST(coalesce(p.impressions, 0) AS BIGINT) AS prev_impressions,
       CAST(coalesce(p.clicks, 0) AS BIGINT) AS prev_clicks,
       CAST(w.impressions - coalesce(p.impressions, 0) AS BIGINT) AS impressions_change,
       {ctr_sql('w.clicks', 'w.impressions')} - {ctr_sql('p.clicks', 'p.impressions')} AS ctr_change
FROM weekly w LEFT JOIN weekly p ON p.campaign_id = w.campaign_id AND p.week_start = w.week_start - 7
ORDER BY w.campaign_id, w.week_start"""
