"""Pacing, retention, attribution and funnel reports over the stored tables.

``*_SQL`` constants restate a report in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from adpulse.config import new_work_dir
from adpulse.operators import journeys
from adpulse.plans._sql import KIND, ctr_sql, ratio_sql
from adpulse.sources.storage import write_parquet
from adpulse.sources.tables import read_core

# Reporting time of the pacing report unless it is given one.
PACING_TIME = datetime.datetime(2025, 9, 1)


def campaign_pacing(spark: SparkSession, tables_dir: str, as_of: datetime.datetime = PACING_TIME) -> DataFrame:
    """Elapsed share of each flight against its delivered impressions."""
    t = read_core(spark, tables_dir)
    return journeys.campaign_pacing(t.campaigns, t.ads, t.events, as_of)


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new people still active in later months."""
    t = read_core(spark, tables_dir)
    return journeys.user_retention_cohorts(t.users, t.events)


def attribute_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversion with the click it is credited to.  Also writes the
    number of credited conversions per campaign beside the stored result."""
    t = read_core(spark, tables_dir)
    out_dir = new_work_dir(spark, "attribute_conversions")
    write_parquet(journeys.attribute_conversions(t.ads, t.events), f"{out_dir}/conversions")
    attributed = spark.read.parquet(f"{out_dir}/conversions")
    write_parquet(journeys.credited_by_campaign(attributed), f"{out_dir}/credited_by_campaign")
    return attributed


def campaign_audience_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached, clicking and converting people per campaign."""
    t = read_core(spark, tables_dir)
    return journeys.campaign_audience_funnel(t.campaigns, t.ads, t.events)


# Events with the campaigns they reach, once per distinct (ad, campaign) pair.
_REACHING = f"""
reaching AS (
    SELECT l.campaign_id, e.user_id, e."timestamp" AS seen_at, {KIND} AS kind
    FROM ad_events e JOIN (SELECT DISTINCT ad_id, campaign_id FROM ads) l ON l.ad_id = e.ad_id
    WHERE e."timestamp" IS NOT NULL
)"""

CAMPAIGN_PACING_SQL = f"""
WITH {_REACHING},
flights AS (SELECT campaign_id, min(start_date) AS start_date, max(end_date) AS end_date FROM campaigns GROUP BY 1),
counted AS (
    SELECT f.*, count(r.seen_at) FILTER (WHERE r.seen_at < TIMESTAMP '2025-09-01') AS delivered, count(r.seen_at) AS lifetime,
           CASE WHEN end_date >= start_date THEN end_date - start_date + 1 END AS days,
           greatest(0, least(DATE '2025-09-01' - start_date, end_date - start_date + 1)) AS elapsed
    FROM flights f LEFT JOIN reaching r ON r.campaign_id = f.campaign_id AND r.kind = 'impression'
    GROUP BY f.campaign_id, start_date, end_date
),
shares AS (
    SELECT *, {ratio_sql('100 * elapsed', 'days', 2)} AS elapsed_percent, {ctr_sql('delivered', 'lifetime')} AS delivered_percent
    FROM counted
)
SELECT campaign_id, start_date, end_date, elapsed_percent, delivered, lifetime, delivered_percent,
       CAST(delivered_percent - elapsed_percent AS DECIMAL(38,2)) AS pacing_gap
FROM shares"""

USER_RETENTION_COHORTS_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM ad_events
    WHERE "timestamp" IS NOT NULL AND user_id IN (SELECT user_id FROM users)
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1),
counted AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later, count(*) AS active_users
    FROM active JOIN cohorts USING (user_id) GROUP BY 1, 2
)
SELECT cohort_month, months_later, cohort_users, active_users, {ctr_sql('active_users', 'cohort_users')} AS retention_percent
FROM counted JOIN sizes USING (cohort_month)"""

ATTRIBUTE_CONVERSIONS_SQL = f"""
WITH clicks AS (
    SELECT user_id, "timestamp" AS at, min(ad_id) AS ad_id FROM ad_events
    WHERE {KIND} = 'click' AND ad_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
),
conversions AS (SELECT event_id, user_id, ad_id, "timestamp" AS converted_at FROM ad_events WHERE {KIND} = 'conversion'),
last_clicks AS (
    SELECT v.user_id, v.converted_at, max(c.at) AS clicked_at
    FROM (SELECT DISTINCT user_id, converted_at FROM conversions) v
    JOIN clicks c ON c.user_id = v.user_id AND c.at BETWEEN v.converted_at - INTERVAL 30 DAY AND v.converted_at
    GROUP BY 1, 2
)
SELECT v.event_id, v.user_id, v.ad_id, v.converted_at, l.clicked_at, c.ad_id AS clicked_ad_id,
       (SELECT min(a.campaign_id) FROM ads a WHERE a.ad_id = c.ad_id) AS clicked_campaign_id
FROM conversions v
LEFT JOIN last_clicks l ON l.user_id = v.user_id AND l.converted_at = v.converted_at
LEFT JOIN clicks c ON c.user_id = l.user_id AND c.at = l.clicked_at"""

CAMPAIGN_AUDIENCE_FUNNEL_SQL = f"""
WITH {_REACHING},
named AS (SELECT * FROM reaching WHERE user_id IS NOT NULL),
reached AS (SELECT campaign_id, user_id, min(seen_at) AS first, count(*) AS n FROM named WHERE kind = 'impression' GROUP BY 1, 2),
clicked AS (
    SELECT campaign_id, user_id, min(seen_at) AS clicked FROM named JOIN reached USING (campaign_id, user_id)
    WHERE kind = 'click' AND seen_at >= first GROUP BY 1, 2
),
converted AS (
    SELECT DISTINCT campaign_id, user_id FROM named JOIN clicked USING (campaign_id, user_id)
    WHERE kind = 'conversion' AND seen_at >= clicked
),
totals AS (
    SELECT campaign_id, CAST(sum(n) AS BIGINT) AS impressions, count(*) AS reached_users FROM reached GROUP BY 1
)
SELECT c.campaign_id, coalesce(impressions, 0), coalesce(reached_users, 0), {ratio_sql('impressions', 'reached_users', 2)},
       (SELECT count(*) FROM clicked k WHERE k.campaign_id = c.campaign_id),
       (SELECT count(*) FROM converted k WHERE k.campaign_id = c.campaign_id)
FROM (SELECT DISTINCT campaign_id FROM campaigns) c LEFT JOIN totals t ON t.campaign_id = c.campaign_id"""
