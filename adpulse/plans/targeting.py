"""Reports on whom ads reach, and predicted clicks."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import targeting
from adpulse.plans._sql import KIND, ctr_sql
from adpulse.sources.tables import read_core

# Clicks are learnt from the events before the last month of the reporting period.
LEARNT_UNTIL = datetime.datetime(2025, 11, 1)


def ad_targeting_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad, the impressions that reached its target gender, age group and interests."""
    t = read_core(spark, tables_dir)
    return targeting.ad_targeting_match(t.ads, t.users, t.events)


def predict_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted chance of a click for every event of the last month."""
    t = read_core(spark, tables_dir)
    return targeting.predict_clicks(t.users, t.ads, t.events, LEARNT_UNTIL)


def compare_campaign_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ads of a campaign are clicked more or less often than its others."""
    t = read_core(spark, tables_dir)
    return targeting.compare_campaign_ads(t.campaigns, t.ads, t.events)


# ---------------------------------------------------------------- reference SQL

COMPARE_CAMPAIGN_ADS_SQL = f"""
WITH counted AS (
    SELECT p.campaign_id, p.ad_id, count(*) FILTER ({KIND} = 'impression') AS impressions, count(*) FILTER ({KIND} = 'click') AS clicks
    FROM (SELECT DISTINCT campaign_id, ad_id FROM ads WHERE campaign_id IN (SELECT campaign_id FROM campaigns)) p
    LEFT JOIN ad_events e ON e.ad_id = p.ad_id
    GROUP BY p.campaign_id, p.ad_id
),
totals AS (
    SELECT *, sum(impressions) OVER (PARTITION BY campaign_id) AS shown, sum(clicks) OVER (PARTITION BY campaign_id) AS clicked FROM counted
),
expected AS (
    SELECT *, CAST(clicked AS DOUBLE) * impressions / nullif(shown, 0) AS expected_clicks, impressions / nullif(shown, 0) AS share FROM totals
),
scored AS (
    SELECT *, round((clicks - expected_clicks) / nullif(sqrt(expected_clicks * (1 - share)), 0), 4) AS z_score FROM expected
)
SELECT campaign_id, ad_id, impressions, clicks, expected_clicks, z_score,
       CASE WHEN clicked * impressions < 5 * shown OR z_score IS NULL THEN 'unclear' WHEN z_score > 1.96 THEN 'better'
            WHEN z_score < -1.96 THEN 'worse' ELSE 'unclear' END AS verdict
FROM scored"""


def _gender(column: str) -> str:
    return f"CASE lower(trim({column}, ' ')) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE lower(trim({column}, ' ')) END"


def _topics(column: str) -> str:
    return f"list_filter(list_transform(string_split(lower({column}), ','), lambda x: trim(x, ' ')), lambda x: x <> '')"


def _open(column: str) -> str:
    return f"coalesce(lower(trim({column}, ' ')) IN ('', 'all'), true)"


AD_TARGETING_MATCH_SQL = f"""
WITH shown AS (
    SELECT ad_id, user_id, count(*) AS n FROM ad_events WHERE {KIND} = 'impression' GROUP BY ad_id, user_id
),
pairs AS (
    SELECT s.ad_id, s.user_id, s.n,
           {_open('a.target_gender')} OR coalesce({_gender('a.target_gender')} = {_gender('u.user_gender')}, false) AS g,
           {_open('a.target_age_group')}
               OR coalesce(lower(trim(a.target_age_group, ' ')) = lower(trim(u.age_group, ' ')), false) AS o,
           {_open('a.target_interests')}
               OR coalesce(list_has_any({_topics('a.target_interests')}, {_topics('u.interests')}), false) AS i
    FROM shown s JOIN ads a ON a.ad_id = s.ad_id JOIN users u ON u.user_id = s.user_id
),
reached AS (
    SELECT ad_id, user_id, n, bool_or(g) AS g, bool_or(o) AS o, bool_or(i) AS i, bool_or(g AND o AND i) AS t
    FROM pairs GROUP BY ad_id, user_id, n
),
counted AS (
    SELECT ad_id, sum(n) AS impressions, sum(n) FILTER (g) AS gender_matches, sum(n) FILTER (o) AS age_matches,
           sum(n) FILTER (i) AS interest_matches, sum(n) FILTER (t) AS on_target
    FROM reached GROUP BY ad_id
),
filled AS (
    SELECT a.ad_id, CAST(coalesce(impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(gender_matches, 0) AS BIGINT) AS gender_matches,
           CAST(coalesce(age_matches, 0) AS BIGINT) AS age_matches, CAST(coalesce(interest_matches, 0) AS BIGINT) AS interest_matches,
           CAST(coalesce(on_target, 0) AS BIGINT) AS on_target
    FROM (SELECT DISTINCT ad_id FROM ads) a LEFT JOIN counted c ON c.ad_id = a.ad_id
)
SELECT *, {ctr_sql('on_target', 'impressions')} AS on_target_percent FROM filled"""
