"""Reports on clicks worth paying for, edited ads and expected impressions.

``*_SQL`` constants restate a report in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import outcomes
from adpulse.plans._sql import KIND, ctr_sql
from adpulse.sources.tables import read_core, read_table

# The last month of the reporting period, which the forecast is held against.
FORECAST_START = datetime.date(2025, 11, 1)
FORECAST_DAYS = 30


def flag_repeat_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click, and whether it counts or repeats an earlier one."""
    return outcomes.flag_repeat_clicks(read_core(spark, tables_dir).events)


def ad_edit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every edited ad did before and after each of its edits."""
    t = read_core(spark, tables_dir)
    return outcomes.ad_edit_impact(t.ads, read_table(spark, tables_dir, "ad_changes"), t.events)


def forecast_campaign_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign's expected impressions per day of the last month, beside the actual ones."""
    t = read_core(spark, tables_dir)
    return outcomes.forecast_campaign_impressions(t.campaigns, t.ads, t.events, FORECAST_START, FORECAST_DAYS)


# ---------------------------------------------------------------- reference SQL

FLAG_REPEAT_CLICKS_SQL = f"""
WITH RECURSIVE clicks AS (
    SELECT event_id, ad_id, user_id, timestamp FROM ad_events WHERE {KIND} = 'click'
),
counted AS (
    SELECT ad_id, user_id, min(timestamp) AS at FROM clicks
    WHERE ad_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ad_id, user_id
    UNION ALL
    SELECT l.ad_id, l.user_id, min(c.timestamp) FROM counted l
    JOIN clicks c ON c.ad_id = l.ad_id AND c.user_id = l.user_id AND c.timestamp >= l.at + INTERVAL 24 HOUR
    GROUP BY l.ad_id, l.user_id
)
SELECT c.event_id, c.ad_id, c.user_id, c.timestamp,
       CASE WHEN c.ad_id IS NOT NULL AND c.user_id IS NOT NULL AND c.timestamp IS NOT NULL
            THEN l.at IS NOT NULL AND row_number() OVER (PARTITION BY c.ad_id, c.user_id, c.timestamp ORDER BY c.event_id) = 1 END AS counted
FROM clicks c LEFT JOIN counted l ON l.ad_id = c.ad_id AND l.user_id = c.user_id AND l.at = c.timestamp"""

AD_EDIT_IMPACT_SQL = f"""
WITH edits AS (
    SELECT ad_id, row_number() OVER edited AS version, change_id, changed_at AS valid_from, ad_platform
    FROM ad_changes WHERE ad_id IN (SELECT ad_id FROM ads)
    WINDOW edited AS (PARTITION BY ad_id ORDER BY changed_at, change_id)
),
versions AS (
    SELECT * FROM edits
    UNION ALL
    SELECT ad_id, 0, NULL, NULL, CASE WHEN count(*) = count(ad_platform) THEN min(ad_platform) END
    FROM ads WHERE ad_id IN (SELECT ad_id FROM edits) GROUP BY ad_id
),
spans AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY ad_id ORDER BY version) AS valid_to FROM versions
),
counted AS (
    SELECT s.ad_id, s.version, s.change_id, s.valid_from, s.valid_to, s.ad_platform,
           count(*) FILTER ({KIND} = 'impression') AS impressions, count(*) FILTER ({KIND} = 'click') AS clicks
    FROM spans s LEFT JOIN ad_events e ON e.ad_id = s.ad_id AND e.timestamp IS NOT NULL
        AND (s.valid_from IS NULL OR e.timestamp >= s.valid_from) AND (s.valid_to IS NULL OR e.timestamp < s.valid_to)
    GROUP BY ALL
),
rated AS (SELECT *, {ctr_sql('clicks', 'impressions')} AS ctr_percent FROM counted)
SELECT *, ctr_percent - lag(ctr_percent) OVER (PARTITION BY ad_id ORDER BY version) AS ctr_change FROM rated"""
