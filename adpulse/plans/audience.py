"""Reach of campaigns from stored summaries, and activity stored by person."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import REPORTING_PERIOD_END, new_work_dir
from adpulse.operators import reach
from adpulse.sources.storage import write_parallelism, write_parquet
from adpulse.sources.tables import read_core


def campaign_reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each campaign's daily reach, then answer every month, quarter and the
    whole reported year from that."""
    t = read_core(spark, tables_dir)
    path = new_work_dir(spark, "daily_reach") + "/campaign_days"
    write_parquet(reach.daily_reach(t.campaigns, t.ads, t.events), path)
    return reach.reach_in_ranges(spark.read.parquet(path), reach.calendar_ranges(REPORTING_PERIOD_END.year))


def store_by_person(rows: DataFrame, table: str, path: str, buckets: int, spread: str) -> DataFrame:
    """Store ``rows`` as ``table``, in buckets by ``user_id``.

    Two tables with as many buckets are joined, or grouped, by person without
    moving their rows.  Rows without a person are written by many tasks, dealt by
    the column ``spread``."""
    placed = rows.repartition(buckets, F.coalesce("user_id", F.col(spread).cast("string")))
    placed.write.bucketBy(buckets, "user_id").sortBy("user_id").option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)


def rows_per_person(users: DataFrame, events: DataFrame) -> DataFrame:
    """``user_rows`` and ``event_rows`` of every person in either table."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    both = counted(users, "user_rows").join(counted(events, "event_rows"), "user_id", "full")
    return both.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("user_rows", "event_rows")])


def layout_activity_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store users and events by person, and count both per person from there."""
    t, work, run = read_core(spark, tables_dir), new_work_dir(spark, "activity_by_user"), uuid.uuid4().hex
    buckets = write_parallelism(t.events)
    users = store_by_person(t.users, f"users_by_person_{run}", f"{work}/users", buckets, "location")
    events = store_by_person(t.events, f"events_by_person_{run}", f"{work}/ad_events", buckets, "event_id")
    return rows_per_person(users, events)


# ---------------------------------------------------------------- reference SQL

LAYOUT_ACTIVITY_BY_USER_SQL = """
SELECT user_id, CAST(sum(u) AS BIGINT) AS user_rows, CAST(sum(e) AS BIGINT) AS event_rows
FROM (SELECT user_id, 1 AS u, 0 AS e FROM users UNION ALL SELECT user_id, 0, 1 FROM ad_events)
WHERE user_id IS NOT NULL GROUP BY user_id"""

# Exact counts, against which the estimates are held.
EXACT_REACH_SQL = """
WITH days AS (SELECT CAST(range AS DATE) AS m FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
ranges AS (
    SELECT m AS range_start, CAST(m + INTERVAL 1 MONTH AS DATE) - 1 AS range_end FROM days
    UNION ALL SELECT m, CAST(m + INTERVAL 3 MONTH AS DATE) - 1 FROM days WHERE month(m) % 3 = 1
    UNION ALL SELECT DATE '2025-01-01', DATE '2025-12-31'
)
SELECT a.campaign_id, r.range_start, r.range_end, count(*) AS impressions, count(DISTINCT e.user_id) AS reached_users
FROM ad_events e JOIN (SELECT DISTINCT ad_id, campaign_id FROM ads WHERE campaign_id IN (SELECT campaign_id FROM campaigns)) a
    ON a.ad_id = e.ad_id
JOIN ranges r ON CAST(e."timestamp" AS DATE) BETWEEN r.range_start AND r.range_end
WHERE lower(trim(e.event_type, ' ')) = 'impression' AND e.user_id IS NOT NULL
GROUP BY ALL"""
