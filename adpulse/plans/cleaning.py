"""Cleaning jobs: each rule on its own, and the whole cleaning run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adpulse.config import new_work_dir
from adpulse.operators import cleaning
from adpulse.schemas import CORE_TABLES
from adpulse.sources.storage import write_parquet
from adpulse.sources.tables import read_core, read_table


def clean_trim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_trim_users(read_table(spark, tables_dir, "users"))


def clean_trim_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_trim_campaigns(read_table(spark, tables_dir, "campaigns"))


def clean_trim_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_trim_ads(read_table(spark, tables_dir, "ads"))


def clean_trim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_trim_events(read_table(spark, tables_dir, "ad_events"))


def clean_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_gender(read_table(spark, tables_dir, "users"))


def clean_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_budget(read_table(spark, tables_dir, "campaigns"))


def clean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_age(read_table(spark, tables_dir, "users"))


def write_clean_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean and write the four core tables to ``out_dir/<table>``.

    Returns ``(table_name, row_count, rows_changed)``.  The counts are
    observed while the cleaned rows are written, in the same pass.
    """
    rows = []
    for name in CORE_TABLES:
        flagged = cleaning.cleaned_with_change_flag(name, tables[name])
        seen = Observation(f"clean_{name}")
        observed = flagged.observe(
            seen,
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_changed")).alias("rows_changed"),
        )
        write_parquet(observed.drop("_changed"), f"{out_dir}/{name}")
        metrics = seen.get
        rows.append((name, int(metrics["row_count"]), int(metrics["rows_changed"])))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rows_changed bigint")


def clean_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every cleaning rule in order, write the cleaned tables and
    report how many rows changed per table."""
    return write_clean_tables(spark, read_core(spark, tables_dir).as_dict(), new_work_dir(spark, "clean_all_tables"))


# ---------------------------------------------------------------- reference SQL

CLEAN_TRIM_USERS_SQL = """
SELECT user_id, trim(user_gender, ' ') AS user_gender, user_age, trim(age_group, ' ') AS age_group,
       trim(country, ' ') AS country, trim(location, ' ') AS location, trim(interests, ' ') AS interests
FROM users"""

CLEAN_TRIM_CAMPAIGNS_SQL = """
SELECT campaign_id, trim(name, ' ') AS name, start_date, end_date, duration_days, total_budget FROM campaigns"""

CLEAN_TRIM_ADS_SQL = """
SELECT ad_id, campaign_id, trim(ad_platform, ' ') AS ad_platform, trim(ad_type, ' ') AS ad_type,
       trim(target_gender, ' ') AS target_gender, trim(target_age_group, ' ') AS target_age_group,
       trim(target_interests, ' ') AS target_interests
FROM ads"""

CLEAN_TRIM_EVENTS_SQL = """
SELECT event_id, ad_id, user_id, "timestamp", trim(day_of_week, ' ') AS day_of_week,
       trim(time_of_day, ' ') AS time_of_day, trim(event_type, ' ') AS event_type
FROM ad_events"""

_GENDER = """CASE WHEN lower(user_gender) IN ('m', 'male') THEN 'Male'
                  WHEN lower(user_gender) IN ('f', 'female') THEN 'Female' ELSE user_gender END"""

CLEAN_GENDER_SQL = f"""
SELECT user_id, {_GENDER} AS user_gender, user_age, age_group, country, location, interests FROM users"""

CLEAN_BUDGET_SQL = """
SELECT campaign_id, name, start_date, end_date, duration_days,
       CASE WHEN total_budget >= 0 THEN total_budget ELSE CAST(0 AS DECIMAL(14,2)) END AS total_budget
FROM campaigns"""

CLEAN_AGE_SQL = """
SELECT user_id, user_gender, CASE WHEN user_age BETWEEN 0 AND 110 THEN user_age END AS user_age,
       age_group, country, location, interests
FROM users"""

CLEAN_ALL_TABLES_SQL = """
WITH u AS (
    SELECT *, trim(user_gender, ' ') AS g FROM users
),
u2 AS (
    SELECT (u.user_gender IS DISTINCT FROM CASE WHEN lower(g) IN ('m', 'male') THEN 'Male'
                                                WHEN lower(g) IN ('f', 'female') THEN 'Female' ELSE g END)
        OR (user_age IS DISTINCT FROM CASE WHEN user_age BETWEEN 0 AND 110 THEN user_age END)
        OR (age_group IS DISTINCT FROM trim(age_group, ' ')) OR (country IS DISTINCT FROM trim(country, ' '))
        OR (location IS DISTINCT FROM trim(location, ' ')) OR (interests IS DISTINCT FROM trim(interests, ' ')) AS ch
    FROM u
)
SELECT 'users' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE ch) AS rows_changed FROM u2
UNION ALL
SELECT 'campaigns', count(*), count(*) FILTER (WHERE (name IS DISTINCT FROM trim(name, ' '))
    OR (total_budget IS DISTINCT FROM CASE WHEN total_budget >= 0 THEN total_budget ELSE 0 END)) FROM campaigns
UNION ALL
SELECT 'ads', count(*), count(*) FILTER (WHERE (ad_platform IS DISTINCT FROM trim(ad_platform, ' '))
    OR (ad_type IS DISTINCT FROM trim(ad_type, ' ')) OR (target_gender IS DISTINCT FROM trim(target_gender, ' '))
    OR (target_age_group IS DISTINCT FROM trim(target_age_group, ' '))
    OR (target_interests IS DISTINCT FROM trim(target_interests, ' '))) FROM ads
UNION ALL
SELECT 'ad_events', count(*), count(*) FILTER (WHERE (day_of_week IS DISTINCT FROM trim(day_of_week, ' '))
    OR (time_of_day IS DISTINCT FROM trim(time_of_day, ' ')) OR (event_type IS DISTINCT FROM trim(event_type, ' ')))
FROM ad_events"""
