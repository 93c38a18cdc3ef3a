"""Constraint enforcement and referential-action jobs.

Every job writes the tables it produces (valid rows, surviving rows,
renumbered rows) and the rejected rows with their reasons to a fresh folder
under the shared work root, and returns its report read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.config import new_work_dir
from adpulse.operators import integrity
from adpulse.functions.rows import label_by_key
from adpulse.schemas import CORE_TABLES, PRIMARY_KEYS
from adpulse.sources.storage import run_together, write_parquet, write_parts
from adpulse.sources.tables import read_core, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def write_column_rule_split(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Split each table by its column rules.

    Rows are written under ``out_dir/<table>/status=valid`` and
    ``status=rejected`` (the latter with ``reasons``).  Returns the rejected
    report ``(table_name, row_key, reasons)`` read back.
    """
    def split(name: str) -> None:
        checked = integrity.column_rule_reasons(name, tables[name])
        write_parts({"valid": checked.where("reasons is null"), "rejected": checked.where("reasons is not null")},
                    f"{out_dir}/{name}", "status")

    run_together([lambda n=name: split(n) for name in CORE_TABLES])
    reports = []
    for name in CORE_TABLES:
        written = spark.read.parquet(f"{out_dir}/{name}").where(F.col("status") == "rejected")
        reports.append(integrity.rejected_row_report(name, written.select(*tables[name].columns, "reasons"), "reasons"))
    return _union(reports)


def enforce_column_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject rows breaking NOT NULL, allowed-value and length rules."""
    return write_column_rule_split(spark, read_core(spark, tables_dir).as_dict(), new_work_dir(spark, "enforce_column_rules"))


def write_kept_and_rejected(labelled: DataFrame, path: str) -> DataFrame:
    """Write rows without a ``reason`` as ``status=kept`` and the others as
    ``status=rejected``; returns both, read back with their ``status``."""
    write_parts({"kept": labelled.where("reason is null"), "rejected": labelled.where("reason is not null")}, path, "status")
    return labelled.sparkSession.read.schema(StructType([*labelled.schema.fields, StructField("status", StringType())])).parquet(path)


def write_primary_key_split(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Keep one row per key in every table, writing kept and rejected rows
    of each table apart (``status=kept`` / ``status=rejected`` with
    ``reason``).  Returns the kept rows of each table, read back."""
    def split(name: str) -> DataFrame:
        labelled = label_by_key(tables[name], PRIMARY_KEYS[name])
        return write_kept_and_rejected(labelled, f"{out_dir}/{name}").where("status = 'kept'").select(*tables[name].columns)

    kept = dict(zip(CORE_TABLES, run_together([lambda n=name: split(n) for name in CORE_TABLES])))
    return kept


def enforce_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event row per event id (same rule for the other tables); returns
    the kept events read back."""
    out_dir = new_work_dir(spark, "enforce_primary_keys")
    return write_primary_key_split(spark, read_core(spark, tables_dir).as_dict(), out_dir)["ad_events"]


def write_foreign_key_split(spark: SparkSession, users: DataFrame, campaigns: DataFrame, ads: DataFrame,
                            events: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write surviving and rejected ads and events of each table apart
    (``status=kept`` / ``status=rejected``).  Returns ``(ads_ok, events_ok,
    rejected report)`` read back."""
    labelled_ads, labelled_events = integrity.label_foreign_keys(users, campaigns, ads, events)
    back = dict(zip(("ads", "ad_events"), run_together([
        lambda: write_kept_and_rejected(labelled_ads, f"{out_dir}/ads"),
        lambda: write_kept_and_rejected(labelled_events, f"{out_dir}/ad_events"),
    ])))
    columns = {"ads": ads.columns, "ad_events": events.columns}
    kept = {n: back[n].where(F.col("status") == "kept").select(*columns[n]) for n in back}
    rejected = _union([
        integrity.rejected_row_report(n, back[n].where(F.col("status") == "rejected").select(*columns[n], "reason"),
                                      "reason")
        for n in ("ads", "ad_events")
    ])
    return kept["ads"], kept["ad_events"], rejected


def enforce_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject ads without campaign and events without ad or named user."""
    t = read_core(spark, tables_dir)
    return write_foreign_key_split(spark, t.users, t.campaigns, t.ads, t.events,
                                   new_work_dir(spark, "enforce_foreign_keys"))[2]


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply campaign and ad deletion requests with cascade; returns the
    removed rows ``(table_name, row_key)``."""
    out_dir = new_work_dir(spark, "cascade_delete")
    t = read_core(spark, tables_dir)
    campaigns, ads, events, removed = integrity.cascade_delete(
        read_table(spark, tables_dir, "removals"), t.campaigns, t.ads, t.events
    )
    write_parquet(removed, f"{out_dir}/removed")
    write_parquet(campaigns, f"{out_dir}/campaigns")
    write_parquet(ads, f"{out_dir}/ads")
    write_parquet(events, f"{out_dir}/ad_events")
    return spark.read.parquet(f"{out_dir}/removed")


def delete_users_set_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply user deletion requests, keeping their events as anonymous."""
    out_dir = new_work_dir(spark, "delete_users_set_null")
    t = read_core(spark, tables_dir)
    users, events, affected = integrity.delete_users_set_null(read_table(spark, tables_dir, "removals"), t.users, t.events)
    write_parquet(affected, f"{out_dir}/affected")
    write_parquet(users, f"{out_dir}/users")
    write_parquet(events, f"{out_dir}/ad_events")
    return spark.read.parquet(f"{out_dir}/affected")


def cascade_key_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renumber campaigns as requested and carry new ids to their ads."""
    out_dir = new_work_dir(spark, "cascade_key_update")
    t = read_core(spark, tables_dir)
    campaigns, ads, outcome = integrity.cascade_key_update(read_table(spark, tables_dir, "campaign_remaps"), t.campaigns, t.ads)
    write_parquet(outcome, f"{out_dir}/outcome")
    write_parquet(campaigns, f"{out_dir}/campaigns")
    write_parquet(ads, f"{out_dir}/ads")
    return spark.read.parquet(f"{out_dir}/outcome")


# ---------------------------------------------------------------- reference SQL

ENFORCE_COLUMN_RULES_SQL = """
WITH checked AS (
    SELECT 'users' AS table_name, user_id AS row_key, concat_ws(',',
        CASE WHEN user_id IS NULL THEN 'user_id:required' END,
        CASE WHEN length(user_id) > 50 THEN 'user_id:length' END,
        CASE WHEN user_gender IS NOT NULL AND lower(user_gender) NOT IN ('male', 'female', 'other') THEN 'user_gender:allowed' END,
        CASE WHEN length(age_group) > 20 THEN 'age_group:length' END,
        CASE WHEN length(country) > 50 THEN 'country:length' END,
        CASE WHEN length(location) > 100 THEN 'location:length' END,
        CASE WHEN length(interests) > 255 THEN 'interests:length' END) AS reasons
    FROM users
    UNION ALL
    SELECT 'campaigns', CAST(campaign_id AS VARCHAR), concat_ws(',',
        CASE WHEN campaign_id IS NULL THEN 'campaign_id:required' END,
        CASE WHEN name IS NULL THEN 'name:required' END,
        CASE WHEN length(name) > 150 THEN 'name:length' END)
    FROM campaigns
    UNION ALL
    SELECT 'ads', CAST(ad_id AS VARCHAR), concat_ws(',',
        CASE WHEN ad_id IS NULL THEN 'ad_id:required' END,
        CASE WHEN campaign_id IS NULL THEN 'campaign_id:required' END,
        CASE WHEN length(ad_platform) > 50 THEN 'ad_platform:length' END,
        CASE WHEN length(ad_type) > 50 THEN 'ad_type:length' END,
        CASE WHEN length(target_gender) > 50 THEN 'target_gender:length' END,
        CASE WHEN length(target_age_group) > 50 THEN 'target_age_group:length' END,
        CASE WHEN length(target_interests) > 255 THEN 'target_interests:length' END)
    FROM ads
    UNION ALL
    SELECT 'ad_events', CAST(event_id AS VARCHAR), concat_ws(',',
        CASE WHEN event_id IS NULL THEN 'event_id:required' END,
        CASE WHEN ad_id IS NULL THEN 'ad_id:required' END,
        CASE WHEN length(user_id) > 50 THEN 'user_id:length' END,
        CASE WHEN length(day_of_week) > 20 THEN 'day_of_week:length' END,
        CASE WHEN length(time_of_day) > 20 THEN 'time_of_day:length' END,
        CASE WHEN length(event_type) > 30 THEN 'event_type:length' END)
    FROM ad_events
)
SELECT table_name, row_key, reasons FROM checked WHERE reasons <> ''"""

ENFORCE_PRIMARY_KEYS_SQL = """
SELECT event_id, ad_id, user_id, "timestamp", day_of_week, time_of_day, event_type FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ad_id NULLS FIRST, user_id NULLS FIRST,
        "timestamp" NULLS FIRST, day_of_week NULLS FIRST, time_of_day NULLS FIRST, event_type NULLS FIRST) AS rn
    FROM ad_events WHERE event_id IS NOT NULL
) WHERE rn = 1"""

ENFORCE_FOREIGN_KEYS_SQL = """
WITH ads_ok AS (SELECT * FROM ads WHERE campaign_id IN (SELECT campaign_id FROM campaigns))
SELECT 'ads' AS table_name, CAST(ad_id AS VARCHAR) AS row_key, 'campaign missing' AS reason
FROM ads WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM campaigns)
UNION ALL
SELECT 'ad_events', CAST(event_id AS VARCHAR),
       CASE WHEN ad_id IS NULL OR ad_id NOT IN (SELECT ad_id FROM ads_ok) THEN 'ad missing' ELSE 'user missing' END
FROM ad_events
WHERE ad_id IS NULL OR ad_id NOT IN (SELECT ad_id FROM ads_ok)
   OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))"""

CASCADE_DELETE_SQL = """
WITH req AS (
    SELECT DISTINCT entity_name, CAST(entity_id AS BIGINT) AS id FROM removals
    WHERE entity_name IN ('campaigns', 'ads') AND regexp_full_match(entity_id, '-?[0-9]+')
),
gone_ads AS (
    SELECT * FROM ads
    WHERE ad_id IN (SELECT id FROM req WHERE entity_name = 'ads')
       OR campaign_id IN (SELECT id FROM req WHERE entity_name = 'campaigns')
)
SELECT 'campaigns' AS table_name, CAST(campaign_id AS VARCHAR) AS row_key FROM campaigns
WHERE campaign_id IN (SELECT id FROM req WHERE entity_name = 'campaigns')
UNION ALL SELECT 'ads', CAST(ad_id AS VARCHAR) FROM gone_ads
UNION ALL SELECT 'ad_events', CAST(event_id AS VARCHAR) FROM ad_events WHERE ad_id IN (SELECT ad_id FROM gone_ads)"""

DELETE_USERS_SET_NULL_SQL = """
WITH gone AS (
    SELECT DISTINCT user_id FROM users WHERE user_id IN (SELECT entity_id FROM removals WHERE entity_name = 'users')
)
SELECT 'users' AS table_name, user_id AS row_key, 'deleted' AS action FROM users WHERE user_id IN (SELECT user_id FROM gone)
UNION ALL
SELECT 'ad_events', CAST(event_id AS VARCHAR), 'user cleared' FROM ad_events WHERE user_id IN (SELECT user_id FROM gone)"""

CASCADE_KEY_UPDATE_SQL = """
WITH judged AS (
    SELECT r.remap_id, r.old_campaign_id, r.new_campaign_id,
           r.old_campaign_id IN (SELECT campaign_id FROM campaigns)
           AND r.new_campaign_id NOT IN (SELECT campaign_id FROM campaigns)
           AND (SELECT count(*) FROM campaign_remaps o WHERE o.new_campaign_id = r.new_campaign_id) = 1 AS applied
    FROM campaign_remaps r
)
SELECT remap_id, old_campaign_id, new_campaign_id, applied,
       CASE WHEN applied THEN (SELECT count(*) FROM campaigns c WHERE c.campaign_id = old_campaign_id) ELSE 0 END
           AS campaigns_changed,
       CASE WHEN applied THEN (SELECT count(*) FROM ads a WHERE a.campaign_id = old_campaign_id) ELSE 0 END
           AS ads_changed
FROM judged"""
