"""Declared schemas, keys and column rules of the advertising tables.

Tables are always read against these schemas; types are never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(14, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("user_id", StringType()),
    ("user_gender", StringType()),
    ("user_age", IntegerType()),
    ("age_group", StringType()),
    ("country", StringType()),
    ("location", StringType()),
    ("interests", StringType()),
)

CAMPAIGNS = _schema(
    ("campaign_id", LongType()),
    ("name", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("duration_days", IntegerType()),
    ("total_budget", MONEY),
)

ADS = _schema(
    ("ad_id", LongType()),
    ("campaign_id", LongType()),
    ("ad_platform", StringType()),
    ("ad_type", StringType()),
    ("target_gender", StringType()),
    ("target_age_group", StringType()),
    ("target_interests", StringType()),
)

AD_EVENTS = _schema(
    ("event_id", LongType()),
    ("ad_id", LongType()),
    ("user_id", StringType()),
    ("timestamp", TimestampNTZType()),
    ("day_of_week", StringType()),
    ("time_of_day", StringType()),
    ("event_type", StringType()),
)

LANDED_FILES = _schema(
    ("file_id", LongType()),
    ("feed", StringType()),
    ("file_name", StringType()),
    ("landed_at", TimestampNTZType()),
    ("content", StringType()),
)

AD_CHANGES = _schema(
    ("change_id", LongType()),
    ("ad_id", LongType()),
    ("ad_platform", StringType()),
    ("ad_type", StringType()),
    ("target_gender", StringType()),
    ("target_age_group", StringType()),
    ("target_interests", StringType()),
    ("changed_by", StringType()),
    ("changed_at", TimestampNTZType()),
)

REMOVALS = _schema(
    ("request_id", LongType()),
    ("entity_name", StringType()),
    ("entity_id", StringType()),
    ("requested_at", TimestampNTZType()),
    ("reason", StringType()),
)

CAMPAIGN_REMAPS = _schema(
    ("remap_id", LongType()),
    ("old_campaign_id", LongType()),
    ("new_campaign_id", LongType()),
    ("requested_at", TimestampNTZType()),
)

DAILY_FACT = _schema(
    ("campaign_id", LongType()),
    ("event_date", DateType()),
    ("impressions", LongType()),
    ("clicks", LongType()),
    ("likes", LongType()),
    ("shares", LongType()),
    ("conversions", LongType()),
)

RISK_FLAGS = _schema(
    ("campaign_id", LongType()),
    ("risk_level", StringType()),
    ("reason", StringType()),
    ("updated_at", TimestampNTZType()),
)

AUDIT_LOG = _schema(
    ("audit_id", LongType()),
    ("entity_name", StringType()),
    ("entity_id", StringType()),
    ("action", StringType()),
    ("changed_by", StringType()),
    ("changed_at", TimestampNTZType()),
    ("details", StringType()),
)

# What a job records about the requests it handled, and about applied ones.
HANDLED_REQUESTS = _schema(
    ("request_table", StringType()),
    ("request_id", LongType()),
    ("entity_name", StringType()),
    ("entity_id", StringType()),
    ("action", StringType()),
    ("applied", BooleanType()),
)

CHANGE_LOG = StructType([*AUDIT_LOG.fields, *HANDLED_REQUESTS.fields[:2]])

# Processed files, and where each loaded row comes from.
FILE_LEDGER = _schema(
    ("file_id", LongType()),
    ("file_name", StringType()),
    ("feed", StringType()),
    ("rows_loaded", LongType()),
    ("rows_rejected", LongType()),
)

LANDED_FROM = _schema(
    ("file_id", LongType()),
    ("file_name", StringType()),
    ("landed_at", TimestampNTZType()),
    ("line_no", LongType()),
)

REMAP_OUTCOME = _schema(
    ("remap_id", LongType()),
    ("old_campaign_id", LongType()),
    ("new_campaign_id", LongType()),
    ("applied", BooleanType()),
    ("campaigns_changed", LongType()),
    ("ads_changed", LongType()),
)

TABLES: dict[str, StructType] = {
    "users": USERS,
    "campaigns": CAMPAIGNS,
    "ads": ADS,
    "ad_events": AD_EVENTS,
    "landed_files": LANDED_FILES,
    "ad_changes": AD_CHANGES,
    "removals": REMOVALS,
    "campaign_remaps": CAMPAIGN_REMAPS,
}

# The four core tables, parents first, and the key each one declares.
CORE_TABLES = ("users", "campaigns", "ads", "ad_events")
PRIMARY_KEYS = {"users": "user_id", "campaigns": "campaign_id", "ads": "ad_id", "ad_events": "event_id"}


@dataclass(frozen=True)
class ColumnRule:
    """What one column must satisfy: presence, an allowed set (compared
    ignoring case, untrimmed) and a maximum length in characters."""

    column: str
    required: bool = False
    allowed: tuple[str, ...] | None = None
    max_length: int | None = None


# Declared NOT NULL, ENUM and VARCHAR(n) rules of the core tables.
COLUMN_RULES: dict[str, tuple[ColumnRule, ...]] = {
    "users": (
        ColumnRule("user_id", required=True, max_length=50),
        ColumnRule("user_gender", allowed=("male", "female", "other")),
        ColumnRule("age_group", max_length=20),
        ColumnRule("country", max_length=50),
        ColumnRule("location", max_length=100),
        ColumnRule("interests", max_length=255),
    ),
    "campaigns": (
        ColumnRule("campaign_id", required=True),
        ColumnRule("name", required=True, max_length=150),
    ),
    "ads": (
        ColumnRule("ad_id", required=True),
        ColumnRule("campaign_id", required=True),
        ColumnRule("ad_platform", max_length=50),
        ColumnRule("ad_type", max_length=50),
        ColumnRule("target_gender", max_length=50),
        ColumnRule("target_age_group", max_length=50),
        ColumnRule("target_interests", max_length=255),
    ),
    "ad_events": (
        ColumnRule("event_id", required=True),
        ColumnRule("ad_id", required=True),
        ColumnRule("user_id", max_length=50),
        ColumnRule("day_of_week", max_length=20),
        ColumnRule("time_of_day", max_length=20),
        ColumnRule("event_type", max_length=30),
    ),
}
