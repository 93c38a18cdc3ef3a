"""Star-schema projections for reporting tools, and their SQL view names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.time import event_date


def dim_user(users: DataFrame) -> DataFrame:
    return users.select("user_id", "user_gender", "user_age", "age_group", "country", "location", "interests")


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id", F.col("name").alias("campaign_name"), "start_date", "end_date", "duration_days", "total_budget"
    )


def dim_ad(ads: DataFrame) -> DataFrame:
    return ads.select(
        "ad_id", "campaign_id", "ad_platform", "ad_type", "target_gender", "target_age_group", "target_interests"
    )


def fact_ad_event(events: DataFrame) -> DataFrame:
    """All event columns with ``event_date`` (no zone shift) right after ``timestamp``."""
    return events.select(
        "event_id", "ad_id", "user_id", "timestamp", event_date().alias("event_date"),
        "day_of_week", "time_of_day", "event_type",
    )


# Stable names under which the projections and performance results are
# published for SQL users.
VIEW_NAMES = {
    "dim_user": "vw_dim_user",
    "dim_campaign": "vw_dim_campaign",
    "dim_ad": "vw_dim_ad",
    "fact_ad_event": "vw_fact_ad_event",
    "campaign_performance": "vw_campaign_performance",
    "ad_performance": "vw_ad_performance",
    "user_engagement": "vw_user_engagement",
}


def publish(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a session view and return the view as a DataFrame."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
