"""Data-quality checks on the raw tables.

They only report rows; run them before cleaning and enforcement, or most of
them can never fire.  Orphan checks first reduce the large event table to
its distinct keys, anti-join those against the parent, and only then pick
the offending events with a semi-join, so events are never shuffled whole.
The offending key sets are stored and counted before that join, and
broadcast only within a fixed size; of a larger set a summary is broadcast, which
rules out most other events before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.rows import possible_matches, sized_key_set
from adpulse.functions.time import event_date
from adpulse.operators.performance import ad_campaign_pairs


def dq_row_counts(users: DataFrame, campaigns: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """Four rows ``(table_name, row_count)`` counting stored rows."""
    parts = [("users", users), ("campaigns", campaigns), ("ads", ads), ("ad_events", events)]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in parts]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, cnt)`` for every non-NULL key stored in two or more rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def dq_duplicate_users(users: DataFrame) -> DataFrame:
    return repeated_keys(users, "user_id")


def dq_duplicate_campaigns(campaigns: DataFrame) -> DataFrame:
    return repeated_keys(campaigns, "campaign_id")


def dq_duplicate_ads(ads: DataFrame) -> DataFrame:
    return repeated_keys(ads, "ad_id")


def dq_duplicate_events(events: DataFrame) -> DataFrame:
    return repeated_keys(events, "event_id")


def dq_incomplete_users(users: DataFrame) -> DataFrame:
    """Users missing gender or age (blank gender is not missing)."""
    return users.where(F.col("user_gender").isNull() | F.col("user_age").isNull())


def dq_ads_missing_campaign(ads: DataFrame) -> DataFrame:
    return ads.where(F.col("campaign_id").isNull())


def dq_incomplete_events(events: DataFrame) -> DataFrame:
    """Events missing ad, time or type; a NULL user alone is allowed."""
    return events.where(F.col("ad_id").isNull() | F.col("timestamp").isNull() | F.col("event_type").isNull())


def dq_inverted_campaign_dates(campaigns: DataFrame) -> DataFrame:
    """Campaign rows whose end date is strictly before the start date."""
    return campaigns.where(F.col("end_date") < F.col("start_date"))


def dq_events_outside_campaign(events: DataFrame, ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Events dated outside a flight window of a campaign their ad reaches.

    One row per event row and reached window ``(campaign_id, start_date,
    end_date)``; both boundary days are inside.  The window test is done on
    distinct (ad_id, event_date) pairs first, and events are then matched on
    that pair, which spreads a hot ad over its days.
    """
    windows = (
        campaigns.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("campaign_id", "start_date", "end_date")
        .distinct()
    )
    dated = events.where(F.col("timestamp").isNotNull() & F.col("ad_id").isNotNull()).withColumn(
        "_date", event_date()
    )
    bad_days, n_days = sized_key_set(
        dated.select("ad_id", "_date")
        .distinct()
        .join(ad_campaign_pairs(ads), "ad_id")
        .join(windows, "campaign_id")
        .where((F.col("_date") < F.col("start_date")) | (F.col("_date") > F.col("end_date")))
    )
    dated = possible_matches(dated, ["ad_id", "_date"], bad_days.select("ad_id", "_date"), n_days)
    return dated.join(bad_days, ["ad_id", "_date"]).select(
        "event_id", "ad_id", "campaign_id", "timestamp", "start_date", "end_date"
    )


def dq_orphan_ads(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Ads whose campaign does not exist, NULL campaign included."""
    known = campaigns.select("campaign_id").distinct()
    missing = ads.select("campaign_id").distinct().join(known, "campaign_id", "left_anti")
    return ads.join(missing, ads["campaign_id"].eqNullSafe(missing["campaign_id"]), "left_semi")


def dq_orphan_events_by_ad(events: DataFrame, ads: DataFrame) -> DataFrame:
    """Events whose ad does not exist, NULL ad included."""
    known = ads.select("ad_id").distinct()
    missing, n_missing = sized_key_set(
        events.select(F.col("ad_id").alias("_missing_ad")).distinct()
        .join(known, F.col("_missing_ad") == F.col("ad_id"), "left_anti")
    )
    events = possible_matches(events, ["ad_id"], missing, n_missing)
    return events.join(missing, F.col("ad_id").eqNullSafe(F.col("_missing_ad")), "left_semi")


def dq_orphan_events_by_user(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events naming a user that does not exist; anonymous events are fine."""
    named = events.where(F.col("user_id").isNotNull())
    known = users.select("user_id").distinct()
    missing, n_missing = sized_key_set(named.select("user_id").distinct().join(known, "user_id", "left_anti"))
    named = possible_matches(named, ["user_id"], missing, n_missing)
    return named.join(missing, "user_id", "left_semi").select(*events.columns)


# The twelve checks of the quality report, in report order.
QUALITY_CHECKS = (
    "dq_row_counts",
    "dq_duplicate_users",
    "dq_duplicate_campaigns",
    "dq_duplicate_ads",
    "dq_incomplete_users",
    "dq_ads_missing_campaign",
    "dq_incomplete_events",
    "dq_inverted_campaign_dates",
    "dq_events_outside_campaign",
    "dq_orphan_ads",
    "dq_orphan_events_by_ad",
    "dq_orphan_events_by_user",
)


def run_quality_checks(users: DataFrame, campaigns: DataFrame, ads: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """Every check's rows, keyed by check name, in report order."""
    return {
        "dq_row_counts": dq_row_counts(users, campaigns, ads, events),
        "dq_duplicate_users": dq_duplicate_users(users),
        "dq_duplicate_campaigns": dq_duplicate_campaigns(campaigns),
        "dq_duplicate_ads": dq_duplicate_ads(ads),
        "dq_incomplete_users": dq_incomplete_users(users),
        "dq_ads_missing_campaign": dq_ads_missing_campaign(ads),
        "dq_incomplete_events": dq_incomplete_events(events),
        "dq_inverted_campaign_dates": dq_inverted_campaign_dates(campaigns),
        "dq_events_outside_campaign": dq_events_outside_campaign(events, ads, campaigns),
        "dq_orphan_ads": dq_orphan_ads(ads, campaigns),
        "dq_orphan_events_by_ad": dq_orphan_events_by_ad(events, ads),
        "dq_orphan_events_by_user": dq_orphan_events_by_user(events, users),
    }
