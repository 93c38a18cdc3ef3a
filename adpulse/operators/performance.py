"""Lifetime performance per campaign, per ad and per user.

Events are aggregated by ad (or by user) *before* any join, so the large
table is shuffled once, already combined map-side: an ad that carries a big
share of all events is reduced to one row per map task instead of flooding
one reducer.  The per-ad aggregate is as small as the ads table and joins to
the dimensions cheaply; adaptive execution broadcasts it when its measured
size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import (
    COUNTED_EVENT_TYPES,
    counter_aggs,
    counter_name,
    event_kind,
    sum_counters,
    with_event_kind,
    zero_if_null,
)
from adpulse.functions.rows import one_row_per_key

CAMPAIGN_TOTALS = [counter_name(t, "total_") for t in COUNTED_EVENT_TYPES]
USER_COUNTERS = [counter_name(t) for t in COUNTED_EVENT_TYPES]


def ad_event_counts(events: DataFrame, prefix: str = "") -> DataFrame:
    """``(ad_id, <counters>)`` over every stored event with a non-NULL ad."""
    return (
        with_event_kind(events.where(F.col("ad_id").isNotNull()), "ad_id")
        .groupBy("ad_id")
        .agg(*counter_aggs(prefix=prefix))
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """``(ad_id, kind, label, events)``: stored events per ad and type group.

    NULL ads and NULL types form groups of their own, so every stored event
    is counted once; ``label`` is the smallest stripped spelling of the
    group's type.  The result has one row per ad and type, however many
    events there are, and feeds several reports from one scan of events.
    """
    return events.groupBy("ad_id", event_kind().alias("kind")).agg(
        F.min(F.trim(F.col("event_type"))).alias("label"), F.count(F.lit(1)).alias("events")
    )


def ad_counts_from_types(type_counts: DataFrame, prefix: str = "") -> DataFrame:
    """``(ad_id, <counters>)`` from ``event_type_counts``, as ``ad_event_counts`` gives."""
    return (
        type_counts.where(F.col("ad_id").isNotNull())
        .groupBy("ad_id")
        .agg(*[
            F.coalesce(F.sum(F.when(F.col("kind") == t, F.col("events"))), F.lit(0)).cast("bigint")
            .alias(counter_name(t, prefix))
            for t in COUNTED_EVENT_TYPES
        ])
    )


def campaign_rows(campaigns: DataFrame) -> DataFrame:
    """One row per campaign_id: the stored row with the largest non-NULL
    budget (ties and all-NULL budgets resolved by the remaining columns)."""
    return one_row_per_key(
        campaigns, "campaign_id", order=["total_budget", "name", "start_date", "end_date", "duration_days"],
        largest=True,
    )


def ad_rows(ads: DataFrame) -> DataFrame:
    """One row per ad_id (the smallest stored row, NULL first)."""
    return one_row_per_key(ads, "ad_id")


def ad_campaign_pairs(ads: DataFrame) -> DataFrame:
    """Distinct (ad_id, campaign_id) links; an event reaches each linked campaign once."""
    return ads.where(F.col("campaign_id").isNotNull()).select("ad_id", "campaign_id").distinct()


def campaign_performance(campaigns: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """Lifetime totals per campaign, zeros for campaigns without ads or events.

    Columns: campaign_id, campaign_name, start_date, end_date, total_budget,
    total_ads, total_impressions, total_clicks, total_likes, total_shares,
    total_conversions.
    """
    return campaign_performance_from(campaigns, ads, ad_event_counts(events, prefix="total_"))


def campaign_performance_from(campaigns: DataFrame, ads: DataFrame, per_ad: DataFrame) -> DataFrame:
    """``campaign_performance`` from per-ad ``total_`` counters (one row per ad)."""
    per_campaign = (
        ad_campaign_pairs(ads)
        .join(per_ad, "ad_id", "left")
        .groupBy("campaign_id")
        .agg(F.count("ad_id").alias("total_ads"), *sum_counters(prefix="total_"))
    )
    return (
        campaign_rows(campaigns)
        .join(per_campaign, "campaign_id", "left")
        .select(
            "campaign_id",
            F.col("name").alias("campaign_name"),
            "start_date",
            "end_date",
            "total_budget",
            "total_ads",
            *CAMPAIGN_TOTALS,
        )
        .withColumns(zero_if_null("total_ads", *CAMPAIGN_TOTALS))
    )


def ad_performance(ads: DataFrame, campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Lifetime totals per ad with its campaign name and targeting.

    An ad whose campaign does not exist keeps a NULL campaign_name.
    """
    names = campaign_rows(campaigns).select("campaign_id", F.col("name").alias("campaign_name"))
    return (
        ad_rows(ads)
        .join(names, "campaign_id", "left")
        .join(ad_event_counts(events, prefix="total_"), "ad_id", "left")
        .select(
            "ad_id",
            "campaign_id",
            "campaign_name",
            "ad_platform",
            "ad_type",
            "target_gender",
            "target_age_group",
            "target_interests",
            *CAMPAIGN_TOTALS,
        )
        .withColumns(zero_if_null(*CAMPAIGN_TOTALS))
    )


def user_event_counts(events: DataFrame) -> DataFrame:
    """``(user_id, ads_seen, <counters>)`` over events of named users.

    Events are first combined per (user, ad), which also makes the distinct
    ad count a plain count; anonymous events drop out before the shuffle.
    """
    per_user_ad = (
        with_event_kind(events.where(F.col("user_id").isNotNull()), "user_id", "ad_id")
        .groupBy("user_id", "ad_id")
        .agg(*counter_aggs())
    )
    return per_user_ad.groupBy("user_id").agg(F.count("ad_id").alias("ads_seen"), *sum_counters())


def user_engagement(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per user: distinct ads interacted with and counts of each event type."""
    return (
        one_row_per_key(users, "user_id")
        .join(user_event_counts(events), "user_id", "left")
        .select(*users.columns, "ads_seen", *USER_COUNTERS)
        .withColumns(zero_if_null("ads_seen", *USER_COUNTERS))
    )
