"""Headline KPIs, rankings, cost metrics, audience segments and churn."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import CHURN_DAYS, REPORTING_PERIOD_END
from adpulse.functions.metrics import counter_aggs, ctr_percent, ratio_half_up, with_event_kind
from adpulse.functions.rows import one_row_per_key
from adpulse.functions.text import group_key, stripped
from adpulse.functions.time import ntz_literal
from adpulse.operators.performance import ad_event_counts


def kpi_totals(users: DataFrame, events: DataFrame) -> DataFrame:
    """One row: stored user rows and stored event rows (repeats count)."""
    user_rows = users.agg(F.count(F.lit(1)).alias("total_users")).withColumn("total_events", F.lit(0).cast("bigint"))
    event_rows = events.agg(F.count(F.lit(1)).alias("total_events")).withColumn("total_users", F.lit(0).cast("bigint"))
    return (
        user_rows.unionByName(event_rows)
        .agg(F.sum("total_users").cast("bigint").alias("total_users"), F.sum("total_events").cast("bigint").alias("total_events"))
    )


def totals_from_types(users: DataFrame, type_counts: DataFrame) -> DataFrame:
    """``kpi_totals`` with the event rows counted from ``event_type_counts``."""
    user_rows = users.agg(F.count(F.lit(1)).alias("total_users")).withColumn("total_events", F.lit(0).cast("bigint"))
    event_rows = type_counts.agg(F.sum("events").alias("total_events")).withColumn("total_users", F.lit(0).cast("bigint"))
    return (
        user_rows.unionByName(event_rows)
        .agg(F.sum("total_users").cast("bigint").alias("total_users"),
             F.coalesce(F.sum("total_events"), F.lit(0)).cast("bigint").alias("total_events"))
    )


def kpi_event_mix(events: DataFrame) -> DataFrame:
    """Events per type group (spaces stripped, case folded), largest first.

    Each group shows its smallest stripped spelling; NULL types form a group.
    """
    return (
        events.select(group_key("event_type").alias("_key"), stripped("event_type").alias("_label"))
        .groupBy("_key")
        .agg(F.min("_label").alias("event_type"), F.count(F.lit(1)).alias("event_count"))
        .select("event_type", "event_count")
        .orderBy(F.desc("event_count"), F.asc_nulls_first("event_type"))
    )


def event_mix_from_types(type_counts: DataFrame) -> DataFrame:
    """``kpi_event_mix`` from ``event_type_counts``."""
    return (
        type_counts.groupBy("kind")
        .agg(F.min("label").alias("event_type"), F.sum("events").cast("bigint").alias("event_count"))
        .select("event_type", "event_count")
        .orderBy(F.desc("event_count"), F.asc_nulls_first("event_type"))
    )


def overall_ctr_from_types(type_counts: DataFrame) -> DataFrame:
    """``kpi_overall_ctr`` from ``event_type_counts``; all NULL on no events."""
    totals = type_counts.agg(
        F.sum(F.when(F.col("kind") == "impression", F.col("events")).otherwise(0)).cast("bigint").alias("impressions"),
        F.sum(F.when(F.col("kind") == "click", F.col("events")).otherwise(0)).cast("bigint").alias("clicks"),
    )
    return totals.withColumn("ctr_percent", ctr_percent(F.col("clicks"), F.col("impressions")))


def kpi_overall_ctr(events: DataFrame) -> DataFrame:
    """One global row: impressions, clicks, ctr_percent; all NULL on no events."""
    kinds = with_event_kind(events)
    totals = kinds.agg(
        F.sum(F.when(F.col("kind") == "impression", 1).otherwise(0)).cast("bigint").alias("impressions"),
        F.sum(F.when(F.col("kind") == "click", 1).otherwise(0)).cast("bigint").alias("clicks"),
    )
    return totals.withColumn("ctr_percent", ctr_percent(F.col("clicks"), F.col("impressions")))


def kpi_platform_engagement(ads: DataFrame, events: DataFrame) -> DataFrame:
    """Impressions, clicks, likes, shares and CTR per platform group.

    Platforms group ignoring surrounding spaces and case.  An event counts
    once toward each distinct platform group among the rows of its ad.
    Every group present in ads appears, with zeros when it has no events.
    """
    return platform_engagement_from(ads, ad_event_counts(events))


def platform_engagement_from(ads: DataFrame, per_ad: DataFrame) -> DataFrame:
    """``kpi_platform_engagement`` from per-ad counters (one row per ad)."""
    ad_groups = (
        ads.select("ad_id", group_key("ad_platform").alias("_key"), stripped("ad_platform").alias("_label"))
        .groupBy("ad_id", "_key")
        .agg(F.min("_label").alias("_label"))
    )
    counted = ["impressions", "clicks", "likes", "shares"]
    return (
        ad_groups.join(per_ad, "ad_id", "left")
        .groupBy("_key")
        .agg(
            F.min("_label").alias("ad_platform"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counted],
        )
        .withColumn("ctr_percent", ctr_percent(F.col("clicks"), F.col("impressions")))
        .select("ad_platform", *counted, "ctr_percent")
        .orderBy(F.desc("impressions"), F.asc_nulls_first("ad_platform"))
    )


def top_campaigns(performance: DataFrame, metric: str, n: int = 5) -> DataFrame:
    """The ``n`` campaigns with the largest ``metric``; ties go to the smaller id."""
    return performance.orderBy(F.desc(metric), F.asc("campaign_id")).limit(n)


def campaign_cost_metrics(performance: DataFrame) -> DataFrame:
    """Budget, CTR, cost per click (4 places) and per impression (6 places).

    Ratios are exact decimals rounded half up, NULL on a zero divisor or a
    NULL budget; negative budgets are used as stored.  Highest CTR first.
    """
    budget = F.col("total_budget")
    return (
        performance.select(
            "campaign_id",
            "campaign_name",
            "total_budget",
            "total_impressions",
            "total_clicks",
            ctr_percent(F.col("total_clicks"), F.col("total_impressions")).alias("ctr_percent"),
            ratio_half_up(budget, F.col("total_clicks"), 4).alias("cost_per_click"),
            ratio_half_up(budget, F.col("total_impressions"), 6).alias("cost_per_impression"),
        )
        .orderBy(F.desc_nulls_last("ctr_percent"), F.asc("campaign_id"))
    )


def user_activity(events: DataFrame) -> DataFrame:
    """``(user_id, impressions, clicks, last_event_time)`` per named user.

    ``last_event_time`` is the latest event time (NULL when none of the
    user's events has one).  One row per user feeds the audience segments
    and churn from one scan of events.
    """
    return (
        with_event_kind(events.where(F.col("user_id").isNotNull()), "user_id", "timestamp")
        .groupBy("user_id")
        .agg(*counter_aggs(types=("impression", "click")), F.max("timestamp").alias("last_event_time"))
    )


def audience_segments(users: DataFrame, events: DataFrame, column: str) -> DataFrame:
    """Audience size, impressions, clicks and CTR per group of a user column.

    Groups ignore surrounding spaces and case and show their smallest
    stripped spelling; NULL forms a group.  A user id whose rows name two
    groups counts in both; inactive users count in ``users_count``.
    """
    return segments_from(users, user_activity(events), column)


def segments_from(users: DataFrame, activity: DataFrame, column: str) -> DataFrame:
    """``audience_segments`` from ``user_activity``."""
    members = (
        users.select("user_id", group_key(column).alias("_key"), stripped(column).alias("_label"))
        .groupBy("_key", "user_id")
        .agg(F.min("_label").alias("_label"))
    )
    return (
        members.join(activity.select("user_id", "impressions", "clicks"), "user_id", "left")
        .groupBy("_key")
        .agg(
            F.min("_label").alias(column),
            F.count(F.lit(1)).alias("users_count"),
            F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
            F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        )
        .withColumn("ctr_percent", ctr_percent(F.col("clicks"), F.col("impressions")))
        .select(column, "users_count", "impressions", "clicks", "ctr_percent")
    )


def order_country_segments(segments: DataFrame) -> DataFrame:
    return segments.orderBy(F.desc("impressions"), F.asc_nulls_first("country"))


def order_age_segments(segments: DataFrame) -> DataFrame:
    return segments.orderBy(F.desc_nulls_last("ctr_percent"), F.asc_nulls_first("age_group"))


def segment_by_country(users: DataFrame, events: DataFrame) -> DataFrame:
    """Audience segments by country, most impressions first."""
    return order_country_segments(audience_segments(users, events, "country"))


def segment_by_age_group(users: DataFrame, events: DataFrame) -> DataFrame:
    """Audience segments by stored age group, highest CTR first."""
    return order_age_segments(audience_segments(users, events, "age_group"))


def churned_users(users: DataFrame, events: DataFrame, as_of: datetime.datetime | None = None,
                  days: int = CHURN_DAYS) -> DataFrame:
    """Users with no event since ``as_of - days`` (or none at all).

    A last event exactly at the cutoff is not churned.  NULLs first, then
    oldest activity, then user_id.
    """
    return churned_from(users, user_activity(events), as_of, days)


def churned_from(users: DataFrame, activity: DataFrame, as_of: datetime.datetime | None = None,
                 days: int = CHURN_DAYS) -> DataFrame:
    """``churned_users`` from ``user_activity``."""
    as_of = as_of or REPORTING_PERIOD_END
    cutoff = as_of - datetime.timedelta(days=days)
    people = one_row_per_key(users.select("user_id", "user_gender", "age_group", "country"), "user_id")
    return (
        people.join(activity.select("user_id", "last_event_time"), "user_id", "left")
        .where(F.col("last_event_time").isNull() | (F.col("last_event_time") < ntz_literal(cutoff)))
        .orderBy(F.asc_nulls_first("last_event_time"), F.asc("user_id"))
    )


def platform_type_matrix(ads: DataFrame, events: DataFrame) -> DataFrame:
    """Engagement per (platform group, ad type group), for creative planning.

    Platforms and types group ignoring surrounding spaces and case; each
    cell shows the smallest stripped spelling among its ads.  ``ads_count``
    is the number of distinct ads in the cell; an event counts once toward
    each distinct cell among the rows of its ad.  Every cell present in ads
    appears, with zeros when it has no events.  Most impressions first.
    """
    per_ad = ad_event_counts(events)
    cells = (
        ads.select(
            "ad_id",
            group_key("ad_platform").alias("_pkey"), group_key("ad_type").alias("_tkey"),
            stripped("ad_platform").alias("_plabel"), stripped("ad_type").alias("_tlabel"),
        )
        .groupBy("ad_id", "_pkey", "_tkey")
        .agg(F.min("_plabel").alias("_plabel"), F.min("_tlabel").alias("_tlabel"))
    )
    counted = ["impressions", "clicks", "likes", "shares", "conversions"]
    return (
        cells.join(per_ad, "ad_id", "left")
        .groupBy("_pkey", "_tkey")
        .agg(
            F.min("_plabel").alias("ad_platform"),
            F.min("_tlabel").alias("ad_type"),
            F.count("ad_id").alias("ads_count"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counted],
        )
        .withColumn("ctr_percent", ctr_percent(F.col("clicks"), F.col("impressions")))
        .select("ad_platform", "ad_type", "ads_count", *counted, "ctr_percent")
        .orderBy(F.desc("impressions"), F.asc_nulls_first("ad_platform"), F.asc_nulls_first("ad_type"))
    )


def campaign_weekly_trend(daily_fact: DataFrame) -> DataFrame:
    """Week-over-week delivery per campaign from the daily fact.

    One row per campaign and ISO week (``week_start`` is its Monday) with
    reaching events: impressions, clicks and CTR, the same counts of the
    calendar week before (zero when it had none) and the changes.
    ``ctr_change`` is NULL when either week has no impressions.  A campaign
    has at most one row per calendar week, so the self-join is bounded by
    the calendar, not by the events.
    """
    weekly = (
        daily_fact.groupBy("campaign_id", F.date_trunc("week", F.col("event_date")).cast("date").alias("week_start"))
        .agg(F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks"))
        .withColumn("ctr_percent", ctr_percent(F.col("clicks"), F.col("impressions")))
    )
    before = weekly.select(
        "campaign_id",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("impressions").alias("prev_impressions"),
        F.col("clicks").alias("prev_clicks"),
        F.col("ctr_percent").alias("_prev_ctr"),
    )
    return (
        weekly.join(before, ["campaign_id", "week_start"], "left")
        .select(
            "campaign_id", "week_start", "impressions", "clicks", "ctr_percent",
            F.coalesce("prev_impressions", F.lit(0)).cast("bigint").alias("prev_impressions"),
            F.coalesce("prev_clicks", F.lit(0)).cast("bigint").alias("prev_clicks"),
            (F.col("impressions") - F.coalesce("prev_impressions", F.lit(0))).cast("bigint").alias("impressions_change"),
            (F.col("ctr_percent") - F.col("_prev_ctr")).alias("ctr_change"),
        )
        .orderBy("campaign_id", "week_start")
    )
