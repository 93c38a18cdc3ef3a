"""Daily campaign fact, risk classification and the ad audit trail."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import REPORTING_PERIOD_END
from adpulse.functions.metrics import counter_aggs, sum_counters, with_event_kind
from adpulse.functions.rows import previous_value, sequential_ids
from adpulse.functions.time import event_date, ntz_literal
from adpulse.operators.performance import ad_campaign_pairs

DAILY_COUNTERS = ["impressions", "clicks", "likes", "shares", "conversions"]


def daily_ad_counts(events: DataFrame) -> DataFrame:
    """``(ad_id, event_date, <counters>)`` over dated events with an ad."""
    dated = events.where(F.col("timestamp").isNotNull() & F.col("ad_id").isNotNull())
    return (
        with_event_kind(dated, "ad_id", event_date().alias("event_date"))
        .groupBy("ad_id", "event_date")
        .agg(*counter_aggs())
    )


def daily_campaign_performance(campaigns: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """One row per (campaign_id, event_date) with at least one reaching event.

    Events reach a stored campaign through distinct (ad, campaign) links;
    undated events are skipped; a day whose events match no counter has a
    row of zeros.  Events are combined per (ad, day) before any join.
    """
    return campaign_days_from_ad_counts(campaigns, ads, daily_ad_counts(events))


def campaign_days_from_ad_counts(campaigns: DataFrame, ads: DataFrame, ad_counts: DataFrame) -> DataFrame:
    """Roll ``(ad_id, event_date, <counters>)`` rows up to campaigns and days.

    ``ad_counts`` may hold several rows per (ad, day), such as partial counts
    of separate batches of events; they add up to the same fact.
    """
    links = ad_campaign_pairs(ads).join(campaigns.select("campaign_id").distinct(), "campaign_id", "left_semi")
    return (
        ad_counts.join(links, "ad_id")
        .groupBy("campaign_id", "event_date")
        .agg(*sum_counters())
    )


# Risk classes: the first matching rule wins.  Rules compare integers, so
# the unrounded ratio decides: exactly 0.5% is Medium and exactly 1% is Low.
RISK_RULES = (
    ("High", "No impressions"),
    ("High", "Very low CTR (<0.5%)"),
    ("Medium", "Low CTR (<1%)"),
    ("Low", "Healthy performance"),
)


def _risk_case(pick: int) -> Column:
    i, c = F.col("total_impressions"), F.col("total_clicks")
    conditions = [i == 0, c * 200 < i, c * 100 < i]
    out = F.lit(RISK_RULES[-1][pick])
    for condition, rule in reversed(list(zip(conditions, RISK_RULES))):
        out = F.when(condition, F.lit(rule[pick])).otherwise(out)
    return out


def campaign_risk_flags(performance: DataFrame, as_of: datetime.datetime | None = None) -> DataFrame:
    """Classify every campaign High, Medium or Low from its lifetime CTR."""
    return performance.select(
        "campaign_id",
        _risk_case(0).alias("risk_level"),
        _risk_case(1).alias("reason"),
        ntz_literal(as_of or REPORTING_PERIOD_END).alias("updated_at"),
    )


AD_ATTRIBUTES = ("ad_platform", "ad_type", "target_gender", "target_age_group", "target_interests")


def edits_with_details(ads: DataFrame, changes: DataFrame) -> DataFrame:
    """The ``changes`` whose ad is stored, with ``details``: the platform before
    and after the edit, or NULL when either is NULL.  Edits apply in
    (changed_at, change_id) order."""
    stored_platform = ads.groupBy("ad_id").agg(F.min(F.struct("ad_platform")).alias("_stored"))
    applied = changes.join(stored_platform, "ad_id")
    with_previous = previous_value(applied, "ad_id", ["changed_at", "change_id"], F.struct("ad_platform"), "_previous")
    old = F.coalesce(F.col("_previous"), F.col("_stored")).getField("ad_platform")
    return with_previous.select(
        *changes.columns, F.concat(F.lit("Old platform="), old, F.lit(", New platform="), F.col("ad_platform")).alias("details"))


def edited_ads(ads: DataFrame, changes: DataFrame) -> DataFrame:
    """``ads`` with each ad's last edit on all of its rows."""
    last_change = changes.groupBy("ad_id").agg(F.max(F.struct("changed_at", "change_id", *AD_ATTRIBUTES)).alias("_last"))
    return ads.join(last_change, "ad_id", "left").select(
        *[
            F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
            if c in AD_ATTRIBUTES else F.col(c)
            for c in ads.columns
        ]
    )


def audit_ad_updates(ads: DataFrame, changes: DataFrame, last_id: int | Column = 0,
                     logged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply ad edits in (changed_at, change_id) order.

    Returns ``(audit_rows, updated_ads)``.  Every applied edit (its ad is
    stored) yields one audit row with its ``change_id``, numbered ``last_id + 1,
    ...`` in edit order, even when the platform does not change, unless ``logged``
    holds its ``change_id`` already.  ``updated_ads`` carries each ad's last edit on
    all of its rows.
    """
    edits = edits_with_details(ads, changes)
    if logged is not None:
        edits = edits.join(logged.select("change_id"), "change_id", "left_anti")
    numbered = sequential_ids(edits, ["changed_at", "change_id"], "audit_id", start=F.lit(last_id) + 1)
    audit = numbered.select(
        "audit_id",
        F.lit("ads").alias("entity_name"),
        F.col("ad_id").cast("string").alias("entity_id"),
        F.lit("UPDATE").alias("action"),
        "changed_by",
        "changed_at",
        "details",
        "change_id",
    )
    return audit, edited_ads(ads, changes)
