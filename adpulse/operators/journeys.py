"""What people do over time: campaign pacing, retention, attribution, funnels.

Events are combined per ad, user or moment before any join or window, so a
person or an ad with a large share of all events is reduced on the map side.
Windows run over one row per second of a day, or per day, of one user.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.metrics import ctr_percent, event_kind, ratio_half_up, zero_if_null
from adpulse.functions.time import ntz_literal
from adpulse.operators.performance import ad_campaign_pairs

DAY_SECONDS = 86_400
# Days after a click in which a conversion is credited to it.
ATTRIBUTION_DAYS = 30


def campaign_pacing(campaigns: DataFrame, ads: DataFrame, events: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Share of each flight elapsed at ``as_of`` against the share of its
    lifetime impressions delivered before then.

    A flight runs from the earliest start date to the end of the latest end
    date stored for the campaign; without both, or if they are inverted, its
    share is NULL.  ``pacing_gap`` is positive for campaigns ahead of time.
    """
    impressions = (
        events.where(F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull() & (event_kind() == "impression"))
        .groupBy("ad_id")
        .agg(F.count_if(F.col("timestamp") < ntz_literal(as_of)).alias("delivered"), F.count(F.lit(1)).alias("lifetime"))
    )
    per_campaign = ad_campaign_pairs(ads).join(impressions, "ad_id").groupBy("campaign_id").agg(
        F.sum("delivered").alias("delivered_impressions"), F.sum("lifetime").alias("lifetime_impressions"))
    flight = (F.datediff("end_date", "start_date").cast("bigint") + 1) * DAY_SECONDS
    since_midnight = as_of.hour * 3600 + as_of.minute * 60 + as_of.second
    since_start = F.datediff(F.lit(as_of.date()), "start_date").cast("bigint") * DAY_SECONDS + since_midnight
    elapsed = F.greatest(F.lit(0), F.least(since_start, flight))
    return (
        campaigns.groupBy("campaign_id").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
        .join(per_campaign, "campaign_id", "left")
        .withColumns(zero_if_null("delivered_impressions", "lifetime_impressions"))
        .withColumn("elapsed_percent", ratio_half_up(elapsed * 100, flight, 2))
        .withColumn("delivered_percent", ctr_percent(F.col("delivered_impressions"), F.col("lifetime_impressions")))
        .select("campaign_id", "start_date", "end_date", "elapsed_percent", "delivered_impressions",
                "lifetime_impressions", "delivered_percent",
                (F.col("delivered_percent") - F.col("elapsed_percent")).cast("decimal(38,2)").alias("pacing_gap"))
    )


def user_retention_cohorts(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per month of first activity and month since: how many of the people
    who started then were active.  Only stored users count."""
    month = F.trunc("timestamp", "month")
    active = (
        events.where(F.col("user_id").isNotNull() & month.isNotNull())
        .groupBy("user_id").agg(F.collect_set(month).alias("months"))
        .join(users.select("user_id").distinct(), "user_id", "left_semi")
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"))
    )
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    # The whole cohort is active in its first month.
    whole = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", later.cast("int").alias("months_later"), whole.alias("cohort_users"), "active_users",
    ).withColumn("retention_percent", ctr_percent(F.col("active_users"), F.col("cohort_users")))


def attribute_conversions(ads: DataFrame, events: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Every conversion with the ad its user last clicked in the ``days`` before.

    Of clicks at the same time the smallest ad counts.  Clicks and
    conversions are first combined per user and time.  The last click is then
    looked for within the day, and failing that in one row per earlier day.
    """
    kind = event_kind()
    moments = (
        events.where(kind.isin("click", "conversion") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", F.col("timestamp").alias("converted_at"))
        .agg(F.min(F.when(kind == "click", F.col("ad_id"))).alias("_ad"), F.max(kind == "conversion").alias("_converted"))
        .withColumn("_day", F.to_date("converted_at"))
        .withColumn("_click", F.when(F.col("_ad").isNotNull(), F.struct("converted_at", "_ad")))
    )
    earlier_days = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("user_id", "_day").agg(F.max("_click").alias("_last")).select(
        "user_id", "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_before"))
    same_day = F.max("_click").over(Window.partitionBy("user_id", "_day").orderBy("converted_at"))
    campaign = ads.where(F.col("ad_id").isNotNull()).groupBy(F.col("ad_id").alias("clicked_ad_id")).agg(
        F.min("campaign_id").alias("clicked_campaign_id"))
    credits = (
        moments.withColumn("_same_day", same_day).where("_converted").join(before, ["user_id", "_day"])
        .withColumn("_found", F.coalesce("_same_day", "_before"))
        .select("user_id", "converted_at", F.col("_found.converted_at").alias("clicked_at"), F.col("_found._ad").alias("clicked_ad_id"))
        .where(F.col("clicked_at") >= F.col("converted_at") - F.expr(f"INTERVAL '{days}' DAY"))
        .join(campaign, "clicked_ad_id", "left")
    )
    conversions = events.where(kind == "conversion").select("event_id", "user_id", "ad_id", F.col("timestamp").alias("converted_at"))
    # Conversions of nobody known would all meet in one task of the join.
    named = F.col("user_id").isNotNull() & F.col("converted_at").isNotNull()
    columns = ["event_id", "user_id", "ad_id", "converted_at", "clicked_at", "clicked_ad_id", "clicked_campaign_id"]
    return conversions.where(named).join(credits, ["user_id", "converted_at"], "left").select(columns).unionByName(
        conversions.where(~named), allowMissingColumns=True)


def credited_by_campaign(attributed: DataFrame) -> DataFrame:
    """Credited conversions per campaign."""
    return attributed.where(F.col("clicked_campaign_id").isNotNull()).groupBy("clicked_campaign_id").agg(
        F.count(F.lit(1)).alias("conversions"))


def campaign_audience_funnel(campaigns: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """People each campaign reached, of those the ones who then clicked, and
    of those the ones who then converted, with the mean number of impressions
    per person reached.  Events without a user or a time do not count."""
    kind, when = event_kind(), F.col("timestamp")
    known = events.where(F.col("ad_id").isNotNull() & F.col("user_id").isNotNull() & when.isNotNull())
    links = ad_campaign_pairs(ads)
    seen = (
        known.where(kind.isin("impression", "conversion")).groupBy("ad_id", "user_id")
        .agg(F.count_if(kind == "impression").alias("n"), F.min(F.when(kind == "impression", when)).alias("first"),
             F.max(F.when(kind == "conversion", when)).alias("converted"))
        .join(links, "ad_id").groupBy("campaign_id", "user_id")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("converted").alias("converted"))
        .where(F.col("first").isNotNull())
    )
    clicks = known.where(kind == "click").select("ad_id", "user_id", when.alias("clicked")).distinct().join(links, "ad_id").drop("ad_id")
    clicked = (
        clicks.join(seen.select("campaign_id", "user_id", "first"), ["campaign_id", "user_id"]).where("clicked >= first")
        .groupBy("campaign_id", "user_id").agg(F.min("clicked").alias("clicked"))
    )
    counts = seen.join(clicked, ["campaign_id", "user_id"], "left").groupBy("campaign_id").agg(
        F.sum("n").alias("impressions"), F.count(F.lit(1)).alias("reached_users"), F.count("clicked").alias("clicked_users"),
        F.count_if(F.col("converted") >= F.col("clicked")).alias("converted_users"))
    return (
        campaigns.select("campaign_id").distinct().join(counts, "campaign_id", "left")
        .withColumns(zero_if_null("impressions", "reached_users", "clicked_users", "converted_users"))
        .select("campaign_id", "impressions", "reached_users",
                ratio_half_up(F.col("impressions"), F.col("reached_users"), 2).alias("frequency"), "clicked_users", "converted_users")
    )
