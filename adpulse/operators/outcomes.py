"""What ads led to: clicks worth paying for, the effect of edits, and the
impressions to expect next."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from adpulse.functions.metrics import ctr_percent, event_kind, zero_if_null
from adpulse.functions.rows import sized_key_set
from adpulse.functions.time import ntz_literal
from adpulse.operators.summaries import daily_campaign_performance

# How long after a counted click the same person's clicks on the same ad are repeats.
REPEAT_HOURS = 24


def flag_repeat_clicks(events: DataFrame) -> DataFrame:
    """Every stored click with ``counted``: whether an advertiser should pay for it.

    Of one person's clicks on one ad, the first counts, and each later one if
    ``REPEAT_HOURS`` have passed since the last that counted; equal times go by
    ``event_id``.  It is NULL where the person, ad or time is unknown.

    Whether a click counts depends on all before it, so the clicks of a person on an
    ad are read in order as a stream, of which only the last counted time
    is held.  Clicks that can't be judged are spread by their own id.
    """
    judged = F.col("ad_id").isNotNull() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    clicks = events.where(event_kind() == "click").select("event_id", "ad_id", "user_id", "timestamp")
    spread = F.when(judged, F.xxhash64("ad_id", "user_id")).otherwise(F.xxhash64("event_id"))
    ordered = clicks.repartition(spread).sortWithinPartitions("ad_id", "user_id", "timestamp", "event_id")
    gap = REPEAT_HOURS * 3600 * 1_000_000

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, last = None, 0
        for batch in batches:
            events, ads, users, times = batch.columns
            counted = []
            for ad, user, at in zip(ads.to_pylist(), users.to_pylist(), times.cast(pa.int64()).to_pylist()):
                if ad is None or user is None or at is None:
                    counted.append(None)
                    continue
                counts = pair != (ad, user) or at >= last + gap
                if counts:
                    pair, last = (ad, user), at
                counted.append(counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counted, pa.bool_())], [*batch.schema.names, "counted"])

    return ordered.mapInArrow(flag, StructType([*clicks.schema.fields]).add("counted", BooleanType()))


def ad_edit_impact(ads: DataFrame, changes: DataFrame, events: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate of every edited ad, before its
    first edit (version 0) and after each one.

    Events meet one row per edited ad, which holds the times of its edits, and are
    combined per ad and version before they are shuffled.
    """
    stored = ads.groupBy("ad_id").agg(F.min(F.struct("ad_platform"))["ad_platform"].alias("_platform"))
    edits = changes.join(stored, "ad_id").groupBy("ad_id").agg(
        F.array_sort(F.collect_list(F.struct("changed_at", "change_id", "ad_platform"))).alias("edits"),
        F.first("_platform").alias("_platform"))
    edits, _ = sized_key_set(edits)
    counted = (
        events.where(event_kind().isin("impression", "click") & F.col("timestamp").isNotNull())
        .select("ad_id", "timestamp", event_kind().alias("kind"))
        .join(edits.select("ad_id", F.col("edits.changed_at").alias("times")), "ad_id")
        .groupBy("ad_id", F.expr("size(filter(times, edited -> edited <= timestamp))").alias("version"))
        .agg(F.count_if(F.col("kind") == "impression").alias("impressions"), F.count_if(F.col("kind") == "click").alias("clicks"))
    )
    before = F.expr("named_struct('changed_at', cast(null as timestamp_ntz), 'change_id', cast(null as bigint), 'ad_platform', _platform)")
    versions = edits.select("ad_id", "edits", F.posexplode(F.concat(F.array(before), "edits")).alias("version", "edit")).select(
        "ad_id", "version", "edit.change_id", F.col("edit.changed_at").alias("valid_from"),
        F.get("edits", F.col("version"))["changed_at"].alias("valid_to"), "edit.ad_platform")
    rated = versions.join(counted, ["ad_id", "version"], "left").withColumns(zero_if_null("impressions", "clicks")).withColumn(
        "ctr_percent", ctr_percent(F.col("clicks"), F.col("impressions")))
    earlier = F.lag("ctr_percent").over(Window.partitionBy("ad_id").orderBy("version"))
    return rated.withColumn("ctr_change", (F.col("ctr_percent") - earlier).cast("decimal(38,2)"))


# Days before the forecast that show how much a campaign delivers now.
RECENT_DAYS = 28


def forecast_campaign_impressions(campaigns: DataFrame, ads: DataFrame, events: DataFrame,
                                  start: datetime.date, days: int) -> DataFrame:
    """Expected and actual impressions of every campaign on ``days`` days from ``start``.

    A campaign is expected to deliver on a day of its flight what it did on its flight days
    among the last ``RECENT_DAYS``, and outside it what it did on the others.  One that
    only begins is expected to do as the median campaign in flight.
    Missing dates leave the flight open; of differing rows, the longest flight counts.
    Events from ``start`` on only show in ``actual_impressions``.
    """
    first = F.lit(start)
    flights = campaigns.groupBy("campaign_id").agg(F.min("start_date").alias("_from"), F.max("end_date").alias("_to"))
    calendar = flights.withColumn("event_date", F.explode(F.sequence(F.date_sub(first, RECENT_DAYS), F.date_add(first, days - 1))))
    in_flight = F.coalesce(F.col("event_date") >= F.col("_from"), F.lit(True)) & F.coalesce(F.col("event_date") <= F.col("_to"), F.lit(True))
    shown = events.where(F.col("timestamp") >= ntz_literal(datetime.datetime.combine(start, datetime.time()) - datetime.timedelta(RECENT_DAYS)))
    daily = daily_campaign_performance(campaigns, ads, shown).select("campaign_id", "event_date", "impressions")
    delivered = calendar.join(daily, ["campaign_id", "event_date"], "left").select(
        "campaign_id", "event_date", in_flight.alias("in_flight"), F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions")).checkpoint()
    rates = delivered.where(F.col("event_date") < first).groupBy("campaign_id", "in_flight").agg(F.avg("impressions").alias("rate"))
    usual = rates.where("in_flight").agg(F.percentile_approx("rate", 0.5)).first()[0] or 0.0
    beginning = F.when(F.col("in_flight"), F.lit(usual)).otherwise(0.0)
    return delivered.where(F.col("event_date") >= first).join(rates, ["campaign_id", "in_flight"], "left").select(
        "campaign_id", "event_date", F.coalesce("rate", beginning).alias("expected_impressions"), F.col("impressions").alias("actual_impressions"))
