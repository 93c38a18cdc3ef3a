"""Lifetime campaign totals maintained continuously from the event stream.

Events are aggregated per ad in a stateful streaming aggregation (the state
store is checkpointed, so a restart neither loses nor double-counts a batch).
Each batch writes the complete per-ad totals, one row per ad, as a snapshot;
campaign totals are the snapshot joined to the current ads and campaigns,
which is small work because the snapshot has one row per ad, not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.metrics import COUNTED_EVENT_TYPES, counter_aggs, counter_name, sum_counters, with_event_kind, zero_if_null
from adpulse.operators.performance import ad_campaign_pairs
from adpulse.streaming.daily_fact import event_stream

AD_TOTALS_SCHEMA = "ad_id bigint, " + ", ".join(f"{counter_name(t, 'total_')} bigint" for t in COUNTED_EVENT_TYPES)
TOTALS = [counter_name(t, "total_") for t in COUNTED_EVENT_TYPES]


def _write_snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def maintain_ad_totals(spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Fold newly arrived events into the per-ad totals; returns the snapshot path."""
    snapshot = f"{state_dir}/ad_totals"
    per_ad = (
        with_event_kind(event_stream(spark, source_dir, max_files_per_trigger).where(F.col("ad_id").isNotNull()),
                        "ad_id")
        .groupBy("ad_id")
        .agg(*counter_aggs(prefix="total_"))
    )
    query = (
        per_ad.writeStream.outputMode("complete")
        .foreachBatch(_write_snapshot(snapshot))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return snapshot


def campaign_totals(ad_totals: DataFrame, campaigns: DataFrame, ads: DataFrame) -> DataFrame:
    """Campaign totals from per-ad totals: ads, counters, zeros when none."""
    per_campaign = (
        ad_campaign_pairs(ads)
        .join(ad_totals, "ad_id", "left")
        .groupBy("campaign_id")
        .agg(F.count("ad_id").alias("total_ads"), *sum_counters(prefix="total_"))
    )
    return (
        campaigns.select("campaign_id").distinct()
        .join(per_campaign, "campaign_id", "left")
        .select("campaign_id", "total_ads", *TOTALS)
        .withColumns(zero_if_null("total_ads", *TOTALS))
    )


def read_ad_totals(spark: SparkSession, snapshot: str) -> DataFrame:
    return spark.read.schema(AD_TOTALS_SCHEMA).parquet(snapshot)
