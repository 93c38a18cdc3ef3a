"""Incremental refresh of the daily campaign fact from an event stream.

Each micro-batch of newly arrived event files is

1. counted per (ad_id, event_date), and those partial counts are stored
   under the batch id, divided by month (dynamic partition overwrite, so a
   replayed batch rewrites only its own folders), then
2. merged with the batches before it whenever ``MERGED_BATCHES`` of them, or of
   groups merged earlier, are complete, and
3. used to find the dates it touched; the fact is recomputed for exactly
   those dates by adding up the stored partial counts (partition pruning
   reads only their months) and written with dynamic partition overwrite by date.

After a thousand batches, a touched date is added up from at most 22 groups of them
instead of a thousand; each count is written again once per level of merging.
Merged batches stay stored; those below the newest group of a level are read no more.

The counts are additive, so recomputing whole dates from them keeps no
streaming state, is idempotent, accepts events of any lateness, and gives
the same fact however the stream was split into batches or restarted.  The
store grows with ads times days, not with events.  Changes to ads or
campaigns, or deleted events, need the full refresh instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.metrics import sum_counters
from adpulse.operators.summaries import DAILY_COUNTERS, campaign_days_from_ad_counts, daily_ad_counts
from adpulse.schemas import AD_EVENTS
from adpulse.sources.storage import write_parallelism

# How many batches, or merged groups of one level, make a group of the next level.
MERGED_BATCHES = 8

STORE_SCHEMA = (
    "ad_id bigint, event_date date, impressions bigint, clicks bigint, likes bigint, shares bigint, "
    "conversions bigint, event_month date, batch_id bigint"
)


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event files arriving under ``source_dir`` as a stream, in arrival order."""
    reader = spark.readStream.schema(AD_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def batch_groups(batches: int) -> list[tuple[int, int]]:
    """The fewest stored groups that hold the first ``batches`` batches, each as its
    level and its last batch id."""
    groups, end, level = [], 0, 0
    while MERGED_BATCHES ** (level + 1) <= batches:
        level += 1
    for level in range(level, -1, -1):
        while end + MERGED_BATCHES**level <= batches:
            end += MERGED_BATCHES**level
            groups.append((level, end - 1))
    return groups


class DailyFactRefresher:
    """The foreachBatch step: store the batch, recompute the dates it touched."""

    def __init__(self, campaigns: DataFrame, ads: DataFrame, store_path: str, fact_path: str):
        self.campaigns = campaigns
        self.ads = ads
        self.store_path = store_path
        self.fact_path = fact_path

    def write_counts(self, counts: DataFrame, level: int, batch_id: int) -> None:
        """Store partial counts as one group.  They are range-partitioned on the folder
        columns plus the ad, so a month that holds a large share of the events is
        still written by many tasks."""
        placed = counts.withColumns({"event_month": F.trunc("event_date", "month"), "batch_id": F.lit(batch_id).cast("bigint")})
        (placed.repartitionByRange(write_parallelism(placed), "event_month", "event_date", "ad_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_month", "batch_id").parquet(f"{self.store_path}/level_{level}"))

    def read_counts(self, spark: SparkSession, groups: list[tuple[int, int]]) -> DataFrame:
        """The partial counts of stored groups."""
        levels: dict[int, list[int]] = {}
        for level, last in groups:
            levels.setdefault(level, []).append(last)
        return reduce(DataFrame.unionByName, [
            spark.read.schema(STORE_SCHEMA).parquet(f"{self.store_path}/level_{level}").where(F.col("batch_id").isin(last))
            for level, last in levels.items()
        ])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.write_counts(daily_ad_counts(batch), 0, batch_id)
        groups = batch_groups(batch_id + 1)
        level, last = groups[-1]
        if level:  # this batch completes a group
            parts = [group for group in batch_groups(batch_id) if group[1] > last - MERGED_BATCHES**level]
            counts = self.read_counts(spark, [*parts, (0, batch_id)])
            self.write_counts(counts.groupBy("ad_id", "event_date").agg(*sum_counters()), level, batch_id)
        # The touched dates are bounded by the calendar, not by the data.
        touched = [r.event_date for r in self.read_counts(spark, [(0, batch_id)]).select("event_date").distinct().collect()]
        if not touched:
            return
        months = sorted({d.replace(day=1) for d in touched})
        partial = self.read_counts(spark, groups).where(F.col("event_month").isin(months) & F.col("event_date").isin(touched))
        fact = campaign_days_from_ad_counts(self.campaigns, self.ads,
                                            partial.select("ad_id", "event_date", *DAILY_COUNTERS))
        (fact.repartition(write_parallelism(fact), "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(self.fact_path))


def refresh_daily_fact_incremental(spark: SparkSession, source_dir: str, campaigns: DataFrame, ads: DataFrame,
                                   state_dir: str, fact_path: str, max_files_per_trigger: int | None = None) -> None:
    """Process every event file not yet seen under ``source_dir`` and bring
    the fact at ``fact_path`` up to date; returns when caught up.

    ``state_dir`` keeps the stream checkpoint and the partial
    counts; reuse it across calls to continue where the last call stopped.
    """
    query = (
        event_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(DailyFactRefresher(campaigns, ads, f"{state_dir}/counts", fact_path))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
