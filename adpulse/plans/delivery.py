"""The nightly job: merge what was delivered and correct the daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.config import new_work_dir
from adpulse.functions.rows import sized_key_set
from adpulse.operators import merge, summaries
from adpulse.operators.performance import ad_campaign_pairs
from adpulse.plans.loading import ingest_landed_files_into
from adpulse.schemas import DAILY_FACT, LANDED_FROM, PRIMARY_KEYS, TABLES
from adpulse.sources.batches import BatchStore
from adpulse.sources.storage import run_together
from adpulse.sources.tables import read_core, read_table

DIMENSIONS = ("users", "campaigns", "ads")
AD_DAYS = StructType([TABLES["ads"]["ad_id"], *DAILY_FACT.fields[1:]])
MERGED = StructType([StructField("loaded_batch", StringType())])


def linked_ads(campaigns: DataFrame, ads: DataFrame) -> DataFrame:
    return ad_campaign_pairs(ads).join(campaigns.select("campaign_id").distinct(), "campaign_id", "left_semi").select("ad_id", "campaign_id")


def apply_daily_delivery_into(spark: SparkSession, tables: dict[str, DataFrame], landed_files: DataFrame, state_dir: str) -> DataFrame:
    """Merge the landed files not merged yet and bring the daily fact up to date.

    ``state_dir/loaded`` takes the parsed files and rejected lines, ``state_dir/merged``
    the four merged tables, the counts per ad and day, and the fact.  The first run
    starts from ``tables``.  A day changes when it gets events, or when an ad with
    events on it is linked to other campaigns than before.  Changed days are
    stored anew as a whole, from the day's counts as they were and the new events;
    so work on a day doesn't grow with the number of runs, and past events aren't
    read.  A run becomes visible at its end and, if it stops before, is repeated.
    Returns the whole fact.
    """
    ingest_landed_files_into(spark, landed_files, f"{state_dir}/loaded")
    loaded, store = BatchStore(spark, f"{state_dir}/loaded"), BatchStore(spark, f"{state_dir}/merged")
    done = {row.loaded_batch for row in store.read_all("merged_batches", MERGED).collect()}
    waiting = [batch for batch in loaded.committed() if batch not in done]
    before = store.committed()
    if before and not waiting:
        return store.read_days("daily_fact", DAILY_FACT)

    def landed(feed: str) -> DataFrame:
        return loaded.read_all(feed, StructType([*LANDED_FROM.fields, *TABLES[feed].fields]), waiting)

    batch = store.begin()
    current = {name: store.read_batch(before[-1], name) if before else tables[name] for name in DIMENSIONS}
    known = store.read_all("ad_events", TABLES["ad_events"]) if before else tables["ad_events"]
    added = merge.new_landed_events(known.select("event_id"), landed("ad_events"), TABLES["ad_events"].fieldNames())
    written = {name: merge.upsert_latest(current[name], landed(name), PRIMARY_KEYS[name]) for name in DIMENSIONS}
    written["ad_events"] = added if before else known.unionByName(added)
    run_together([lambda n=name, r=rows: store.write(batch, n, r) for name, rows in written.items()])
    campaigns, ads = store.read_batch(batch, "campaigns"), store.read_batch(batch, "ads")

    new_counts = summaries.daily_ad_counts(store.read_batch(batch, "ad_events"))
    old_counts = store.read_days("ad_days", AD_DAYS)
    # A link that only one of both has is there once.
    links = linked_ads(current["campaigns"], current["ads"]).union(linked_ads(campaigns, ads))
    moved, _ = sized_key_set(links.groupBy("ad_id", "campaign_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("ad_id").distinct())
    days, _ = sized_key_set(
        new_counts.select("event_date").union(old_counts.join(moved, "ad_id", "left_semi").select("event_date")).distinct())
    counts = old_counts.join(days, "event_date", "left_semi").select(*AD_DAYS.fieldNames()).unionByName(new_counts)
    counts = counts.groupBy("ad_id", "event_date").agg(*[F.sum(c).alias(c) for c in summaries.DAILY_COUNTERS])
    store.write(batch, "ad_days", counts.repartition("event_date"), ["event_date"])
    counts = spark.read.schema(AD_DAYS).parquet(store.batch_path(batch, "ad_days"))
    fact = summaries.campaign_days_from_ad_counts(campaigns, ads, counts)
    store.write(batch, "daily_fact", fact.repartition("event_date"), ["event_date"])
    store.write(batch, "days", days.select("event_date", F.lit(batch).alias("changed_by")))
    store.write(batch, "merged_batches", spark.createDataFrame([(name,) for name in waiting], MERGED))
    store.commit(batch)
    return store.read_days("daily_fact", DAILY_FACT)


def apply_daily_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed files into the stored tables; returns the corrected daily fact."""
    return apply_daily_delivery_into(
        spark, read_core(spark, tables_dir).as_dict(), read_table(spark, tables_dir, "landed_files"), new_work_dir(spark, "daily_delivery"))
