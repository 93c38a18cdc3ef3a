"""Loading landed CSV files: per-feed loads, the restartable ingest job,
and merges of landed records into the stored tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.config import new_work_dir
from adpulse.functions.rows import sized_key_set
from adpulse.operators import merge
from adpulse.schemas import FILE_LEDGER, LANDED_FROM, PRIMARY_KEYS, TABLES
from adpulse.sources import csv_folder, landed
from adpulse.sources.batches import BatchStore
from adpulse.sources.storage import run_together, write_parquet
from adpulse.sources.tables import read_table


def stage_parsed_feed(spark: SparkSession, parsed: landed.ParsedFeed, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write a parsed feed once, accepted rows and quarantined lines in one
    pass (``out_dir/status=accepted`` and ``status=rejected``), and return
    both read back: ``(accepted with lineage columns, quarantine)``.

    Later steps read the staged rows instead of re-deriving them, so every
    line is tokenised and typed exactly once.
    """
    checked = parsed.checked.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    write_parquet(checked, out_dir, partition_by=["status"])
    staged = spark.read.schema(checked.schema).parquet(out_dir)
    accepted = staged.where(F.col("status") == "accepted").select(*landed.LINEAGE, *TABLES[parsed.feed].fieldNames())
    quarantine = staged.where(F.col("status") == "rejected").select(*landed.QUARANTINE_COLUMNS)
    return accepted, quarantine


def load_feed_csv(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Parse all first landings of ``feed``, quarantine bad lines, and return
    the accepted typed rows read back from what was written."""
    out_dir = new_work_dir(spark, f"load_{feed}_csv")
    accepted, _ = stage_parsed_feed(spark, landed.parse_feed(read_table(spark, tables_dir, "landed_files"), feed), out_dir)
    return accepted.select(*TABLES[feed].fieldNames())


def load_users_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_feed_csv(spark, tables_dir, "users")


def load_campaigns_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_feed_csv(spark, tables_dir, "campaigns")


def load_ads_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_feed_csv(spark, tables_dir, "ads")


def load_events_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_feed_csv(spark, tables_dir, "ad_events")


# ------------------------------------------------------------ restartable ingest

def write_parsed(store: BatchStore, batch: str, parsed: landed.ParsedFeed) -> None:
    """Parse a feed once and write its accepted rows to the feed's typed table and
    the rejected lines to ``quarantine_<feed>``."""
    checked = parsed.checked.persist(StorageLevel.DISK_ONLY)
    both = landed.ParsedFeed(parsed.feed, checked, parsed.lineage)
    store.write(batch, parsed.feed, both.accepted)
    store.write(batch, f"quarantine_{parsed.feed}", both.rejected)
    checked.unpersist()


def loaded_rows(store: BatchStore, feed: str) -> DataFrame:
    """All rows loaded from landed files of ``feed``, with where they came from."""
    return store.read_all(feed, StructType([*LANDED_FROM.fields, *TABLES[feed].fields]))


def ingest_landed_files_into(spark: SparkSession, landed_files: DataFrame, state_dir: str) -> DataFrame:
    """Load every not-yet-processed landed file into typed tables.

    ``state_dir`` is a store of batches (``adpulse.sources.batches``) with one typed
    table per feed, one table ``quarantine_<feed>`` of rejected lines with file
    name, line number and reason, and ``ledger``, the processed file names.  A
    run adds one batch to all of them at once, so a run that stops half-way has
    loaded nothing and is simply repeated, and no file is loaded twice.  Returns
    one row per landed file: ``(file_id, file_name, feed, status, rows_loaded,
    rows_rejected)``.
    """
    store = BatchStore(spark, state_dir)
    names = landed_files.select("file_id", "file_name", "feed")
    pending, files = sized_key_set(
        landed.first_landing_ids(landed_files).join(store.read_all("ledger", FILE_LEDGER), "file_name", "left_anti")
        .join(names, ["file_id", "file_name"]))
    if files:
        batch = store.begin()
        contents = landed_files.join(pending.select("file_id"), "file_id", "left_semi")
        run_together([
            lambda f=feed: write_parsed(store, batch, landed.parse_lines(f, landed.file_lines(contents.where(F.col("feed") == f))))
            for feed in landed.FEEDS])
        counts = pending.select("file_id", F.lit(0).alias("rows_loaded"), F.lit(0).alias("rows_rejected"))
        for feed in landed.FEEDS:
            for table, loaded in ((feed, 1), (f"quarantine_{feed}", 0)):
                rows = store.read_batch(batch, table).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
                counts = counts.union(rows.select("file_id", F.col("n") * loaded, F.col("n") * (1 - loaded)))
        counts = counts.groupBy("file_id").agg(F.sum("rows_loaded").alias("rows_loaded"), F.sum("rows_rejected").alias("rows_rejected"))
        store.write(batch, "ledger", pending.join(counts, "file_id").select(*FILE_LEDGER.fieldNames()))
        store.commit(batch)

    ledger = store.read_all("ledger", FILE_LEDGER).select("file_id", "rows_loaded", "rows_rejected", F.lit("loaded").alias("status"))
    return names.join(ledger, "file_id", "left").select(
        "file_id", "file_name", "feed", F.coalesce("status", F.lit("skipped")).alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_loaded", "rows_rejected")])


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole load job over the stored landed files, with a fresh state folder."""
    return ingest_landed_files_into(spark, read_table(spark, tables_dir, "landed_files"), new_work_dir(spark, "ingest"))


# ------------------------------------------------------------ folders of CSV files

SOURCE_FILE = ("source_file",)


def load_csv_folder(spark: SparkSession, folder: str, state_dir: str) -> DataFrame:
    """Load the CSV files in ``folder/<feed>/`` into one typed table per feed.

    Files are read by splits, so one very large file is parsed by many tasks.  The
    store ``state_dir`` gets the typed tables and a ``quarantine_<feed>`` of
    rejected lines with source file and reason, all at once.  Accepted and
    rejected lines follow the rules for landed files.  A feed without a folder has no
    rows.  Returns the event table with the ``source_file`` of each row.
    """
    store = BatchStore(spark, state_dir)
    batch = store.begin()
    run_together([
        lambda f=feed: write_parsed(store, batch, landed.parse_lines(f, csv_folder.folder_lines(spark, folder, f), SOURCE_FILE))
        for feed in landed.FEEDS])
    store.commit(batch)
    return store.read_batch(batch, "ad_events").select(*SOURCE_FILE, *TABLES["ad_events"].fieldNames())


# ------------------------------------------------------------------- merges

def append_landed_events_into(spark: SparkSession, stored: DataFrame, landed_files: DataFrame,
                              state_dir: str) -> DataFrame:
    """Merge landed events with new ids into the event table in ``state_dir``.

    The first run fills the table with ``stored`` and the new events; later runs
    add events whose id it lacks, so running again, or after a stop, adds
    nothing.  Rejected lines go to ``quarantine_ad_events``.  Returns the merged table.
    """
    store = BatchStore(spark, state_dir)
    columns = TABLES["ad_events"].fieldNames()
    accepted, rejected = stage_parsed_feed(spark, landed.parse_feed(landed_files, "ad_events"), new_work_dir(spark, "landed_events"))
    first = not store.committed()
    current = stored if first else store.read_all("ad_events", TABLES["ad_events"])
    added = merge.new_landed_events(current.select("event_id"), accepted, columns)
    batch = store.begin()
    store.write(batch, "ad_events", stored.select(*columns).unionByName(added) if first else added)
    store.write(batch, "quarantine_ad_events", rejected)
    store.commit(batch)
    return store.read_all("ad_events", TABLES["ad_events"])


def append_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events plus landed events whose id is not yet stored."""
    return append_landed_events_into(
        spark, read_table(spark, tables_dir, "ad_events"), read_table(spark, tables_dir, "landed_files"),
        new_work_dir(spark, "append_landed_events"),
    )


def upsert_landed_feed(spark: SparkSession, stored: DataFrame, landed_files: DataFrame, feed: str,
                       out_dir: str) -> DataFrame:
    """Write ``stored`` with landed records of ``feed`` merged in (latest
    landed version of a key replaces all its stored rows) and return it."""
    accepted, _ = stage_parsed_feed(spark, landed.parse_feed(landed_files, feed), f"{out_dir}/staged")
    merged = merge.upsert_latest(stored, accepted, PRIMARY_KEYS[feed])
    write_parquet(merged, f"{out_dir}/{feed}")
    return spark.read.parquet(f"{out_dir}/{feed}")


def _upsert(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return upsert_landed_feed(spark, read_table(spark, tables_dir, feed), read_table(spark, tables_dir, "landed_files"),
                              feed, new_work_dir(spark, f"upsert_landed_{feed}"))


def upsert_landed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, "users")


def upsert_landed_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, "campaigns")


def upsert_landed_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert(spark, tables_dir, "ads")
