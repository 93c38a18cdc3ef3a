"""Physical layouts, exports and table writes.

* Events are stored divided by ``event_date`` (Hive-style folders) and
  ordered by ``event_type`` inside each date, so a date filter prunes whole
  folders and a type filter skips row groups by their min/max statistics.
* Users are range-clustered by (country, age_group) so segment filters skip
  most files.

Both layouts range-partition on the clustering columns *plus a unique
tiebreaker* before writing, so a date or a country that holds a large share
of the rows is split over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.time import event_date
from pyspark.sql.types import StructType

from adpulse.schemas import DAILY_FACT

# Upper bound on rows per written file, so no output file grows with the data.
MAX_RECORDS_PER_FILE = 5_000_000


# Independent jobs submitted at once, so that writes of small tables share
# the executors instead of leaving most of them idle one job at a time.
WRITE_CONCURRENCY = 4


def run_together(tasks: list[Callable[[], object]], concurrency: int = WRITE_CONCURRENCY) -> list:
    """Run independent Spark actions from a few driver threads at once.

    Returns their results in task order; the first failure is raised after
    every task has ended.
    """
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_parts(parts: dict[str, DataFrame], path: str, column: str) -> None:
    """Write one table divided by ``column``, whose values ``parts`` names.

    The folders are those of a write divided by that column, which would first sort
    every task's rows by it; here rows go straight to their file, so a task's
    memory doesn't grow with its share of the table.
    """
    run_together([lambda v=value, r=rows: write_parquet(r, f"{path}/{column}={v}") for value, rows in parts.items()])


def layout_events_by_date(events: DataFrame, path: str) -> None:
    """Write events divided by event_date, ordered by event_type within a date."""
    dated = events.withColumn("event_date", event_date())
    clustered = dated.repartitionByRange(write_parallelism(dated), "event_date", "event_type", "event_id").sortWithinPartitions(
        "event_date", "event_type"
    )
    write_parquet(clustered, path, partition_by=["event_date"])


# Rows looked at to cut the value ranges of lookup columns, and their number as
# a power of two.
RANGE_SAMPLE = 100_000
RANGE_BITS = 3
# Fewest files of a table for lookups, so that each holds a few combinations of ranges.
LOOKUP_FILES = 128


def layout_events_for_lookups(events: DataFrame, path: str) -> None:
    """Write events so that one ad, one person or one day is found in a small part
    of the files.

    Each of the three columns is cut into ranges that hold about as many rows (by a
    sample), and the bits of the three range numbers are interleaved into one sort
    key.  So every file covers a narrow range of each column, and its statistics let
    a scan skip it.  An ad, person or day with very many rows is spread over files.
    """
    dated = events.withColumn("event_date", event_date())
    columns, rows, ranges = ("ad_id", "user_id", "event_date"), dated.count(), 1 << RANGE_BITS
    sample = dated.select(*columns).sample(min(1.0, RANGE_SAMPLE / max(rows, 1)), seed=1)
    found = sample.agg(*[F.sort_array(F.collect_list(c)).alias(c) for c in columns]).select(*[
        F.array_compact(F.array(*[F.get(c, F.floor(F.size(c) * i / ranges).cast("int")) for i in range(1, ranges)])).alias(c) for c in columns
    ]).first()
    numbers = [sum((F.when(F.col(c) >= F.lit(bound), 1).otherwise(0) for bound in found[c]), F.lit(0)) for c in columns]
    key = F.lit(0)
    for bit in reversed(range(RANGE_BITS)):
        for number in numbers:
            key = key * 2 + F.shiftright(number, bit) % 2
    files = max(LOOKUP_FILES, rows // MAX_RECORDS_PER_FILE)
    clustered = dated.withColumn("_key", key).repartitionByRange(files, "_key", "ad_id", "user_id", "event_id")
    write_parquet(clustered.sortWithinPartitions("_key", "ad_id", "user_id").drop("_key"), path)


def layout_users_by_segment(users: DataFrame, path: str) -> None:
    """Write users range-clustered and sorted by (country, age_group)."""
    clustered = users.repartitionByRange("country", "age_group", "user_id").sortWithinPartitions(
        "country", "age_group"
    )
    write_parquet(clustered, path)


def read_events_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Events written by ``layout_events_by_date``; ``event_date`` comes last."""
    return spark.read.parquet(path)


def write_parallelism(df: DataFrame) -> int:
    """Tasks used to write a table divided into many folders.

    An explicit count keeps adaptive execution from merging a small input
    into a single task that would then write every folder by itself.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_daily_fact(fact: DataFrame, path: str) -> None:
    """Replace the stored daily fact entirely (static overwrite) by date folder."""
    (
        fact.repartition(write_parallelism(fact), "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_parquet_or_empty(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` if nothing was
    written there yet (a job's first run)."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], schema)


def read_daily_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_or_empty(spark, DAILY_FACT, path).select(*DAILY_FACT.fieldNames())


def export_daily_fact_csv(fact: DataFrame, path: str) -> None:
    """Headerless CSV, every field quoted, LF line ends, ISO dates."""
    as_text = fact.select(
        F.col("campaign_id").cast("string").alias("campaign_id"),
        F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
        *[F.col(c).cast("string").alias(c) for c in ("impressions", "clicks", "likes", "shares", "conversions")],
    )
    (
        as_text.write.mode("overwrite")
        .option("header", False)
        .option("quoteAll", True)
        .option("lineSep", "\n")
        .option("emptyValue", "")
        .csv(path)
    )


EXPORTED_COLUMNS = ("campaign_id", "event_date", "impressions", "clicks", "likes", "shares", "conversions")


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported files as text, split into the quoted fields as written."""
    lines = spark.read.option("lineSep", "\n").text(path)
    fields = F.regexp_extract_all(F.col("value"), F.lit(r'"([^"]*)"'), 1)
    return lines.where(F.col("value") != "").select(
        *[fields.getItem(i).alias(c) for i, c in enumerate(EXPORTED_COLUMNS)]
    )


def count_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where(F.col("value") != "").agg(F.count(F.lit(1)).alias("row_count"))
