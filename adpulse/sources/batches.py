"""Tables that change together, batch by batch.

A store is a folder with one folder per table, divided into batches.  A job
writes what it adds to every table under a batch name of its own, and then
commits the batch by adding one small file.  Readers see committed batches only, so
several tables change at once, a stopped run leaves nothing visible behind, and
running it again repeats no work that counts.  Nothing is overwritten or deleted.

One writer may commit to a store at a time; any number may read it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from adpulse.sources.storage import read_parquet_or_empty, write_parquet

COMMITS = "number bigint, batch string"
# The days that a batch stores anew, in tables stored by day.
DAYS = StructType([StructField("event_date", DateType()), StructField("changed_by", StringType())])


@dataclass(frozen=True)
class BatchStore:
    spark: SparkSession
    path: str

    def committed(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        rows = read_parquet_or_empty(self.spark, COMMITS, f"{self.path}/commits").collect()
        return [row.batch for row in sorted(rows)]

    def begin(self) -> str:
        """The name of a new batch, which nobody sees yet."""
        return uuid.uuid4().hex

    def write(self, batch: str, table: str, rows: DataFrame, partition_by: list[str] | None = None) -> None:
        write_parquet(rows, self.batch_path(batch, table), partition_by, mode="errorifexists")

    def commit(self, batch: str) -> None:
        """Make all that was written to ``batch`` visible."""
        number = len(self.committed()) + 1
        self.spark.createDataFrame([(number, batch)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def batch_path(self, batch: str, table: str) -> str:
        return f"{self.path}/{table}/batch={batch}"

    def read_batch(self, batch: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.batch_path(batch, table))

    def read_all(self, table: str, schema: StructType, batches: list[str] | None = None) -> DataFrame:
        """The rows of every committed batch of ``table``, or of the given ones;
        none if it has no batch."""
        stored = StructType([*schema.fields, StructField("batch", StringType())])
        rows = read_parquet_or_empty(self.spark, stored, f"{self.path}/{table}")
        return rows.where(F.col("batch").isin(self.committed() if batches is None else batches)).select(*schema.fieldNames())

    def read_days(self, table: str, schema: StructType) -> DataFrame:
        """The current rows of a table that is stored by ``event_date``: each day
        as the last batch has it whose ``days`` name it.  Reads no other folder."""
        batches = {batch: number for number, batch in enumerate(self.committed())}
        changed = self.read_all("days", DAYS).select("event_date", "changed_by").collect()  # as many as days and runs
        owners: dict = {}
        for day, batch in changed:
            owners[day] = max(owners.get(day, batch), batch, key=batches.__getitem__)
        by_batch: dict = {}
        for day, batch in owners.items():
            by_batch.setdefault(batch, []).append(day)
        found = F.lit(False)
        for batch, days in by_batch.items():
            found |= (F.col("batch") == batch) & F.col("event_date").isin(days)
        stored = StructType([*schema.fields, StructField("batch", StringType())])
        return read_parquet_or_empty(self.spark, stored, f"{self.path}/{table}").where(found).select(*schema.fieldNames())
