"""Reading the stored tables against their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.schemas import TABLES


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame with its declared schema."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), TABLES[name])


@dataclass(frozen=True)
class CoreTables:
    """The four core tables, read lazily; nothing is scanned until an action."""

    users: DataFrame
    campaigns: DataFrame
    ads: DataFrame
    events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"users": self.users, "campaigns": self.campaigns, "ads": self.ads, "ad_events": self.events}


def read_core(spark: SparkSession, tables_dir: str) -> CoreTables:
    return CoreTables(
        users=read_table(spark, tables_dir, "users"),
        campaigns=read_table(spark, tables_dir, "campaigns"),
        ads=read_table(spark, tables_dir, "ads"),
        events=read_table(spark, tables_dir, "ad_events"),
    )
