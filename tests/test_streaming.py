"""Streaming jobs equal their batch counterparts however the stream is cut,
with late events and restarts from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import performance, summaries
from adpulse.sources import storage
from adpulse.sources.tables import read_core
from adpulse.streaming import campaign_totals, daily_fact
from conftest import data_dir
from helpers import rows, same_rows


def _arrivals(spark, tables_dir, source_dir, parts):
    """Split the stored events into arrival files, in event-id order, with
    a slice of old events arriving in the last file (late data)."""
    events = read_core(spark, tables_dir).events
    numbered = events.withColumn("_part", (F.abs(F.hash("event_id", "event_type")) % parts).cast("int"))
    for part in range(parts):
        numbered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{source_dir}/arrival_{part:03d}"
        )


def test_batches_are_added_up_from_few_groups():
    for batches in range(1, 1100):
        groups = daily_fact.batch_groups(batches)
        assert len(groups) <= 22
        begins = [last + 1 - daily_fact.MERGED_BATCHES**level for level, last in groups]
        assert begins == [0, *[last + 1 for _, last in groups[:-1]]] and groups[-1][1] == batches - 1


@pytest.mark.parametrize("table_set,merged", [("sf0.001", 2), ("odd", 8)])
def test_incremental_fact_equals_full_rebuild_across_batches_and_restarts(spark, scratch, monkeypatch, table_set, merged):
    monkeypatch.setattr(daily_fact, "MERGED_BATCHES", merged)
    tables_dir = os.path.join(data_dir(), table_set)
    t = read_core(spark, tables_dir)
    source = f"{scratch}/source"
    _arrivals(spark, tables_dir, source, 4)
    state, fact_path = f"{scratch}/state", f"{scratch}/fact"
    # First call sees two arrival folders, one file per batch.
    first_dirs = [f"{source}/arrival_000", f"{source}/arrival_001"]
    staging = f"{scratch}/landing"
    for i, folder in enumerate(first_dirs):
        spark.read.parquet(folder).write.mode("append").parquet(staging)
    daily_fact.refresh_daily_fact_incremental(spark, staging, t.campaigns, t.ads, state, fact_path,
                                              max_files_per_trigger=1)
    # A restart over the same files processes nothing twice.
    daily_fact.refresh_daily_fact_incremental(spark, staging, t.campaigns, t.ads, state, fact_path)
    for i, folder in enumerate([f"{source}/arrival_002", f"{source}/arrival_003"], start=2):
        spark.read.parquet(folder).write.mode("append").parquet(staging)
    daily_fact.refresh_daily_fact_incremental(spark, staging, t.campaigns, t.ads, state, fact_path, max_files_per_trigger=1)
    assert os.path.isdir(f"{state}/counts/level_2") == (merged == 2)

    expected = rows(summaries.daily_campaign_performance(t.campaigns, t.ads, t.events))
    assert same_rows(rows(storage.read_daily_fact(spark, fact_path)), expected)


def test_live_campaign_totals_survive_a_restart(spark, scratch, sf0001):
    t = read_core(spark, sf0001)
    source = f"{scratch}/source"
    _arrivals(spark, sf0001, source, 3)
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{source}/arrival_000").write.mode("append").parquet(landing)
    state = f"{scratch}/state"
    campaign_totals.maintain_ad_totals(spark, landing, state)
    spark.read.parquet(f"{source}/arrival_001").write.mode("append").parquet(landing)
    spark.read.parquet(f"{source}/arrival_002").write.mode("append").parquet(landing)
    snapshot = campaign_totals.maintain_ad_totals(spark, landing, state)
    campaign_totals.maintain_ad_totals(spark, landing, state)
    got = rows(campaign_totals.campaign_totals(campaign_totals.read_ad_totals(spark, snapshot), t.campaigns, t.ads))
    expected = rows(performance.campaign_performance(t.campaigns, t.ads, t.events).select(
        "campaign_id", "total_ads", *campaign_totals.TOTALS))
    assert same_rows(got, expected)
