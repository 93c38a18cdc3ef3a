"""The nightly job gives the same fact as a full rebuild, however deliveries are cut."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import summaries
from adpulse.plans import delivery
from adpulse.schemas import TABLES
from adpulse.sources.batches import BatchStore
from adpulse.sources.tables import read_core, read_table
from conftest import data_dir
from helpers import rows, same_rows
from tables import ads, campaigns, event, events, landed_files, users


def rebuilt(spark, state_dir):
    store = BatchStore(spark, f"{state_dir}/merged")
    last = store.committed()[-1]
    return summaries.daily_campaign_performance(
        store.read_batch(last, "campaigns"), store.read_batch(last, "ads"), store.read_all("ad_events", TABLES["ad_events"]))


def test_deliveries_in_parts_equal_a_full_rebuild(spark, scratch):
    tables_dir = os.path.join(data_dir(), "odd")
    tables, files = read_core(spark, tables_dir).as_dict(), read_table(spark, tables_dir, "landed_files")
    whole = rows(delivery.apply_daily_delivery_into(spark, tables, files, f"{scratch}/once"))
    assert same_rows(whole, rows(rebuilt(spark, f"{scratch}/once")))
    middle = sorted(r.landed_at for r in files.select("landed_at").collect())[files.count() // 2]
    delivery.apply_daily_delivery_into(spark, tables, files.where(F.col("landed_at") <= F.lit(middle)), f"{scratch}/parts")
    assert same_rows(rows(delivery.apply_daily_delivery_into(spark, tables, files, f"{scratch}/parts")), whole)


def test_a_moved_ad_takes_its_past_days_along_and_only_they_are_rewritten(spark, scratch, monkeypatch):
    stored = {
        "users": users(spark, []), "campaigns": campaigns(spark, [(1, "a", None, None, None, None), (2, "b", None, None, None, None)]),
        "ads": ads(spark, [(10, 1, None, None, None, None, None), (20, 2, None, None, None, None, None), (30, 3, None, None, None, None, None)]),
        "ad_events": events(spark, [event(1, 10, "Click", "2025-03-01 10:00:00"), event(2, 20, "Click", "2025-03-02 10:00:00"),
                                    event(3, 30, "Like", "2025-03-03 10:00:00")])}
    nothing = landed_files(spark, [])
    first = delivery.apply_daily_delivery_into(spark, stored, nothing, scratch)
    assert sorted((r.campaign_id, r.event_date.day) for r in first.collect()) == [(1, 1), (2, 2)]
    moved = "ad_id,campaign_id,ad_platform,ad_type,target_gender,target_age_group,target_interests\n10,2,,,,,\n"
    new = "campaign_id,name,start_date,end_date,duration_days,total_budget\n3,late,,,,\n"
    files = landed_files(spark, [(1, "ads", "a.csv", "2025-11-10 00:00:00", moved), (2, "campaigns", "c.csv", "2025-11-10 00:00:00", new)])

    def stop(store, batch):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(BatchStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            delivery.apply_daily_delivery_into(spark, stored, files, scratch)
    for _ in range(2):  # running again changes nothing
        fact = delivery.apply_daily_delivery_into(spark, stored, files, scratch)
        assert sorted((r.campaign_id, r.event_date.day, r.clicks) for r in fact.collect()) == [(2, 1, 1), (2, 2, 1), (3, 3, 0)]
    store = BatchStore(spark, f"{scratch}/merged")
    assert len(store.committed()) == 2
    assert sorted(r.event_date.day for r in store.read_batch(store.committed()[-1], "days").collect()) == [1, 3]
