"""Jobs that keep results in a store: published views and applied requests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.operators import targeting
from adpulse.plans import analytics, maintenance, publishing, refresh
from adpulse.schemas import AUDIT_LOG, CHANGE_LOG, CORE_TABLES, HANDLED_REQUESTS
from adpulse.sources.batches import BatchStore
from adpulse.sources.tables import read_core, read_table
from conftest import data_dir
from helpers import rows, same_rows
from tables import ads, event, events, ts, users

VIEW_JOBS = {
    "vw_dim_user": analytics.dim_user, "vw_dim_campaign": analytics.dim_campaign, "vw_dim_ad": analytics.dim_ad,
    "vw_fact_ad_event": analytics.fact_ad_event, "vw_campaign_performance": analytics.campaign_performance,
    "vw_ad_performance": analytics.ad_performance, "vw_user_engagement": analytics.user_engagement,
    "fact_daily_campaign_performance": analytics.daily_campaign_performance,
    "campaign_risk_flags": refresh.campaign_risk_flags,
}


def test_another_session_reads_what_was_published_last(spark, scratch, sf0001):
    with pytest.raises(ValueError):
        publishing.attach_shared_views(spark.newSession(), scratch)
    publishing.publish_shared_views_to(spark, os.path.join(data_dir(), "odd"), scratch)
    early = spark.newSession()
    publishing.attach_shared_views(early, scratch)
    before = early.table("vw_dim_user").count()
    publishing.publish_shared_views_to(spark, sf0001, scratch)
    late = spark.newSession()
    assert set(publishing.attach_shared_views(late, scratch)) == set(VIEW_JOBS)
    for name, job in VIEW_JOBS.items():
        expected = job(spark, sf0001)
        assert late.table(name).columns == expected.columns
        assert same_rows(rows(late.sql(f"SELECT * FROM {name}")), rows(expected)), name
    assert early.table("vw_dim_user").count() == before  # still a complete set


@pytest.fixture(scope="module")
def requests(spark):
    tables_dir = os.path.join(data_dir(), "odd")
    return read_core(spark, tables_dir).as_dict(), {name: read_table(spark, tables_dir, name) for name in maintenance.REQUESTS}


@pytest.mark.parametrize("stop_at", ["users", "ad_events", "audit_log", "commit"])
def test_a_stopped_change_run_is_repeated_and_logs_nothing_twice(spark, scratch, requests, stop_at, monkeypatch):
    write = BatchStore.write

    def stop(store, batch, table=None, rows=None):
        if stop_at in (table, "commit" if table is None else None):
            raise KeyboardInterrupt
        write(store, batch, table, rows)

    with monkeypatch.context() as patch:
        patch.setattr(BatchStore, "write", stop)
        if stop_at == "commit":
            patch.setattr(BatchStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            maintenance.apply_change_requests_into(spark, *requests, scratch)
    store = BatchStore(spark, scratch)
    assert store.committed() == []
    handled = rows(maintenance.apply_change_requests_into(spark, *requests, scratch))
    log = store.read_all("audit_log", CHANGE_LOG)
    applied = sum(row[-1] for row in handled)
    assert log.count() == applied > 0
    assert sorted(r.audit_id for r in log.select("audit_id").collect()) == list(range(1, applied + 1))
    assert rows(maintenance.apply_change_requests_into(spark, *requests, scratch)) == handled
    assert len(store.committed()) == 1


def test_tables_after_all_changes_agree_with_the_log(spark, scratch, requests):
    maintenance.apply_change_requests_into(spark, *requests, scratch)
    store = BatchStore(spark, scratch)
    after = {name: store.read_batch(store.committed()[-1], name) for name in CORE_TABLES}
    done = {(r.request_table, r.entity_name, r.entity_id) for r in store.read_all("handled", HANDLED_REQUESTS).where("applied").collect()}
    gone_users = {key for table, entity, key in done if table == "removals" and entity == "users"}
    gone_ads = {int(key) for table, entity, key in done if table == "removals" and entity == "ads"}
    gone_campaigns = {int(key) for table, entity, key in done if table == "removals" and entity == "campaigns"}
    assert gone_users and gone_ads and gone_campaigns
    assert after["users"].where(F.col("user_id").isin(gone_users)).isEmpty()
    assert after["ad_events"].where(F.col("user_id").isin(gone_users) | F.col("ad_id").isin(gone_ads)).isEmpty()
    moved = {r.old_campaign_id: r.new_campaign_id for r in requests[1]["campaign_remaps"].collect()
             if ("campaign_remaps", "campaigns", str(r.old_campaign_id)) in done}
    left = {r.campaign_id for r in after["campaigns"].collect()}
    assert not left & set(moved) and not (left & gone_campaigns) - set(moved.values())
    last = {}
    for change in sorted(requests[1]["ad_changes"].collect(), key=lambda r: (r.changed_at, r.change_id)):
        last[change.ad_id] = change.ad_platform
    for ad in after["ads"].collect():
        assert ad.ad_id not in last or ad.ad_platform == last[ad.ad_id]


def test_logging_the_same_edits_again_adds_nothing(spark, scratch, sf0001):
    first = refresh.audit_ad_updates_into(spark, sf0001, f"{scratch}/log", f"{scratch}/one")
    assert first.count() > 0
    assert refresh.audit_ad_updates_into(spark, sf0001, f"{scratch}/log", f"{scratch}/two").count() == 0
    assert same_rows(rows(spark.read.schema(AUDIT_LOG).parquet(f"{scratch}/log")), rows(first))


def test_targets_match_by_any_pair_of_differing_rows(spark):
    shown_to = users(spark, [
        ("a", " F ", 20, "18-24", None, None, "Art, cars"), ("a", "Male", 20, "25-34", None, None, ""), ("b", None, 30, None, None, None, None),
        ("c", "male", 30, "18-24", None, None, " , CARS ,")])
    targets = ads(spark, [
        (1, 1, None, None, "female", "25-34", "all"), (2, 1, None, None, "Male", "18-24", "cars, food"), (2, 1, None, None, "ALL", " ", "art"),
        (3, 1, None, None, None, "All", ","), (None, 1, None, None, "All", "All", "All")])
    seen = events(spark, [event(i, ad, " Impression ", user_id=user) for i, (ad, user) in enumerate(
        [(1, "a"), (1, "b"), (1, "nobody"), (1, None), (2, "a"), (2, "a"), (2, "c"), (4, "a")])] + [event(99, 1, "Click", user_id="a")])
    got = {r.ad_id: tuple(r)[1:] for r in targeting.ad_targeting_match(targets, shown_to, seen).collect()}
    assert got == {
        1: (2, 1, 1, 2, 0, Decimal("0.00")),  # a fits gender and age, but in different rows
        2: (3, 3, 3, 3, 3, Decimal("100.00")), 3: (0, 0, 0, 0, 0, None), None: (0, 0, 0, 0, 0, None)}


def test_predicted_clicks_ignore_what_later_events_turned_out_to_be(spark, sf0001):
    t = read_core(spark, sf0001)
    cutoff = ts("2025-11-01 00:00:00")
    late = F.col("timestamp") >= F.lit("2025-11-01 00:00:00").cast("timestamp_ntz")
    kind = F.lower(F.trim("event_type"))
    swapped = t.events.withColumn("event_type", F.when(late & (kind == "click"), "Impression").when(
        late & (kind == "impression"), "Click").otherwise(F.col("event_type")))
    one, two = (sorted((r.event_id, r.clicked is other, r.click_probability) for r in
                       targeting.predict_clicks(t.users, t.ads, e, cutoff).collect())
                for e, other in ((t.events, True), (swapped, False)))
    assert [row[:2] for row in one] == [row[:2] for row in two] and all(0 < p < 1 for _, _, p in one)
    # Spark adds up gradients in the order tasks end, so the last digits may differ.
    assert max(abs(a[2] - b[2]) for a, b in zip(one, two)) < 1e-9


def test_clicks_without_anything_to_learn_from_get_one_chance(spark):
    seen = events(spark, [event(1, 1, "Click", "2025-11-02 00:00:00"), event(2, None, "Impression", "2025-11-03 00:00:00", None)])
    got = targeting.predict_clicks(users(spark, []), ads(spark, []), seen, ts("2025-11-01 00:00:00")).collect()
    assert [r.click_probability for r in got] == [0.5, 0.5]


def test_click_weights_are_looked_up_where_the_features_were_hashed(spark, sf0001):
    from pyspark.ml.feature import FeatureHasher

    t = read_core(spark, sf0001)
    known = targeting.click_features(targeting.click_examples(t.users, t.events), targeting.ad_profiles(t.ads)).limit(300)
    names = [f"_{name}" for name in targeting.CLICK_FEATURES]
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=targeting.HASHED_FEATURES)
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*[targeting.feature_index(name) for name in names]))))
    rows = hasher.transform(known).select("features", found.alias("found")).collect()
    assert rows and all([int(i) for i in r.features.indices] == r.found for r in rows)


def test_predicted_clicks_are_a_plain_query(spark, sf0001):
    t = read_core(spark, sf0001)
    got = targeting.predict_clicks(t.users, t.ads, t.events, ts("2025-11-01 00:00:00"))
    assert "UDF" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_click_examples_are_stored_without_the_texts_of_their_features(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(targeting, "new_work_dir", lambda _, purpose: f"{tmp_path}/{purpose}")
    t = read_core(spark, sf0001)
    assert not targeting.predict_clicks(t.users, t.ads, t.events, ts("2025-11-01 00:00:00")).isEmpty()
    stored = spark.read.parquet(f"{tmp_path}/click_examples")
    assert stored.columns == ["ad_id", "gender", "age_group", "hour", "label", "weight"]
