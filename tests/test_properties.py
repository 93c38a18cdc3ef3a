"""Properties that hold on any input: cleaning and refreshing are
idempotent, every row lands on exactly one side of a split, deletions leave
no orphans, and campaign totals equal a plain-Python count of the raw rows.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.config import new_work_dir
from adpulse.operators import cleaning, integrity, performance
from adpulse.plans.refresh import refresh_daily_fact_at
from adpulse.operators.summaries import daily_campaign_performance
from adpulse.sources.tables import read_core, read_table
from conftest import data_dir
from helpers import rows, same_rows
from tables import users

TABLE_SETS = ["odd", "sf0.01"]


def tables_dir(table_set: str) -> str:
    return os.path.join(data_dir(), table_set)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_cleaning_twice_equals_cleaning_once(spark, table_set):
    t = read_core(spark, tables_dir(table_set))
    once = cleaning.clean_tables(t.users, t.campaigns, t.ads, t.events)
    twice = cleaning.clean_tables(once["users"], once["campaigns"], once["ads"], once["ad_events"])
    raw = t.as_dict()
    for name in once:
        first = rows(once[name])
        assert len(first) == raw[name].count()
        assert same_rows(rows(twice[name]), first), name


# Made-up user rows: gender spellings with odd case and spaces, ages around the limits.
GENDERS = st.sampled_from(["m", " M", "male", "MALE ", "f", "Female", " fEmAlE ", "x", "", "  ", "Other"]) | st.none()
AGES = st.integers(min_value=-3, max_value=115) | st.none()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(GENDERS, AGES), min_size=1, max_size=8))
def test_user_cleaning_is_idempotent_and_leaves_only_standard_or_other_genders(spark, people):
    df = users(spark, [(f"u{i}", g, a, None, " X ", None, None) for i, (g, a) in enumerate(people)])
    once = cleaning.clean_age(cleaning.clean_gender(cleaning.clean_trim_users(df)))
    twice = cleaning.clean_age(cleaning.clean_gender(cleaning.clean_trim_users(once)))
    got = once.orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in twice.orderBy("user_id").collect()]
    for r in got:
        assert r.user_gender in ("Male", "Female") or (r.user_gender or "").lower() not in ("m", "male", "f", "female")
        assert r.user_age is None or 0 <= r.user_age <= 110
        assert r.country == "X"


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_full_refresh_is_idempotent_and_equals_the_daily_fact(spark, table_set):
    path = new_work_dir(spark, "refresh_property") + "/fact"
    first = rows(refresh_daily_fact_at(spark, tables_dir(table_set), path))
    second = rows(refresh_daily_fact_at(spark, tables_dir(table_set), path))
    t = read_core(spark, tables_dir(table_set))
    assert same_rows(first, second)
    assert same_rows(first, rows(daily_campaign_performance(t.campaigns, t.ads, t.events)))


def test_campaign_totals_equal_a_plain_python_count(spark):
    folder = tables_dir("odd")
    campaign_ids = {r["campaign_id"] for r in pq.read_table(f"{folder}/campaigns.parquet").to_pylist()}
    links = {(r["ad_id"], r["campaign_id"]) for r in pq.read_table(f"{folder}/ads.parquet").to_pylist()
             if r["campaign_id"] is not None}
    per_ad: dict = {}
    for e in pq.read_table(f"{folder}/ad_events.parquet", columns=["ad_id", "event_type"]).to_pylist():
        kind = (e["event_type"] or "").strip(" ").lower()
        per_ad.setdefault(e["ad_id"], {}).setdefault(kind, 0)
        per_ad[e["ad_id"]][kind] += 1
    expected = {c: {"ads": 0, "impression": 0, "click": 0, "conversion": 0} for c in campaign_ids}
    for ad_id, campaign_id in links:
        if campaign_id in expected:
            expected[campaign_id]["ads"] += 1
            for kind in ("impression", "click", "conversion"):
                expected[campaign_id][kind] += per_ad.get(ad_id, {}).get(kind, 0)
    t = read_core(spark, folder)
    got = {r.campaign_id: {"ads": r.total_ads, "impression": r.total_impressions, "click": r.total_clicks,
                           "conversion": r.total_conversions}
           for r in performance.campaign_performance(t.campaigns, t.ads, t.events).collect()}
    assert got == expected
    assert any(v["impression"] for v in expected.values())


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_every_row_lands_on_one_side_of_each_split(spark, table_set):
    t = read_core(spark, tables_dir(table_set))
    for name, df in t.as_dict().items():
        valid, broken = integrity.enforce_column_rules(name, df)
        assert valid.count() + broken.count() == df.count(), name
    labelled_ads, labelled_events = integrity.label_foreign_keys(t.users, t.campaigns, t.ads, t.events)
    assert labelled_ads.count() == t.ads.count()
    assert labelled_events.count() == t.events.count()
    kept_events = labelled_events.where(F.col("reason").isNull())
    kept_ads = labelled_ads.where(F.col("reason").isNull())
    assert kept_events.join(kept_ads, "ad_id", "left_anti").count() == 0


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_deletions_leave_no_orphans_and_lose_no_rows(spark, table_set):
    folder = tables_dir(table_set)
    t = read_core(spark, folder)
    removals = read_table(spark, folder, "removals")
    campaigns, ads, events, removed = integrity.cascade_delete(removals, t.campaigns, t.ads, t.events)
    counts = {r.table_name: r["count"] for r in removed.groupBy("table_name").count().collect()}
    assert campaigns.count() + counts.get("campaigns", 0) == t.campaigns.count()
    assert ads.count() + counts.get("ads", 0) == t.ads.count()
    assert events.count() + counts.get("ad_events", 0) == t.events.count()
    gone_campaigns = integrity.requested_ids(removals, "campaigns", as_integer=True)
    gone_ads = integrity.requested_ids(removals, "ads", as_integer=True)
    assert ads.join(gone_campaigns, ads["campaign_id"] == gone_campaigns["id"], "left_semi").count() == 0
    assert ads.join(gone_ads, ads["ad_id"] == gone_ads["id"], "left_semi").count() == 0
    removed_ads = removed.where(F.col("table_name") == "ads").select(F.col("row_key").cast("bigint").alias("id"))
    assert events.join(removed_ads, events["ad_id"] == removed_ads["id"], "left_semi").count() == 0

    kept_users, cleared_events, _ = integrity.delete_users_set_null(removals, t.users, t.events)
    gone_users = integrity.requested_ids(removals, "users", as_integer=False)
    assert cleared_events.count() == t.events.count()
    assert kept_users.join(gone_users, kept_users["user_id"] == gone_users["id"], "left_semi").count() == 0
    assert cleared_events.join(gone_users, cleared_events["user_id"] == gone_users["id"], "left_semi").count() == 0
