"""Reach estimates against exact counts, and activity stored by person."""

from __future__ import annotations

import math
import os

import pytest

from adpulse.plans import audience, targeting
from conftest import data_dir
from helpers import rows, same_rows, sql_rows


@pytest.mark.parametrize("table_set", ["odd", "sf0.1"])
def test_reach_is_within_two_per_cent_of_exact_counts(spark, table_set):
    tables_dir = os.path.join(data_dir(), table_set)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audience.campaign_reach_by_period(spark, tables_dir).collect()}
    expected = {r[:3]: r[3:] for r in sql_rows(tables_dir, audience.EXACT_REACH_SQL)}
    assert set(got) == set(expected) and len({key[1:] for key in got}) > 12
    for key, (impressions, people) in expected.items():
        assert got[key][0] == impressions and abs(got[key][1] - people) <= max(1, 0.02 * people)


def test_stored_activity_is_joined_without_moving_rows(spark):
    tables_dir = os.path.join(data_dir(), "odd")
    joined = audience.layout_activity_by_user(spark, tables_dir)
    assert same_rows(rows(joined), sql_rows(tables_dir, audience.LAYOUT_ACTIVITY_BY_USER_SQL))
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_ads_of_a_campaign_are_compared_as_in_sql(spark, table_set):
    tables_dir = os.path.join(data_dir(), table_set)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in targeting.compare_campaign_ads(spark, tables_dir).collect()}
    expected = {r[:2]: r[2:] for r in sql_rows(tables_dir, targeting.COMPARE_CAMPAIGN_ADS_SQL)}
    assert set(got) == set(expected) and {r[-1] for r in got.values()} == {"better", "worse", "unclear"}
    for key, row in expected.items():
        for a, b in zip(got[key], row):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-4), (key, got[key], row)


def test_lookups_by_any_of_three_columns_skip_most_of_the_data(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    from adpulse.sources.storage import layout_events_for_lookups
    from adpulse.sources.tables import read_table

    events = read_table(spark, os.path.join(data_dir(), "sf0.1"), "ad_events")
    layout_events_for_lookups(events, scratch)
    groups = [pq.ParquetFile(path).metadata.row_group(i) for path in glob.glob(f"{scratch}/*.parquet")
              for i in range(pq.ParquetFile(path).metadata.num_row_groups)]
    stored = spark.read.parquet(scratch)
    total = sum(group.total_byte_size for group in groups)
    assert sum(group.num_rows for group in groups) == events.count()
    for column in ("ad_id", "user_id", "event_date"):
        place = stored.columns.index(column)
        ranges = [(group.column(place).statistics, group.total_byte_size) for group in groups]
        often = stored.count() / 100
        for value, n in stored.where(f"{column} is not null").groupBy(column).count().where(f"count <= {often}").sample(0.3, seed=2).limit(500).collect():
            read = sum(size for found, size in ranges if found.has_min_max and found.min <= value <= found.max)
            assert n and read < total / 2, (column, value, read / total)
