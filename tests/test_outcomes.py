"""Counted clicks, edited ads and forecasts on rows made up for the tests."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import outcomes
from adpulse.plans.outcomes import FORECAST_DAYS, FORECAST_START
from adpulse.sources.tables import read_core
from conftest import data_dir

EVENTS = "event_id bigint, ad_id bigint, user_id string, timestamp timestamp_ntz, event_type string"
DAY = datetime.datetime(2025, 3, 1)


def after(hours: float) -> datetime.datetime:
    return DAY + datetime.timedelta(hours=hours)


def test_clicks_count_again_a_day_after_the_last_that_counted(spark):
    clicks = [
        (1, 7, "a", after(0), "Click"), (2, 7, "a", after(20), " click "), (3, 7, "a", after(30), "CLICK"), (4, 7, "a", after(54), "Click"),
        (4, 7, "a", after(54), "Click"), (5, 7, "b", after(20), "Click"), (6, 8, "a", after(20), "Click"), (7, 7, "a", after(90), "Like"),
        (8, 7, None, after(1), "Click"), (9, None, "a", after(1), "Click"), (10, 7, "a", None, "Click"),
    ]
    found = outcomes.flag_repeat_clicks(spark.createDataFrame(clicks, EVENTS)).collect()
    assert sorted((row.event_id, str(row.counted)) for row in found) == sorted([
        (1, "True"), (2, "False"), (3, "True"), (4, "True"), (4, "False"), (5, "True"), (6, "True"), (8, "None"), (9, "None"), (10, "None"),
    ])


def test_events_at_an_edit_belong_to_the_edited_ad(spark):
    ads = spark.createDataFrame([(7, "Instagram"), (7, None), (8, "Facebook")], "ad_id bigint, ad_platform string")
    changes = spark.createDataFrame(
        [(2, 7, "Messenger", after(10)), (1, 7, "Facebook", after(10)), (3, 9, "Facebook", after(1))],
        "change_id bigint, ad_id bigint, ad_platform string, changed_at timestamp_ntz")
    events = [(i, 7, "a", after(i), "Impression") for i in range(14)] + [(20, 7, "a", after(3), "Click"), (21, 7, "a", after(10), "Click")]
    found = outcomes.ad_edit_impact(ads, changes, spark.createDataFrame(events, EVENTS)).orderBy("version").collect()
    shown = [(r.version, r.change_id, r.ad_platform, r.impressions, r.clicks, r.ctr_percent and float(r.ctr_percent), r.ctr_change) for r in found]
    assert shown == [(0, None, None, 10, 1, 10.0, None), (1, 1, "Facebook", 0, 0, None, None), (2, 2, "Messenger", 4, 1, 25.0, None)]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_forecasts_beat_the_plain_mean_and_ignore_what_follows(spark, table_set):
    tables_dir = os.path.join(data_dir(), table_set)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {table_set} tables")
    t = read_core(spark, tables_dir)
    found = outcomes.forecast_campaign_impressions(t.campaigns, t.ads, t.events, FORECAST_START, FORECAST_DAYS).collect()
    assert len(found) == 30 * t.campaigns.select("campaign_id").distinct().count()
    known = t.events.where(F.to_date("timestamp") < F.lit(FORECAST_START))
    blind = outcomes.forecast_campaign_impressions(t.campaigns, t.ads, known, FORECAST_START, FORECAST_DAYS).collect()
    expected = {(r.campaign_id, r.event_date): r.expected_impressions for r in found}
    assert expected == {(r.campaign_id, r.event_date): r.expected_impressions for r in blind}
    past = outcomes.forecast_campaign_impressions(t.campaigns, t.ads, t.events, FORECAST_START - datetime.timedelta(28), 28).collect()
    means: dict[int, float] = {}
    for row in past:
        means[row.campaign_id] = means.get(row.campaign_id, 0) + row.actual_impressions / 28
    error = sum(abs(r.expected_impressions - r.actual_impressions) for r in found)
    assert error < 0.75 * sum(abs(means[r.campaign_id] - r.actual_impressions) for r in found)
