"""Hand-written edge cases for rounding, ties, boundaries and NULLs."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from adpulse.functions.metrics import ctr_percent, ratio_half_up
from adpulse.operators import cleaning, integrity, performance, quality, reports, summaries
from tables import ads, campaigns, event, events, users, changes


def one_campaign(spark, budget="100.00"):
    return campaigns(spark, [(1, "C1", "2025-03-01", "2025-03-31", 30, budget)])


def test_ctr_is_exact_half_up(spark):
    row = spark.range(1).select(
        ctr_percent(F.lit(23), F.lit(160)).alias("a"),
        ctr_percent(F.lit(1), F.lit(8)).alias("b"),
        ctr_percent(F.lit(5), F.lit(0)).alias("c"),
        ctr_percent(F.lit(300), F.lit(100)).alias("d"),
        ratio_half_up(F.lit(Decimal("-1.00")), F.lit(8), 4).alias("e"),
    ).first()
    assert row.a == Decimal("14.38")
    assert row.b == Decimal("12.50")
    assert row.c is None
    assert row.d == Decimal("300.00")
    assert row.e == Decimal("-0.1250")


def test_clicks_without_impressions_are_high_risk_with_null_ratios(spark):
    e = events(spark, [event(1, 10, "Click"), event(2, 10, "click")])
    perf = performance.campaign_performance(one_campaign(spark), ads(spark, [(10, 1, "Facebook", "Image", "All", "All", "x")]), e)
    cost = reports.campaign_cost_metrics(perf).first()
    assert cost.total_clicks == 2 and cost.total_impressions == 0
    assert cost.ctr_percent is None and cost.cost_per_impression is None
    assert cost.cost_per_click == Decimal("50.0000")
    flag = summaries.campaign_risk_flags(perf).first()
    assert (flag.risk_level, flag.reason) == ("High", "No impressions")


def test_risk_boundaries_use_the_unrounded_ratio(spark):
    expected = {201: ("High", "Very low CTR (<0.5%)"), 200: ("Medium", "Low CTR (<1%)"),
                101: ("Medium", "Low CTR (<1%)"), 100: ("Low", "Healthy performance")}
    perf = spark.createDataFrame([(i, i, 1) for i in expected], "campaign_id long, total_impressions long, total_clicks long")
    got = {r.campaign_id: (r.risk_level, r.reason) for r in summaries.campaign_risk_flags(perf).collect()}
    assert got == expected


def test_no_events_gives_null_global_ctr_and_zero_campaign_totals(spark):
    e = events(spark, [])
    ctr = reports.kpi_overall_ctr(e).collect()
    assert [tuple(r) for r in ctr] == [(None, None, None)]
    perf = performance.campaign_performance(one_campaign(spark), ads(spark, []), e).first()
    assert perf.total_ads == 0 and perf.total_impressions == 0 and perf.total_conversions == 0


def test_type_matching_ignores_case_and_spaces_and_every_type_is_counted(spark):
    e = events(spark, [event(1, 10, "click"), event(2, 10, "CLICK"), event(3, 10, "Comment"), event(4, 10, None),
                       event(5, 10, " Impression ")])
    per_ad = performance.ad_event_counts(e).first()
    assert per_ad.clicks == 2 and per_ad.impressions == 1
    mix = {r.event_type: r.event_count for r in reports.kpi_event_mix(e).collect()}
    assert mix == {"CLICK": 2, "Comment": 1, None: 1, "Impression": 1}
    assert sum(mix.values()) == 5


def test_event_mix_order_is_count_then_label(spark):
    e = events(spark, [event(1, 10, "b"), event(2, 10, "a"), event(3, 10, "c"), event(4, 10, "c")])
    assert [r.event_type for r in reports.kpi_event_mix(e).collect()] == ["c", "a", "b"]


def test_outside_campaign_boundaries(spark):
    c = campaigns(spark, [(1, "C1", "2025-03-01", "2025-03-31", 30, "1.00"), (2, "C2", "2025-03-10", None, None, "1.00")])
    a = ads(spark, [(10, 1, "Facebook", "Image", "All", "All", "x"), (20, 2, "Facebook", "Image", "All", "All", "x")])
    e = events(spark, [
        event(1, 10, "Click", "2025-03-31 23:59:59"),
        event(2, 10, "Click", "2025-04-01 00:00:00"),
        event(3, 10, "Click", "2025-03-01 00:00:00"),
        event(4, 20, "Click", "2025-03-01 00:00:00"),
        event(5, 10, "Click", None),
    ])
    assert [r.event_id for r in quality.dq_events_outside_campaign(e, a, c).collect()] == [2]


def test_churn_cutoff_is_exclusive(spark):
    u = users(spark, [("a", "Male", 30, "25-34", "X", "L", "i"), ("b", "Male", 30, "25-34", "X", "L", "i"),
                      ("c", "Male", 30, "25-34", "X", "L", "i")])
    e = events(spark, [event(1, 10, "Click", "2025-11-01 00:00:00", "a"), event(2, 10, "Click", "2025-10-31 23:59:59", "b")])
    got = [(r.user_id, r.last_event_time) for r in reports.churned_users(u, e, datetime.datetime(2025, 12, 1)).collect()]
    assert got == [("c", None), ("b", datetime.datetime(2025, 10, 31, 23, 59, 59))]


def test_orphan_rules_for_null_keys(spark):
    a = ads(spark, [(10, 1, "Facebook", "Image", "All", "All", "x")])
    u = users(spark, [("u1", "Male", 30, "25-34", "X", "L", "i")])
    e = events(spark, [event(1, None, "Click"), event(2, 10, "Click", user_id=None), event(3, 99, "Click", user_id="zz")])
    assert sorted(r.event_id for r in quality.dq_orphan_events_by_ad(e, a).collect()) == [1, 3]
    assert [r.event_id for r in quality.dq_orphan_events_by_user(e, u).collect()] == [3]
    c = one_campaign(spark)
    orphan_ads = ads(spark, [(10, 1, "F", "I", "All", "All", "x"), (11, None, "F", "I", "All", "All", "x"),
                             (12, 5, "F", "I", "All", "All", "x")])
    assert sorted(r.ad_id for r in quality.dq_orphan_ads(orphan_ads, c).collect()) == [11, 12]


def test_like_only_user_has_one_ad_seen_and_no_impressions(spark):
    u = users(spark, [("u1", "Male", 30, "25-34", "X", "L", "i"), ("u2", None, None, None, None, None, None)])
    e = events(spark, [event(1, 10, "Like")])
    got = {r.user_id: (r.ads_seen, r.impressions, r.likes) for r in performance.user_engagement(u, e).collect()}
    assert got == {"u1": (1, 0, 1), "u2": (0, 0, 0)}


def test_age_rule(spark):
    u = users(spark, [(str(i), "Male", age, None, None, None, None) for i, age in enumerate([-1, 0, 105, 110, 111, None])])
    assert [r.user_age for r in cleaning.clean_age(u).orderBy(F.col("user_id").cast("int")).collect()] == [None, 0, 105, 110, None, None]


def test_gender_rule_is_case_blind_and_untrimmed(spark):
    u = users(spark, [(str(i), g, 1, None, None, None, None) for i, g in
                      enumerate(["m", "F", "MALE", " female ", "unknown", "", None, "Other"])])
    got = [r.user_gender for r in cleaning.clean_gender(u).orderBy(F.col("user_id").cast("int")).collect()]
    assert got == ["Male", "Female", "Male", " female ", "unknown", "", None, "Other"]
    trimmed_first = cleaning.clean_gender(cleaning.clean_trim_users(u))
    assert trimmed_first.where("user_id = '3'").first().user_gender == "Female"


def test_trim_keeps_tabs_and_inner_spaces(spark):
    a = ads(spark, [(1, 1, "  Face book\t ", "Image", "All", "All", " a, b ")])
    row = cleaning.clean_trim_ads(a).first()
    assert row.ad_platform == "Face book\t" and row.target_interests == "a, b"


def test_budget_rule_keeps_cents(spark):
    c = campaigns(spark, [(1, "a", None, None, None, "-5.00"), (2, "b", None, None, None, None),
                          (3, "c", None, None, None, "0.00"), (4, "d", None, None, None, "12.34")])
    got = [r.total_budget for r in cleaning.clean_budget(c).orderBy("campaign_id").collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("12.34")]


def test_six_way_tie_keeps_the_five_lowest_ids(spark):
    perf = spark.createDataFrame([(i, 7) for i in (9, 3, 5, 1, 7, 11)], "campaign_id long, total_clicks long")
    assert [r.campaign_id for r in reports.top_campaigns(perf, "total_clicks").collect()] == [1, 3, 5, 7, 9]


def test_undated_event_counts_for_lifetime_but_not_daily(spark):
    a = ads(spark, [(10, 1, "Facebook", "Image", "All", "All", "x")])
    e = events(spark, [event(1, 10, "Impression", None), event(2, 10, "Comment")])
    perf = performance.campaign_performance(one_campaign(spark), a, e).first()
    assert perf.total_impressions == 1
    daily = [tuple(r) for r in summaries.daily_campaign_performance(one_campaign(spark), a, e).collect()]
    assert daily == [(1, datetime.date(2025, 3, 4), 0, 0, 0, 0, 0)]


def test_events_reach_each_linked_campaign_once(spark):
    c = campaigns(spark, [(1, "A", None, None, None, "1.00"), (1, "A2", None, None, None, "2.00"),
                          (2, "B", None, None, None, "1.00")])
    a = ads(spark, [(10, 1, "F", "I", "All", "All", "x"), (10, 1, "f", "I", "All", "All", "x"),
                    (10, 2, "F", "I", "All", "All", "x")])
    e = events(spark, [event(1, 10, "Impression"), event(1, 10, "Impression")])
    got = {r.campaign_id: (r.total_ads, r.total_impressions, r.total_budget) for r in
           performance.campaign_performance(c, a, e).collect()}
    assert got == {1: (1, 2, Decimal("2.00")), 2: (1, 2, Decimal("1.00"))}
    platforms = {r.ad_platform: r.impressions for r in reports.kpi_platform_engagement(a, e).collect()}
    assert platforms == {"F": 2}


def test_column_rules_name_every_broken_rule_in_column_order(spark):
    u = users(spark, [(None, "x", 1, "a" * 21, None, None, None), ("ok", "OTHER", 1, None, None, None, None)])
    checked = integrity.column_rule_reasons("users", u).collect()
    assert [r.reasons for r in checked] == ["user_id:required,user_gender:allowed,age_group:length", None]


def test_primary_key_keeps_smallest_row_and_rejects_the_rest(spark):
    e = events(spark, [
        (1, 10, "b", "2025-03-04 10:00:00", "d", "t", "Click"),
        (1, 10, None, "2025-03-04 10:00:00", "d", "t", "Click"),
        (1, 10, None, "2025-03-04 10:00:00", "d", "t", "Click"),
        (2, 10, "a", "2025-03-04 10:00:00", "d", "t", "Click"),
        (None, 10, "a", "2025-03-04 10:00:00", "d", "t", "Click"),
    ])
    kept, rejected = integrity.enforce_primary_keys("ad_events", e)
    assert sorted((r.event_id, r.user_id) for r in kept.collect()) == [(1, None), (2, "a")]
    assert sorted((str(r.event_id), str(r.user_id), r.reason) for r in rejected.collect()) == [
        ("1", "None", "duplicate key"), ("1", "b", "duplicate key"), ("None", "a", "null key")]


def test_audit_with_null_old_platform_has_null_details(spark):
    a = ads(spark, [(10, 1, None, "Image", "All", "All", "x"), (20, 1, "Facebook", "Image", "All", "All", "x")])
    ch = changes(spark, [
        (1, 10, "Instagram", "Video", "All", "All", "x", "ops", "2025-11-02 10:00:00"),
        (2, 10, "Facebook", "Video", "All", "All", "x", "ops", "2025-11-03 10:00:00"),
        (3, 20, "Facebook", "Video", "All", "All", "x", "ops", "2025-11-01 10:00:00"),
        (4, 99, "Facebook", "Video", "All", "All", "x", "ops", "2025-11-01 09:00:00"),
    ])
    audit, updated = summaries.audit_ad_updates(a, ch)
    got = [(r.audit_id, r.entity_id, r.details) for r in audit.orderBy("audit_id").collect()]
    assert got == [(1, "20", "Old platform=Facebook, New platform=Facebook"), (2, "10", None),
                   (3, "10", "Old platform=Instagram, New platform=Facebook")]
    assert {r.ad_id: r.ad_platform for r in updated.collect()} == {10: "Facebook", 20: "Facebook"}


def test_previous_value_crosses_partition_boundaries(spark):
    from adpulse.functions.rows import previous_value

    # One key with many rows spread over many range partitions, plus others.
    df = spark.createDataFrame([(k, i) for k in (1, 2, 3) for i in range(400 if k == 2 else 5)], "k long, i long")
    got = previous_value(df.repartition(7), "k", ["i"], F.col("i"), "prev").collect()
    assert len(got) == 410
    assert all(r.prev == (None if r.i == 0 else r.i - 1) for r in got)


def test_primary_key_split_with_a_hot_key_over_many_partitions(spark):
    from adpulse.functions.rows import label_by_key

    hot = [(7, "same")] * 300 + [(7, "other")] * 20 + [(i, "x") for i in range(100, 150)] + [(None, "n")] * 3
    df = spark.createDataFrame(hot, "k long, v string").repartition(9)
    labelled = label_by_key(df, "k").collect()
    assert len(labelled) == len(hot)
    kept = [(r.k, r.v) for r in labelled if r.reason is None]
    assert sorted(kept, key=str) == sorted([(7, "other")] + [(i, "x") for i in range(100, 150)], key=str)
    assert sum(1 for r in labelled if r.reason == "null key") == 3


def test_primary_key_split_is_the_same_with_and_without_broadcast(spark, monkeypatch):
    from adpulse.functions import rows

    data = [(7, "same")] * 40 + [(7, "other")] * 5 + [(i % 13, f"v{i}") for i in range(60)] + [(None, "n")] * 2
    df = spark.createDataFrame(data, "k long, v string").repartition(5)
    broadcast = sorted(rows.label_by_key(df, "k").collect(), key=str)
    monkeypatch.setattr(rows, "BROADCAST_KEY_LIMIT", 0)
    shuffled = sorted(rows.label_by_key(df, "k").collect(), key=str)
    assert broadcast == shuffled and len(shuffled) == len(data)
    # Brute force: the smallest row of each key is kept, every other row is rejected.
    best = {}
    for k, v in data:
        if k is not None:
            best[k] = min(best.get(k, v), v)
    assert sorted((r.k, r.v) for r in shuffled if r.reason is None) == sorted(best.items())


def test_primary_key_split_without_repeats_keeps_every_row(spark):
    from adpulse.functions.rows import label_by_key

    df = spark.createDataFrame([(1, "a"), (2, None), (None, "z")], "k long, v string")
    got = sorted(((r.k, r.v, r.reason) for r in label_by_key(df, "k").collect()), key=str)
    assert got == sorted([(1, "a", None), (2, None, None), (None, "z", "null key")], key=str)


def test_weekly_trend_weeks_start_on_monday_and_gaps_reset_the_previous_week(spark):
    c = campaigns(spark, [(1, "C1", "2024-12-01", "2025-03-31", 120, "10.00")])
    a = ads(spark, [(10, 1, "Facebook", "Image", "All", "All", "x")])
    e = events(spark, [
        event(1, 10, "Impression", "2024-12-29 23:59:59"),  # Sunday: week of 2024-12-23
        event(2, 10, "Impression", "2024-12-30 00:00:00"),  # Monday: ISO week 1 of 2025
        event(3, 10, "Click", "2025-01-05 12:00:00"),
        event(4, 10, "Impression", "2025-01-06 08:00:00"),
        event(5, 10, "Click", "2025-01-20 08:00:00"),  # after a week without events
    ])
    got = reports.campaign_weekly_trend(summaries.daily_campaign_performance(c, a, e)).collect()
    assert [(r.week_start.isoformat(), r.impressions, r.clicks, r.prev_impressions, r.prev_clicks,
             r.impressions_change) for r in got] == [
        ("2024-12-23", 1, 0, 0, 0, 1),
        ("2024-12-30", 1, 1, 1, 0, 0),
        ("2025-01-06", 1, 0, 1, 1, 0),
        ("2025-01-20", 0, 1, 0, 0, 0),
    ]
    assert [r.ctr_percent for r in got] == [Decimal("0.00"), Decimal("100.00"), Decimal("0.00"), None]
    assert [r.ctr_change for r in got] == [None, Decimal("100.00"), Decimal("-100.00"), None]


def test_platform_type_matrix_groups_spellings_and_keeps_idle_cells(spark):
    a = ads(spark, [
        (10, 1, "Facebook", "Image", "All", "All", "x"),
        (11, 1, " facebook", "IMAGE ", "All", "All", "x"),
        (12, 1, "Instagram", "Video", "All", "All", "x"),
        (13, 1, None, "Video", "All", "All", "x"),
    ])
    e = events(spark, [event(1, 10, "Impression"), event(2, 11, "click"), event(3, 99, "Impression")])
    got = [(r.ad_platform, r.ad_type, r.ads_count, r.impressions, r.clicks, r.ctr_percent)
           for r in reports.platform_type_matrix(a, e).collect()]
    assert got == [
        ("Facebook", "IMAGE", 2, 1, 1, Decimal("100.00")),
        (None, "Video", 1, 0, 0, None),
        ("Instagram", "Video", 1, 0, 0, None),
    ]


def test_numbering_keeps_every_row_of_a_large_table(spark):
    from adpulse.functions.rows import previous_value, sequential_ids

    # Wide text makes the sorted rows and the boundaries read different columns.
    edits = spark.range(200_000).select(
        (F.col("id") % 997).alias("ad"), F.xxhash64("id").alias("at"), F.repeat(F.md5(F.col("id").cast("string")), F.lit(5)).alias("text"))
    numbered = sequential_ids(edits, ["at", "ad"], "n").select("n")
    assert numbered.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n")).first()[:] == (200_000, 200_000, 1, 200_000)
    looked_back = previous_value(edits, "ad", ["at"], F.col("text"), "before")
    assert looked_back.agg(F.count(F.lit(1)), F.count_if(F.col("before").isNull())).first()[:] == (200_000, 997)


def test_two_remaps_of_one_campaign_repeat_no_row(spark):
    remaps = spark.createDataFrame([(1, 10, 20), (2, 10, 30)], "remap_id bigint, old_campaign_id bigint, new_campaign_id bigint")
    campaigns = spark.createDataFrame([(10, "a")], "campaign_id bigint, name string")
    ads = spark.createDataFrame([(1, 10)], "ad_id bigint, campaign_id bigint")
    renumbered, carried, _ = integrity.cascade_key_update(remaps, campaigns, ads)
    assert [tuple(r) for r in renumbered.collect()] == [(20, "a")]
    assert [tuple(r) for r in carried.collect()] == [(1, 20)]


def test_long_quoted_fields_are_parsed_and_unclosed_ones_refused(spark):
    from adpulse.functions.csv_lines import is_well_formed, split_fields, unquote

    long = "x, " * 50_000
    lines = spark.createDataFrame([(f'1,"{long}",z',), (f'1,"{long}',), ("," * 50_000,)], "line string")
    well, field = zip(*lines.select(is_well_formed(F.col("line")), unquote(split_fields(F.col("line"))[1])).collect())
    assert well == (True, False, True) and field[0] == long


def test_streams_read_event_tables_stored_as_a_folder(spark, sf0001, scratch):
    from adpulse.plans import refresh

    for name in ("users", "campaigns", "ads", "ad_events"):
        stored = spark.read.parquet(f"{sf0001}/{name}.parquet")
        stored.repartition(4 if name == "ad_events" else 1).write.parquet(f"{scratch}/{name}.parquet")
    for job in (refresh.refresh_daily_fact_incremental, refresh.campaign_performance_stream):
        whole, parts = job(spark, sf0001), job(spark, scratch)
        assert whole.count() > 0
        assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_rows_that_may_match_a_large_key_set_lose_no_match(spark, monkeypatch):
    from adpulse.functions import rows

    monkeypatch.setattr(rows, "BROADCAST_KEY_LIMIT", 10)
    df = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.col("id").cast("string").alias("v"))
    keys = df.where("k % 100 = 7 or k is null").select("k")
    kept = {r.k for r in rows.possible_matches(df, ["k"], keys, 201).collect()}
    assert {None, *range(7, 20_000, 100)} <= kept and len(kept) < 250
    assert rows.possible_matches(df, ["k"], keys, 10) is df


def test_divided_tables_are_written_without_sorting_rows_by_folder(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from adpulse.plans import integrity

    def sorts(*_):
        raise AssertionError("a write divided by a column sorts each task's rows")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    df = {"users": users(spark, []), "campaigns": campaigns(spark, []), "ads": ads(spark, []), "ad_events": events(spark, [
        event(1, 10, "Click", "2025-01-01 00:00:00"), event(1, 10, "Click", "2025-01-01 00:00:00"), event(2, None, "Click", None)])}
    assert [r.row_key for r in integrity.write_column_rule_split(spark, df, f"{scratch}/rules").collect()] == ["2"]
    kept = integrity.write_primary_key_split(spark, df, f"{scratch}/keys")["ad_events"]
    assert sorted(r.event_id for r in kept.collect()) == [1, 2]
    assert spark.read.parquet(f"{scratch}/keys/ad_events").groupBy("status").count().collect() != []


def test_foreign_keys_are_labelled_alike_when_many_are_missing(spark, monkeypatch):
    from adpulse.functions import rows
    from adpulse.operators import integrity

    u, c = users(spark, []), campaigns(spark, [(1, "C1", "2024-12-01", "2025-03-31", 120, "10.00")])
    a = ads(spark, [(10, 1, "Facebook", "Image", "All", "All", "x")])
    e = events(spark, [event(i, ad, "Click", "2025-01-01 00:00:00", user) for i, (ad, user) in enumerate(
        [(10, None), (10, "gone"), (11, None), (12, "gone"), (None, None)])])
    few = sorted((r.event_id, r.reason) for r in integrity.label_foreign_keys(u, c, a, e)[1].collect())
    monkeypatch.setattr(rows, "BROADCAST_KEY_LIMIT", 0)
    many = sorted((r.event_id, r.reason) for r in integrity.label_foreign_keys(u, c, a, e)[1].collect())
    assert few == many and [r[1] for r in many] == [None, "user missing", "ad missing", "ad missing", "ad missing"]
