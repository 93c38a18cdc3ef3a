"""Landed-file loading: checked against a plain-Python parser of the same
files, plus CSV edge cases, ledger restarts and merge idempotence."""

from __future__ import annotations

import datetime
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from adpulse.plans import loading
from adpulse.schemas import TABLES
from adpulse.sources import csv_folder, landed
from adpulse.sources.batches import BatchStore
from conftest import data_dir
from helpers import rows, same_rows
from tables import landed_files

WIDTH = {"users": 7, "campaigns": 6, "ads": 7, "ad_events": 7}


def py_fields(line: str):
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', line):
        return None
    out = []
    for raw in re.findall(r'("(?:[^"]|"")*"|[^,"]*),', line + ","):
        value = raw[1:-1].replace('""', '"') if raw.startswith('"') else raw
        out.append(value if value != "" else None)
    return out


def py_int(text, bits=64):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return "bad"
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else "bad"


def py_date(text):
    m = re.fullmatch(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", text or "")
    if not m:
        return "bad"
    try:
        return datetime.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return "bad"


def py_record(feed: str, f):
    """Typed record, or None when the record is refused."""
    if feed == "users":
        age = None if f[2] is None else py_int(f[2], 32)
        return None if f[0] is None or age == "bad" else (f[0], f[1], age, *f[3:])
    if feed == "campaigns":
        cid, dur = py_int(f[0]), (None if f[4] is None else py_int(f[4], 32))
        start = None if f[2] is None else py_date(f[2])
        end = None if f[3] is None else py_date(f[3])
        budget = None if f[5] is None else (Decimal(f[5]) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", f[5]) else "bad")
        if "bad" in (cid, dur, start, end, budget):
            return None
        return (cid, f[1], start, end, dur, budget)
    if feed == "ads":
        aid, cid = py_int(f[0]), (None if f[1] is None else py_int(f[1]))
        return None if "bad" in (aid, cid) else (aid, cid, *f[2:])
    eid, aid = py_int(f[0]), (None if f[1] is None else py_int(f[1]))
    when = None
    if f[3] is not None:
        try:
            when = datetime.datetime.strptime(f[3], "%Y-%m-%d %H:%M:%S") if re.fullmatch(
                r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", f[3]) else "bad"
        except ValueError:
            when = "bad"
    return None if "bad" in (eid, aid, when) else (eid, aid, f[2], when, *f[4:])


def py_load(tables_dir: str, feed: str):
    files = pq.read_table(os.path.join(tables_dir, "landed_files.parquet")).to_pylist()
    first = {}
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        first.setdefault(f["file_name"], f)
    accepted, refused = [], 0
    for f in first.values():
        if f["feed"] != feed:
            continue
        for number, line in enumerate(f["content"].split("\n")[1:], start=2):
            line = line[:-1] if line.endswith("\r") else line
            if line == "":
                continue
            fields = py_fields(line)
            record = py_record(feed, fields) if fields is not None and len(fields) == WIDTH[feed] else None
            if record is None:
                refused += 1
            else:
                accepted.append((f["landed_at"], f["file_name"], number, record))
    return accepted, refused


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["users", "campaigns", "ads", "ad_events"])
def test_load_matches_plain_python_parser(spark, feed, table_set):
    tables_dir = os.path.join(data_dir(), table_set)
    got = rows(getattr(loading, {"ad_events": "load_events_csv"}.get(feed, f"load_{feed}_csv"))(spark, tables_dir))
    expected, _ = py_load(tables_dir, feed)
    assert same_rows(got, [r[3] for r in expected])


def test_ingest_reports_every_file_and_runs_again_without_loading_twice(spark, sf001, scratch):
    from adpulse.sources.tables import read_table

    files = read_table(spark, sf001, "landed_files")
    first = rows(loading.ingest_landed_files_into(spark, files, scratch))
    again = rows(loading.ingest_landed_files_into(spark, files, scratch))
    store = BatchStore(spark, scratch)
    assert len(store.committed()) == 1 and first == again
    batch = store.committed()[0]
    refused = store.read_batch(batch, "quarantine_ad_events")
    named = refused.join(files.select("file_id", "file_name"), ["file_id", "file_name"], "left_semi")
    assert refused.count() == named.count() > 0
    assert refused.where("reason is null or line is null").isEmpty()
    loaded_rows = loading.loaded_rows(store, "ad_events").count()
    accepted, refused = py_load(sf001, "ad_events")
    assert loaded_rows == len(accepted)
    report = {r[0]: r for r in first}
    events_loaded = sum(r[4] for r in first if r[2] == "ad_events")
    events_refused = sum(r[5] for r in first if r[2] == "ad_events")
    assert (events_loaded, events_refused) == (len(accepted), refused)
    assert all(r[4] == 0 and r[5] == 0 for r in first if r[3] == "skipped")
    assert len(report) == files.count()


def test_csv_edge_cases(spark):
    # Made-up files for the test: CRLF and LF line ends, quoted commas,
    # doubled quotes, day-first dates (padded or not), an impossible date,
    # a year-first date, a short line, a bad id and a blank line.
    content = ("campaign_id,name,start_date,end_date,duration_days,total_budget\r\n"
               '1,"Spring, EMEA",07-03-2024,7-4-2024,31,10.5\r\n'
               '2,"Say ""hi""",31-02-2024,,,\r\n'
               "3,Plain,2024-03-07,,,\n"
               "4,Short,01-01-2024\n"
               "x5,Bad id,01-01-2024,,,\n"
               "\r\n"
               "6,,,,,-3.25\n")
    files = landed_files(spark, [(1, "campaigns", "landing/campaigns/a.csv", "2025-11-10 00:00:00", content),
                                 (2, "campaigns", "landing/campaigns/a.csv", "2025-11-11 00:00:00", content)])
    parsed = landed.parse_feed(files, "campaigns")
    got = {r.campaign_id: r for r in parsed.accepted.collect()}
    assert sorted(got) == [1, 6]
    assert got[1].name == "Spring, EMEA" and got[1].start_date == datetime.date(2024, 3, 7)
    assert got[1].end_date == datetime.date(2024, 4, 7) and got[1].total_budget == Decimal("10.50")
    assert got[6].name is None and got[6].total_budget == Decimal("-3.25")
    refused = sorted((r.line_no, r.reason) for r in parsed.rejected.collect())
    assert [n for n, _ in refused] == [3, 4, 5, 6]
    assert all(r.file_name == "landing/campaigns/a.csv" for r in parsed.rejected.collect())


def test_upsert_replaces_all_rows_of_a_landed_key_and_is_idempotent(spark, scratch):
    from tables import users

    stored = users(spark, [("a", "Male", 1, None, None, None, None), ("a", "Male", 2, None, None, None, None),
                           ("b", "Female", 3, None, None, None, None)])
    header = "user_id,user_gender,user_age,age_group,country,location,interests\r\n"
    files = landed_files(spark, [
        (1, "users", "landing/users/1.csv", "2025-11-10 00:00:00", header + "a,Other,10,,,,\r\nc,Male,5,,,,\r\n"),
        (2, "users", "landing/users/2.csv", "2025-11-12 00:00:00", header + "a,Female,11,,,,\r\na,Female,12,,,,\r\n"),
    ])
    merged = loading.upsert_landed_feed(spark, stored, files, "users", f"{scratch}/one")
    got = sorted((r.user_id, r.user_age) for r in merged.collect())
    assert got == [("a", 12), ("b", 3), ("c", 5)]
    again = loading.upsert_landed_feed(spark, merged, files, "users", f"{scratch}/two")
    assert sorted((r.user_id, r.user_age) for r in again.collect()) == got


def test_append_adds_only_new_event_ids_and_is_idempotent(spark, scratch):
    from tables import event, events

    stored = events(spark, [event(1, 10, "Click"), event(1, 10, "Click")])
    header = "event_id,ad_id,user_id,timestamp,day_of_week,time_of_day,event_type\r\n"
    files = landed_files(spark, [
        (1, "ad_events", "landing/e/1.csv", "2025-11-10 00:00:00",
         header + "1,10,u,2025-11-10 00:00:00,Monday,Night,Like\r\n2,10,,2025-11-10 00:00:01,Monday,Night,Like\r\n"
                  "3,10,u,2025-11-10 00:00:02,Monday,Night\r\n"),
        (2, "ad_events", "landing/e/2.csv", "2025-11-11 00:00:00",
         header + "2,11,u,2025-11-11 00:00:00,Tuesday,Night,Share\r\n4,10,u,2025-13-01 00:00:00,x,y,z\r\n"),
    ])
    delta = f"{scratch}/appended"
    first = sorted((r.event_id, r.ad_id, r.user_id) for r in loading.append_landed_events_into(spark, stored, files, delta).collect())
    assert first == [(1, 10, "u1"), (1, 10, "u1"), (2, 10, None)]
    second = sorted((r.event_id, r.ad_id, r.user_id) for r in loading.append_landed_events_into(spark, stored, files, delta).collect())
    assert second == first
    assert TABLES["ad_events"].fieldNames() == loading.append_landed_events_into(spark, stored, files, delta).columns


def test_a_load_that_stops_is_repeated_without_loading_twice(spark, scratch, monkeypatch):
    header = "event_id,ad_id,user_id,timestamp,day_of_week,time_of_day,event_type\n"
    one = (1, "ad_events", "landing/e/1.csv", "2025-11-10 00:00:00", header + "1,10,u,2025-11-10 00:00:00,Monday,Night,Like\n")
    two = (2, "ad_events", "landing/e/2.csv", "2025-11-11 00:00:00", header + "2,10,u,2025-11-11 00:00:00,Tuesday,Night,Like\nx\n")
    loading.ingest_landed_files_into(spark, landed_files(spark, [one]), scratch)

    def stop(store, batch):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(BatchStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            loading.ingest_landed_files_into(spark, landed_files(spark, [one, two]), scratch)
    assert loading.loaded_rows(BatchStore(spark, scratch), "ad_events").count() == 1
    report = loading.ingest_landed_files_into(spark, landed_files(spark, [one, two]), scratch)
    assert sorted((r.file_id, r.status, r.rows_loaded, r.rows_rejected) for r in report.collect()) == [(1, "loaded", 1, 0), (2, "loaded", 1, 1)]
    assert sorted(r.event_id for r in loading.loaded_rows(BatchStore(spark, scratch), "ad_events").collect()) == [1, 2]


def test_folder_files_are_read_by_splits_with_headers_told_by_position(spark, tmp_path):
    # Made up: a first line that looks like a record, a header's text further
    # down, blank lines, quotes, and both line ends.
    record = '{},10,"a, ""b""",2025-11-10 00:00:00,Monday,Night,Like'
    lines = [record.format(0), *[record.format(i) for i in range(1, 3_000)], "event_id,ad_id", "", record.format("x")]
    folder = tmp_path / "in" / "ad_events"
    folder.mkdir(parents=True)
    (folder / "big one+1.csv").write_bytes("\r\n".join(lines).encode())
    (folder / "small.csv").write_bytes(("header\n" + record.format(-5) + "\n").encode())
    (folder / "empty.csv").write_bytes(b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert csv_folder.folder_lines(spark, str(tmp_path / "in"), "ad_events").rdd.getNumPartitions() > 10
        events = loading.load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(e.event_id for e in events) == [-5, *range(1, 3_000)]
    assert {e.user_id for e in events} == {'a, "b"'}
    assert {e.source_file for e in events} == {"ad_events/big one+1.csv", "ad_events/small.csv"}
    store = BatchStore(spark, str(tmp_path / "out"))
    refused = store.read_batch(store.committed()[0], "quarantine_ad_events").collect()
    assert sorted((r.source_file, r.line[:8], bool(r.reason)) for r in refused) == [
        ("ad_events/big one+1.csv", "event_id", True), ("ad_events/big one+1.csv", "x,10,\"a,", True)]
    assert store.read_batch(store.committed()[0], "users").isEmpty()
