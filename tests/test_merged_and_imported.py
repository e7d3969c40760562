"""Merged guests, room batches, time segments, account statements, log folders: hand-made cases and laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators import bookings as B
from quarry.operators import datasets as D
from quarry.operators import logs as L
from quarry.plans import ledger_jobs, log_jobs
from quarry.sources.logfiles import read_log_folder


def test_merge_moves_bookings_to_the_lowest_id(spark):
    # made-up guests
    guests = spark.createDataFrame(
        [(1, "Zoë", "Ray", "z@a.b"), (2, " zoË ", "RAY", "Z@a.b "), (3, "Zoe", "Ray", "z@a.b"), (4, "A", "B", ""), (5, "A", "B", ""), (6, "zoë", "ray", "z@a.b")],
        "guest_id long, first_name string, last_name string, email string",
    )
    bookings = spark.createDataFrame([(10, 2), (11, 2), (12, 1), (13, 5)], "booking_id long, guest_id long")
    out = B.merge_duplicate_guests(guests, bookings)
    assert sorted(map(tuple, out["merged"].collect())) == [(2, 1, 2), (6, 1, 0)]
    assert sorted(map(tuple, out["bookings"].collect())) == [(10, 1), (11, 1), (12, 1), (13, 5)]
    assert sorted(r.guest_id for r in out["guests"].collect()) == [1, 3, 4, 5]
    assert B.merge_duplicate_guests(out["guests"], out["bookings"])["merged"].isEmpty()


def test_room_batches_in_turn(spark):
    rooms = spark.createDataFrame([(1, "101", 1)], "room_id long, room_number string, room_type_id long")
    types = spark.createDataFrame([(1,)], "room_type_id long")
    # b loses to a, so c, which shares a number with b only, is accepted
    rows = {
        "a": [("1", 1), ("2", 1)], "b": [("2", 1), ("3", 1)], "c": [("3", 1), ("4", 1)], "d": [("101", 1), ("9", 1)],
        "e": [("5", 1), ("5", 1)], "f": [(" ", 1), (None, 1), ("6", 7)], "g": [("9", 1)],
    }
    batches = spark.createDataFrame([(k, *row) for k, found in rows.items() for row in found], "batch string, room_number string, room_type_id long")
    out = B.import_room_batches(batches, rooms, types)
    report = {r.batch: (r.rows, r.invalid_rows, r.accepted, r.imported) for r in out["report"].collect()}
    assert report == {
        "a": (2, 0, True, 2), "b": (2, 1, False, 0), "c": (2, 0, True, 2), "d": (2, 1, False, 0), "e": (2, 2, False, 0), "f": (3, 3, False, 0), "g": (1, 0, True, 1),
    }
    new = out["rooms"].collect()
    assert len({r.room_id for r in new}) == 6 and {r.room_number for r in new} == {"101", "1", "2", "3", "4", "9"}


def test_segments_keep_every_nth_frame_from_their_start(spark):
    frames = spark.range(10).select(
        F.col("id").alias("frame_id"), F.lit("a/clip.one.mp4").alias("video"), F.col("id").alias("frame_no"), F.lit(1.0).alias("fps")
    )
    frames = frames.unionByName(spark.createDataFrame([(99, "b", 0, 0.0)], frames.schema))
    jobs = spark.createDataFrame(
        [("a/clip.one.mp4", 2, [("1", "5"), ("00:00:04", "8")], False), ("b", None, None, True)],
        "video string, frame_rate int, segments array<struct<start:string,end:string>>, is_positive boolean",
    )
    got = sorted((r.frame_id, r.segment, r.label, r.folder) for r in D.extract_segments(frames, jobs).collect())
    negative = "data/raw/negative/clip.one"
    assert got == [(1, 1, 0, negative), (3, 1, 0, negative), (4, 2, 0, negative), (6, 2, 0, negative), (99, 1, 1, "data/raw/positive/b")]


def test_statements_add_up(spark, sf001):
    rows = ledger_jobs.account_statements(spark, sf001).collect()
    assert len({(r.bank, r.account) for r in rows}) == len(rows) > 0
    assert all(r.opening + r.deposits - r.withdrawals == (r.closing or 0) for r in rows)
    closing: dict[str, Decimal] = {}
    for r in rows:
        if r.closing is not None:
            closing[r.bank] = closing.get(r.bank, Decimal(0)) + r.closing
    assert closing == {r.bank: r.total_balance for r in ledger_jobs.final_bank_totals(spark, sf001).collect()}


def test_protected_groups_are_cut_together(spark):
    rows = [(f"p{k}", 0, "P" if k % 2 else "Q") for k in range(12)] + [(f"n{k}", 1, "v") for k in range(6)]
    images = spark.createDataFrame(rows, "filepath string, label int, group string")
    kept = D.balance_classes(images, protected=("P", "Q")).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in kept} == {0: 6, 1: 6}


def test_log_folder_is_numbered_across_blocks(spark, tmp_path):
    folder = tmp_path / "all logs" / "x"
    folder.mkdir(parents=True)
    text = [f"2026-03-02 10:00:00 ERROR number {k}" for k in range(2000)]
    (folder / "a b.log").write_bytes("\n".join(text).encode())
    (folder / "mixed.log").write_bytes(b"one\r\n\r\ntwo\rthree \xff\n")
    (folder / "empty.log").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        files, lines = read_log_folder(spark, str(tmp_path / "all logs"))
        got = {(r.source, r.line_no): r.line for r in lines.collect()}
        report = {r.source: r for r in log_jobs.log_folder_report(spark, str(tmp_path / "all logs"), str(tmp_path / "store")).collect()}
        again = log_jobs.log_folder_report(spark, str(tmp_path / "all logs"), str(tmp_path / "store"))
        assert {r.source: r for r in again.collect()} == report
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.source for r in files.collect()) == ["x/a b.log", "x/empty.log", "x/mixed.log"]
    assert [got["x/a b.log", k + 1] for k in range(2000)] == text
    assert [got["x/mixed.log", k] for k in (1, 2, 3, 4)] == ["one", "", "two", "three �"] and len(got) == 2004
    assert (report["x/a b.log"].errors, report["x/mixed.log"].blank_lines, report["x/empty.log"].lines) == (2000, 1, 0)


def test_reports_on_parsed_events_equal_those_on_stored_ones(spark, sf001):
    events, dictionary = log_jobs.stored(spark, sf001)
    assert log_jobs.event_summary(spark, sf001).collect() == L.event_summary(events, dictionary).collect()
    by_source = [sorted(df.collect()) for df in (log_jobs.event_summary_by_source(spark, sf001), L.event_summary_by_source(events))]
    assert by_source[0] == by_source[1]
    newest = [sorted(map(str, df.collect())) for df in (log_jobs.latest_events(spark, sf001, 50), L.latest_events(events, dictionary, 50))]
    assert newest[0] == newest[1]


def test_trends_look_one_calendar_day_back(spark):
    day = lambda d: dt.date(2026, 3, d)
    events = spark.createDataFrame(
        [(1, "a", day(2)), (1, "b", day(2)), (1, "a", day(3)), (1, "a", day(5)), (None, "a", day(5))], "msg_id int, source string, event_date date"
    )
    dictionary = spark.createDataFrame([(1, "t")], "msg_id int, template string")
    got = sorted(tuple(r) for r in L.message_trends(events, dictionary).collect())
    assert got == [("t", day(2), 2, 2, 0, True), ("t", day(3), 1, 1, 2, False), ("t", day(5), 1, 1, 0, False)]
