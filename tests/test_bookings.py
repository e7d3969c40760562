"""Booking jobs: hand-made cases and agreement with the SQL each job states."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal
from urllib.parse import urlsplit

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from quarry.operators import bookings as B
from quarry.operators.matching import nearest_words
from quarry.plans import booking_jobs as J
from quarry.session import job_dir
from quarry.sources.tables import Tables

SQL_JOBS = [
    ("room_catalog", J.ROOM_CATALOG_SQL),
    ("guest_bookings", J.GUEST_BOOKINGS_SQL),
    ("booking_details", J.BOOKING_DETAILS_SQL),
    ("revenue_by_room_type", J.REVENUE_BY_ROOM_TYPE_SQL),
    ("service_usage", J.SERVICE_USAGE_SQL),
    ("guest_spend", J.GUEST_SPEND_SQL),
    ("validate_guests", J.VALIDATE_GUESTS_SQL),
    ("lookup_guests", J.LOOKUP_GUESTS_SQL),
    ("validate_bookings", J.VALIDATE_BOOKINGS_SQL),
    ("price_bookings", J.PRICE_BOOKINGS_SQL),
    ("booking_update", J.BOOKING_UPDATE_SQL),
    ("guest_cascade_delete", J.GUEST_CASCADE_DELETE_SQL),
    ("room_restrict_delete", J.ROOM_RESTRICT_DELETE_SQL),
    ("guest_import", J.GUEST_IMPORT_SQL),
    ("merge_duplicate_guests", J.MERGE_DUPLICATE_GUESTS_SQL),
    ("nightly_occupancy", J.NIGHTLY_OCCUPANCY_SQL),
    ("reprice_upcoming", J.REPRICE_UPCOMING_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_JOBS, ids=[n for n, _ in SQL_JOBS])
def test_job_matches_sql(spark, sf001, duck_tables, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duck_tables(sf001), sql)


def test_nights_count_whole_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 15), dt.datetime(2026, 1, 4, 10)), (dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 1, 17))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(B.request_nights(F.col("a"), F.col("b"))).collect()]
    assert got == [2, 1]


def test_price_repeats_services_and_handles_empty_lists(spark):
    rooms = spark.createDataFrame([(1, "101", 1)], "room_id bigint, room_number string, room_type_id bigint")
    types = spark.createDataFrame([(1, "Single", Decimal("80.00"))], "room_type_id bigint, name string, base_price decimal(18,2)")
    services = spark.createDataFrame([(5, "Spa", Decimal("12.50")), (6, "Free", Decimal("0.00"))], "service_id bigint, name string, price decimal(18,2)")
    reqs = spark.createDataFrame(
        [
            (1, None, 1, 1, dt.datetime(2026, 3, 2, 15), dt.datetime(2026, 3, 5, 10), [5, 5, 6], dt.datetime(2026, 3, 1)),
            (2, None, 1, 1, dt.datetime(2026, 3, 2, 9), dt.datetime(2026, 3, 2, 17), None, dt.datetime(2026, 3, 1)),
            (3, None, 1, 1, dt.datetime(2026, 3, 2, 9), dt.datetime(2026, 3, 3, 9), [], dt.datetime(2026, 3, 1)),
        ],
        "request_id bigint, booking_id bigint, guest_id bigint, room_id bigint, check_in timestamp_ntz, "
        "check_out timestamp_ntz, service_ids array<bigint>, submitted_at timestamp_ntz",
    )
    out = {r.request_id: r for r in B.price_bookings(reqs, rooms, types, services).collect()}
    assert out[1].nights == 2 and out[1].total_price == Decimal("185.00")
    assert out[2].nights == 1 and out[2].services_total == Decimal("0.00") and out[2].total_price == Decimal("80.00")
    assert out[3].total_price == Decimal("80.00")


def test_validate_bookings_first_failure_wins(spark):
    guests = spark.createDataFrame([(1,)], "guest_id bigint")
    rooms = spark.createDataFrame([(1,)], "room_id bigint")
    services = spark.createDataFrame([(5,)], "service_id bigint")
    t0, t1 = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)
    reqs = spark.createDataFrame(
        [(1, 9, 9, t1, t0, [7]), (2, 9, 9, t0, t1, [7]), (3, 9, 1, t0, t1, [7]), (4, 1, 1, t0, t1, [5, 7]), (5, 1, 1, t0, t1, None)],
        "request_id bigint, guest_id bigint, room_id bigint, check_in timestamp_ntz, check_out timestamp_ntz, service_ids array<bigint>",
    )
    got = {r.request_id: r.reject_reason for r in B.validate_bookings(reqs, guests, rooms, services).collect()}
    assert got == {1: "dates", 2: "room", 3: "guest", 4: "service", 5: None}


def test_cascade_leaves_no_orphans(spark, sf001):
    from quarry.sources.tables import Tables

    t = Tables(spark, sf001)
    out = B.cascade_delete(t.guests, t.bookings, t.booking_lines, t.guests.where(~F.col("is_active")))
    assert out["bookings"].join(out["guests"], "guest_id", "left_anti").count() == 0
    assert out["booking_lines"].join(out["bookings"], "booking_id", "left_anti").join(
        t.booking_lines.join(t.bookings, "booking_id", "left_anti"), "line_id", "left_anti"
    ).count() == 0


def test_validate_guests_rules(spark):
    rows = spark.createDataFrame(
        [
            (1, " ", "A", "a@b.c", None, dt.date(1990, 1, 1)),
            (2, "A", "B", " a@b.c", None, dt.date(1990, 1, 1)),
            (3, "A", "B", "a@b.c", None, dt.date(2027, 1, 1)),
            (4, "A" * 101, "B", "a@b.c", None, dt.date(1990, 1, 1)),
            (5, "Zoë", "Ümit", "Z@B.CO", None, dt.date(1990, 1, 1)),
        ],
        "guest_id bigint, first_name string, last_name string, email string, phone string, date_of_birth date",
    )
    got = {r.guest_id: r.reject_reason for r in B.validate_guests(rows, strict=True, as_of="2026-03-30").collect()}
    assert got == {1: "first_name", 2: "email", 3: "birth_date", 4: "too_long", 5: None}
    loose = {r.guest_id: r.reject_reason for r in B.validate_guests(rows).collect()}
    assert loose == {1: "first_name", 2: None, 3: None, 4: "too_long", 5: None}


def test_booking_create_ids_are_new(spark, sf001):
    from quarry.sources.tables import Tables

    created = J.booking_create(spark, sf001)
    top = Tables(spark, sf001).bookings.agg(F.max("booking_id")).first()[0]
    assert created.where(F.col("booking_id") <= top).count() == 0
    assert created.select("booking_id").distinct().count() == created.count()


def test_validate_rooms_rules(spark):
    rooms = spark.createDataFrame([(1, "101", 1), (2, "102", 1)], "room_id bigint, room_number string, room_type_id bigint")
    types = spark.createDataFrame([(1,)], "room_type_id bigint")
    batch = spark.createDataFrame(
        [(1, "101", 1), (None, "102", 1), (None, " ", 1), (None, "X" * 21, 1), (None, "201", 1), (None, "201", 1), (None, "301", 9)],
        "room_id bigint, room_number string, room_type_id bigint",
    )
    got = sorted((r.room_number, r.reject_reason) for r in B.validate_rooms(batch, rooms, types).collect())
    assert got == sorted([
        ("101", None), ("102", "number_taken"), (" ", "room_number"), ("X" * 21, "too_long"),
        ("201", "duplicate_in_batch"), ("201", "duplicate_in_batch"), ("301", "room_type"),
    ])


def test_repricing_writes_only_what_changed(spark, sf001):
    """A booking of an unknown room is listed, files written before stay as they are, and a second run changes nothing."""
    t = Tables(spark, sf001)
    store = J.booking_versions(spark, job_dir(spark, "versions"))
    odd = t.bookings.limit(1).selectExpr("-1L AS booking_id", "guest_id", "-5L AS room_id", "DATE'2026-04-01' AS check_in", "DATE'2026-04-02' AS check_out", "total_price")
    first = {"bookings": t.bookings.unionByName(odd), "booking_lines": t.booking_lines}
    store.write_batch(0, {name: rows.withColumn("version", F.lit(0)) for name, rows in first.items()}, {})
    before = {f: os.stat(urlsplit(f).path).st_mtime_ns for f in store.read("bookings").inputFiles()}
    prices = t.services.withColumn("price", (F.col("price") + 1).cast("decimal(18,2)"))
    changed = {r.booking_id: r for r in J.reprice_stored(store, t.rooms, t.room_types, prices, J.REPRICED_FROM).collect()}
    assert changed and all(f in store.read("bookings").inputFiles() and os.stat(urlsplit(f).path).st_mtime_ns == at for f, at in before.items())
    assert store.read("bookings").where("version = 1").count() == len(changed)
    assert [(r.booking_id, r.reason) for r in store.read("unpriced").collect()] == [(-1, "unknown_room")]
    stored = J.newest_versions(store.read("bookings"), "booking_id")
    assert stored.count() == t.bookings.count() + 1
    for r in stored.join(t.bookings.select("booking_id", F.col("total_price").alias("old")), "booking_id").collect():
        assert r.total_price == (changed[r.booking_id].new_total if r.booking_id in changed else r.old)
    assert J.reprice_stored(store, t.rooms, t.room_types, prices, J.REPRICED_FROM).count() == 0


def test_conditions_bind_their_values(spark, sf001):
    guests = Tables(spark, sf001).guests
    name = guests.first().last_name
    found = B.select_rows(guests, "last_name = :name AND guest_id > :least", name=name, least=0)
    assert found.count() == guests.where(F.col("last_name") == name).count() > 0
    assert B.select_rows(guests, "last_name = :name", name="x' OR '1' = '1").count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "EqualTo(last_name" in plan


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_words_equal_all_pairs(spark):
    """Made-up words of few letters, so that ties are common, some longer than the part from which letters are deleted."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abé", k=draw.randint(0, 7)))
    long = "".join(draw.choices("abcdefgh", k=60))
    known = [(word(), draw.randint(0, 2)) for _ in range(60)] + [(long, 0), (long[:30] + "x" + long[30:], 0)]
    asked = [word() for _ in range(80)] + [long[1:-1], long[:20] + long[21:], long[:50] + "zzz", None]
    got = nearest_words(spark.createDataFrame([(w,) for w in asked], "word string"), spark.createDataFrame([*known, (None, 0)], "word string, rank int"))
    want = {}
    for w in {w for w in asked if w is not None}:
        edits, _, best = min((_edits(w, k), rank, k.encode()) for k, rank in known)
        if edits <= 2:
            want[w] = (best.decode(), edits)
    assert {r.word: (r.suggestion, r.distance) for r in got.collect()} == want and len(want) > 20


def test_forms_of_words_are_never_broadcast(spark):
    """A word has hundreds of forms, so those of a table of words that is small itself may not fit one task's memory."""
    words = spark.createDataFrame([("anna@example.com",), ("ana@example.com",)], "word string")
    found = nearest_words(words, words.withColumn("rank", F.lit(0)))
    assert found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [form" in plan and "Broadcast" not in plan
