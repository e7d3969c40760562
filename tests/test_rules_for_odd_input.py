"""Odd input that must not stop, skew or slip through a job."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from quarry.operators import bookings as B
from quarry.operators import ledger as L
from quarry.sources import json_arrays as JA


def test_amount_with_too_many_digits_is_bad(spark):
    log = spark.createDataFrame([(1, "AD 10001/10.0.0.1 " + "9" * 40)], "seq long, line string")
    assert L.parse_commands(log).first().error_code == "bad_amount"


def test_rate_limit_is_the_same_in_every_time_zone(spark):
    """Two requests an hour apart on the clock, on the night when New York's clocks change."""
    rows = [(1, datetime.datetime(2026, 3, 8, 1, 59, 30), "1.1.1.1:5"), (2, datetime.datetime(2026, 3, 8, 3, 0, 10), "1.1.1.1:5")]
    requests = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, client string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert all(r.admitted for r in L.rate_limit(requests, limit=1).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_guest_rules_know_all_white_space(spark):
    rows = [("\u00a0", "B", "x@y.z"), ("A", "B", "x@y.z\n"), ("A", "B", "x@y.z")]
    guests = spark.createDataFrame(rows, "first_name string, last_name string, email string")
    guests = guests.withColumns({"phone": F.lit(None).cast("string"), "date_of_birth": F.lit("1990-01-01").cast("date")})
    assert [r.reject_reason for r in B.validate_guests(guests, strict=True).collect()] == ["first_name", "email", None]


def test_json_files_of_no_bytes_or_with_trailing_text_are_rejected(spark, tmp_path):
    guest = '[{"firstName": "A", "dateOfBirth": "31.12.1990"}]'
    for name, text in (("a", ""), ("b", guest + " trailing"), ("c", guest), ("d", f"{guest} {guest}")):
        with open(os.path.join(tmp_path, f"{name}.json"), "w") as file:
            file.write(text)
    rows, rejected = JA.read_json_records(spark, str(tmp_path))
    assert [(r.file_no, r.first_name, r.date_of_birth) for r in rows.collect()] == [(2, "A", None)]
    assert {r.file_no: r.reason for r in rejected.collect()} == {0: "empty_file", 1: "broken_json", 3: "broken_json"}


def test_only_one_whole_array_counts(spark):
    """Made-up documents: text, a second array or a bracket behind the first one refuses the document."""
    good = ['[{"time": "2026-03-02 10:00:00", "event": "a] }"}]', " [] \n", '[{"event": "x", "value": "1"}, {"event": "y"}]']
    bad = [good[0] + end for end in (" junk", " [{}]", ", []", "]", "}", "] junk", "} junk")] + ['{"event": "a"}', "", "[{", '[{"event": 1]}', "1"]
    docs = spark.createDataFrame([(text,) for text in good + bad], "value string")
    events, rejected = JA.load_event_json(docs)
    assert sorted(r.value for r in rejected.collect()) == sorted(bad)
    assert sorted(r.event for r in events.collect()) == ["a] }", "x", "y"]
