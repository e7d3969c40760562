"""Log jobs against a plain-Python reading of the log rules, plus hand-made edge cases.

Python's ``re`` treats digits, word characters and boundaries as Unicode, which is the rule the
jobs follow, so it can state the expected rows where SQL engines with ASCII classes cannot.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions import logtext as LT
from quarry.operators import logs as L
from quarry.plans import log_jobs as J

SPACED = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
ISO = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:T([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
METRIC = re.compile(r"\b([A-Za-z_][A-Za-z0-9_]*)=(\d+)\b")
LEADING = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} ")
NUMBER = re.compile(r"\b(\d+)\b")


def py_time(line: str):
    toks = line.split(" ")
    if len(toks) < 2:
        return None
    pair = toks[0] + " " + toks[1]
    if SPACED.match(pair):
        try:
            return dt.datetime.strptime(pair, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            pass
    m = ISO.match(toks[0])
    if m:
        try:
            day = dt.date.fromisoformat(m.group(1))
            clock = m.group(2) or "00:00"
            return dt.datetime.fromisoformat(f"{day.isoformat()}T{clock}")
        except ValueError:
            return None
    return None


def py_value(digits: str):
    n = int(digits)
    return Decimal(n).quantize(Decimal("0.01")) if len(str(n)) <= 16 else None


def py_events(raw_rows):
    lines = {}
    for r in raw_rows:
        s = r.line.strip()
        if s:
            lines[(r.source, r.line_no)] = s
    out = []
    for (src, no), line in sorted(lines.items()):
        t = py_time(line)
        evs = []
        if "ERROR" in line:
            evs.append(("error", line, None))
        if "WARNING" in line:
            evs.append(("warning", line, None))
        for m in METRIC.finditer(line):
            if m.group(1).upper() not in ("ERROR", "WARNING"):
                evs.append((m.group(1), None, py_value(m.group(2))))
        for pos, (ev, msg, val) in enumerate(evs):
            out.append((src, no, pos, t, ev, msg, val))
    return lines, out


def py_template(msg: str):
    body = LEADING.sub("", msg, count=1)
    vals = NUMBER.findall(body)
    return NUMBER.sub("{num}", body), (vals or None)


@pytest.fixture(scope="module")
def expected(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/log_lines.parquet").collect()
    return py_events(raw)


def test_clean_lines(spark, sf001, expected):
    lines, _ = expected
    got = {(r.source, r.line_no): r.line for r in J.log_lines_clean(spark, sf001).collect()}
    assert got == lines


def test_timestamps(spark, sf001, expected):
    lines, _ = expected
    got = {(r.source, r.line_no): r.time for r in J.log_timestamps(spark, sf001).collect()}
    assert got == {k: py_time(v) for k, v in lines.items()}


def test_log_events(spark, sf001, expected):
    _, events = expected
    got = sorted(tuple(r) for r in J.log_events(spark, sf001).collect())
    assert got == sorted(events)


def test_templates_and_dictionary(spark, sf001, expected):
    _, events = expected
    stored = [e for e in events if e[3] is not None and (e[5] is not None or e[6] is not None)]
    first = {}
    for src, no, pos, t, ev, msg, val in stored:
        if msg is not None:
            tpl, _ = py_template(msg)
            first.setdefault(tpl, ((src, no, pos), t))
    order = sorted(first.items(), key=lambda kv: kv[1][0])
    want_dict = {i + 1: (tpl, t) for i, (tpl, (_, t)) in enumerate(order)}
    events_df, dictionary = J.stored(spark, sf001)
    got_dict = {r.msg_id: (r.template, r.first_seen) for r in dictionary.collect()}
    assert got_dict == want_dict
    ids = {tpl: i for i, (tpl, _) in want_dict.items()}
    want_rows = []
    for i, (src, no, pos, t, ev, msg, val) in enumerate(sorted(stored)):
        tpl, vals = py_template(msg) if msg is not None else (None, None)
        want_rows.append((i + 1, src, no, pos, t, ev, ev.lower(), ids.get(tpl), vals, val, t.date()))
    got_rows = sorted(
        (r.event_id, r.source, r.line_no, r.position, r.time, r.event, r.event_key, r.msg_id,
         list(r.msg_values) if r.msg_values is not None else None, r.value, r.event_date)
        for r in events_df.collect()
    )
    assert got_rows == want_rows


def test_render_restores_messages(spark, sf001):
    events, dictionary = J.stored(spark, sf001)
    text = L.render_messages(events, dictionary)
    sev = events.where(F.col("msg_id").isNotNull()).select("event_id", "source", "line_no")
    lines = J.clean(spark, sf001)
    joined = sev.join(lines, ["source", "line_no"]).join(text, "event_id").select("line", "text").collect()
    for r in joined:
        assert r.text == LEADING.sub("", r.line, count=1)


def test_summary_counts(spark, sf001, expected):
    _, events = expected
    stored = [e for e in events if e[3] is not None and (e[5] is not None or e[6] is not None)]
    lat = [e[6] for e in stored if e[4] == "latency" and e[6] is not None]
    s = J.event_summary(spark, sf001).first()
    assert s.error_count == sum(1 for e in stored if e[4] == "error")
    assert s.warning_count == sum(1 for e in stored if e[4] == "warning")
    assert s.timeline_count == len(stored)
    assert s.latency_count == len(lat)
    mean = (sum(lat) / len(lat)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") if lat else Decimal("0.00")
    assert s.latency_average == mean


def test_line_rules(spark):
    # made-up log lines for the parsing edge cases
    rows = [
        ("2026-03-02 10:00:00,123 ERROR x", dt.datetime(2026, 3, 2)),
        ("2026-03-02T10:00:00+02:00 WARNING y", dt.datetime(2026, 3, 2, 10)),
        ("2026 ERROR", None),
        ("20260302 x", None),
        ("solo", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "line string")
    got = [r[0] for r in df.select(LT.line_time(F.col("line"))).collect()]
    assert got == [r[1] for r in rows]
    m = spark.createDataFrame([("a=12.5 b=250ms c=-1 x=٤٢ Größe=5 error=3",)], "line string")
    found = [(r.event, r.digits) for r in m.select(F.inline(LT.metric_matches(F.col("line")))).collect()]
    assert found == [("a", "12"), ("x", "٤٢")]
    t = spark.createDataFrame([("2026-03-02T10:00:00 ERROR x",)], "msg string")
    assert t.select(LT.template_text(F.col("msg"))).first()[0] == "{num}-{num}-02T10:{num}:{num} ERROR x"


def test_page_rules():
    assert L.page_bounds(0, 0) == (1, 30)
    assert L.page_bounds(3, 5000) == (3, 1000)


def test_pages_and_series_of_parsed_events_equal_those_of_stored_events(spark, sf001):
    events, dictionary = J.stored(spark, sf001)
    text = dictionary.where("template LIKE '%{num}%'").orderBy("msg_id").first().template
    pairs = [
        (J.timeline_page(spark, sf001, 2, 7, "Warning"), L.timeline_page(events, dictionary, 2, 7, "Warning")),
        (J.timeline_page(spark, sf001, 1, 5, None), L.timeline_page(events, dictionary, 1, 5)),
        (J.timeline_page(spark, sf001, 1, 5, "no such event"), L.timeline_page(events, dictionary, 1, 5, "no such event")),
        (J.metric_series(spark, sf001, "LATENCY", 20), L.metric_series(events, dictionary, "latency", 20)),
        (J.metric_series(spark, sf001, "msg_1", 20), L.message_series_by_id(events, 1, 20)),
        (J.message_series(spark, sf001, text, 20), L.message_series(events, dictionary, text, 20)),
    ]
    for found, expected in pairs:
        assert found.columns == expected.columns
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert pairs[0][0].count() == 7 and pairs[2][0].count() == 0 and pairs[5][0].count() > 0


def test_tracked_metrics_by_patterns_of_their_own(spark):
    """Made-up lines; a name matches as written, a pattern by its group."""
    lines = spark.createDataFrame([("a", 1, "2026-03-02 10:00:00 took 15 ms latency=81 latency=5"), ("a", 2, "x Latency=9")], "source string, line_no long, line string")
    rows = lambda variables: [(r.line_no, r.event, int(r.value)) for r in L.tracked_metric_events(lines, variables).collect()]
    assert rows(["latency"]) == [(1, "latency", 81)]
    assert rows({"duration": r"took (\d+) ms", "latency": r"(?i)latency=(\d+)"}) == [(1, "duration", 15), (1, "latency", 81), (2, "latency", 9)]


def test_lines_are_searched_for_metrics_once(spark, sf001):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(J.log_events(spark, sf001)).count("regexp_extract_all") == 1
    assert "posexplode" not in plan(J.timeline_page(spark, sf001, 1, 5))


def test_lines_without_events_have_no_rows(spark):
    lines = spark.createDataFrame([("a", 1, "2026-03-02 10:00:00 plain"), ("a", 2, "2026-03-02 10:00:00 a=b x_1=7 =3")], "source string, line_no long, line string")
    assert [(r.line_no, r.position, r.event, int(r.value)) for r in L.parse_events(lines).collect()] == [(2, 0, "x_1", 7)]
