"""Log analytics: clean lines, parse events, mine message templates and report on stored events.

Event order everywhere is (source, line_no, position). Parsing is one narrow stage over the
lines (no shuffle besides removing re-shipped duplicate lines); numbering uses range partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import logtext as LT
from quarry.operators.ordering import with_block_index
from quarry.session import ensure_checkpoint_dir

EVENT_ORDER = ("source", "line_no", "position")
DEFAULT_PAGE_SIZE = 30
MAX_PAGE_SIZE = 1000
DEFAULT_SERIES_LIMIT = 500
MAX_SERIES_LIMIT = 5000


# ---------------------------------------------------------------- lines and parsing


def filled_lines(raw: DataFrame) -> DataFrame:
    """Every line without white space around it, unless nothing is left."""
    return raw.select("source", "line_no", LT.strip_ws(F.col("line")).alias("line")).where(F.col("line") != "")


def clean_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct (source, line_no) whose stripped line is not empty.

    A re-shipped line occurs twice with the same text, so one copy is kept. Copies are few: gathering lines before
    they are compared sorts them once, not twice. A stream gathers them for its state anyway.
    """
    lines = filled_lines(raw)
    return (lines if lines.isStreaming else lines.repartition("source", "line_no")).dropDuplicates(["source", "line_no"])


def line_timestamps(lines: DataFrame) -> DataFrame:
    """(source, line_no, time) for clean lines."""
    return lines.select("source", "line_no", LT.line_time(F.col("line")).alias("time"))


def severity_events(lines: DataFrame) -> DataFrame:
    """'error' and 'warning' events; the message is the whole line."""
    timed = lines.select(
        "source", "line_no", "line", LT.line_time(F.col("line")).alias("time"),
        LT.severity_array(F.col("line")).alias("__items"),
    )
    return timed.select(
        "source", "line_no", "time", F.col("line").alias("msg"), F.posexplode("__items").alias("position", "event")
    ).select("source", "line_no", "position", "event", "time", "msg")


def _timed(lines: DataFrame, items: F.Column) -> DataFrame:
    """(source, line_no, time, items): the time is computed once per line, before any explode."""
    return lines.select("source", "line_no", LT.line_time(F.col("line")).alias("time"), items.alias("__items"))


def metric_events(lines: DataFrame) -> DataFrame:
    """Every discovered name=digits metric, one row per match; index counts kept matches."""
    return _timed(lines, LT.metric_texts(F.col("line"))).select(
        "source", "line_no", "time", F.posexplode("__items").alias("index", "m")
    ).select(
        "source", "line_no", "index", LT.metric_name(F.col("m")).alias("event"), "time", LT.to_value(LT.metric_digits(F.col("m"))).alias("value")
    )


def tracked_metric_events(lines: DataFrame, variables: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Only the listed metrics, the first match of each per line; a mapping names a pattern for each."""
    return _timed(lines, LT.tracked_matches(F.col("line"), variables)).select(
        "source", "line_no", "time", F.explode("__items").alias("m")
    ).select("source", "line_no", F.col("m.event").alias("event"), "time", LT.to_value(F.col("m.digits")).alias("value"))


def parse_events(lines: DataFrame, variables: Sequence[str] | None = None) -> DataFrame:
    """All events of clean lines: severities, then metrics left to right, numbered by position.

    ``variables`` switches metric discovery to an allow list (first match per name).
    Columns: source, line_no, position, time, event, msg, value.
    """
    line, item = F.col("line"), F.col("item")
    found = LT.metric_texts(line)
    if variables:
        found = F.transform(LT.tracked_matches(line, list(variables)), lambda m: F.concat(m["event"], F.lit("="), m["digits"]))
    timed = lines.select("source", "line_no", "line", LT.line_time(line).alias("time"), F.concat(LT.severity_array(line), found).alias("items"))
    # An inner explode would first ask each line whether it has items, and so search it twice more. Items are taken
    # apart behind it, as functions over arrays are slow.
    metric = item.contains("=")
    return timed.select("source", "line_no", "line", "time", F.posexplode_outer("items").alias("position", "item")).where("item IS NOT NULL").select(
        "source",
        "line_no",
        "position",
        "time",
        F.when(metric, LT.metric_name(item)).otherwise(item).alias("event"),
        F.when(~metric, line).alias("msg"),
        F.when(metric, LT.to_value(LT.metric_digits(item))).alias("value"),
    )


def message_templates(events: DataFrame) -> DataFrame:
    """Template and captured values of every severity event (rows with a message)."""
    return events.where(F.col("msg").isNotNull()).select(
        "source",
        "line_no",
        "position",
        LT.template_text(F.col("msg")).alias("template"),
        LT.template_values(F.col("msg")).alias("msg_values"),
    )


def template_dictionary(
    templated: DataFrame, existing: DataFrame | None = None, max_issued: int | None = None
) -> DataFrame:
    """Distinct templates with stable ids, numbered in order of their first event.

    ``templated`` has source, line_no, position, template and optionally time. Templates already
    in ``existing`` (msg_id, template, first_seen) keep their ids; new ones are numbered after
    ``max_issued`` (default: the largest existing id), so deleted ids are not issued again.
    The distinct templates are written to the shared folder, as numbering them reads them more than once.
    """
    ensure_checkpoint_dir(templated.sparkSession)
    has_time = "time" in templated.columns
    first = templated.groupBy("template").agg(
        F.min(
            F.struct(
                "source", "line_no", "position", (F.col("time") if has_time else F.lit(None).cast("timestamp_ntz")).alias("time")
            )
        ).alias("f")
    ).checkpoint()
    start = 1
    if existing is not None:
        first = first.join(existing.select("template"), "template", "left_anti")
        if max_issued is None:
            max_issued = existing.agg(F.max("msg_id")).first()[0] or 0
        start = max_issued + 1
    elif max_issued is not None:
        start = max_issued + 1
    keyed = first.select(
        "template", "f", F.col("f.source").alias("__src"), F.col("f.line_no").alias("__line"), F.col("f.position").alias("__pos")
    )
    numbered = with_block_index(keyed, "__src", "__line", ["__pos"], col="msg_id", start=start)
    new = numbered.select(F.col("msg_id").cast("int").alias("msg_id"), "template", F.col("f.time").alias("first_seen"))
    if existing is not None:
        return existing.select("msg_id", "template", "first_seen").unionByName(new)
    return new


# ---------------------------------------------------------------- stored events


def split_quarantine(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events fit to store, and the rest with a reason: 'no_time' first, then 'value_overflow'."""
    reason = (
        F.when(F.col("time").isNull(), F.lit("no_time"))
        .when(F.col("msg").isNull() & F.col("value").isNull(), F.lit("value_overflow"))
    )
    tagged = events.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def number_events(events: DataFrame, start: int = 1, counted: DataFrame | None = None) -> DataFrame:
    """event_id = start, start+1, ... in event order (source, line_no, position); ``counted`` as in ``with_block_index``."""
    return with_block_index(events, "source", "line_no", ["position"], col="event_id", start=start, counted=counted)


def store_rows(events: DataFrame, dictionary: DataFrame, start: int = 1) -> DataFrame:
    """Stored-event rows of parsed events, numbered from ``start``: messages get msg_id and msg_values, metrics keep value.

    Only messages are joined with the dictionary; metrics, which have none, would all meet in one task.
    """
    message = F.col("msg")
    templated = events.where(message.isNotNull()).withColumns({"template": LT.template_text(message), "msg_values": LT.template_values(message)})
    messages = templated.join(dictionary.select("template", "msg_id"), "template", "left").drop("template")
    rows = number_events(messages.unionByName(events.where(message.isNull()), allowMissingColumns=True), start, counted=events)
    return rows.select(
        "event_id",
        "source",
        "line_no",
        "position",
        "time",
        "event",
        F.lower("event").alias("event_key"),
        "msg_id",
        "msg_values",
        "value",
        F.to_date("time").alias("event_date"),
    )


def ingest_events(lines: DataFrame, variables: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse clean lines into (stored events, template dictionary, quarantine), with no prior state.

    The parsed events feed the numbering, the dictionary and the quarantine, so they are
    checkpointed instead of being parsed once per branch.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    events = parse_events(lines, variables).checkpoint()
    good, bad = split_quarantine(events)
    # The dictionary depends only on the order of first occurrence, not on event ids, so it is
    # built from the same parsed rows as the numbering, not from the numbered events.
    dictionary = template_dictionary(templated_with_time(good))
    return store_rows(good, dictionary), dictionary, bad


def templated_with_time(events: DataFrame) -> DataFrame:
    """Severity events as (source, line_no, position, time, template), the input of the dictionary."""
    return events.where(F.col("msg").isNotNull()).select(
        *EVENT_ORDER, "time", LT.template_text(F.col("msg")).alias("template")
    )


# ---------------------------------------------------------------- reports over stored events


def with_templates(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Stored events with the dictionary text of their msg_id (null when none)."""
    return events.join(dictionary.select("msg_id", "template"), "msg_id", "left")


def _attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``."""
    return df.withColumn("__q_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("__q_one", F.lit(1))), "__q_one"
    ).drop("__q_one")


def _summary_aggs():
    is_latency = (F.col("event") == "latency") & F.col("value").isNotNull()
    return [
        F.count_if(F.col("event") == "error").alias("error_count"),
        F.count_if(F.col("event") == "warning").alias("warning_count"),
        F.count(F.lit(1)).alias("timeline_count"),
        F.count_if(is_latency).alias("latency_count"),
        F.coalesce(
            F.round(F.avg(F.when(is_latency, F.col("value"))), 2).cast("decimal(18,2)"),
            F.lit(0).cast("decimal(18,2)"),
        ).alias("latency_average"),
    ]


def parsed_summary(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The summary of parsed events that are fit to store, before they have ids: one pass, without numbering them.

    unique_messages counts the templates of their messages, which are the rows that a dictionary gets.
    """
    templates = F.count_distinct(F.when(F.col("msg").isNotNull(), LT.template_text(F.col("msg")))).alias("unique_messages")
    return events.groupBy(*by).agg(*_summary_aggs(), templates).select(
        *by, "error_count", "warning_count", "timeline_count", "unique_messages", "latency_count", "latency_average"
    )


def newest_parsed(events: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest of parsed events that are fit to store, with the ids that numbering all of them would give."""
    newest = [F.desc(c) for c in EVENT_ORDER]
    top = events.orderBy(*newest).limit(n)
    # Only n rows reach this window.
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest)))
    total = events.agg(F.count(F.lit(1)).alias("total"))
    text = lambda f: F.when(F.col("msg").isNotNull(), f(F.col("msg")))
    return _attach(top, total).select(
        (F.col("total") + 1 - F.col("rank")).alias("event_id"), "time", "event",
        text(LT.template_text).alias("template"), text(LT.template_values).alias("msg_values"), "value",
    )


def _kept(events: DataFrame) -> DataFrame:
    """Parsed events that are read several times, written to the shared folder instead of being parsed for each."""
    ensure_checkpoint_dir(events.sparkSession)
    return events.checkpoint()


def newest_matching(events: DataFrame, condition: Column, n: int, skip: int = 0) -> DataFrame:
    """The ``n`` newest of parsed events that meet a condition, after the ``skip`` newest of them.

    ``events`` are fit to store. Each gets the event_id that numbering all of them would give, its template
    and the values taken from its message.
    """
    ensure_checkpoint_dir(events.sparkSession)
    newest = events.where(condition).select(*EVENT_ORDER).orderBy(*[F.desc(c) for c in EVENT_ORDER]).offset(skip).limit(n)
    found = with_block_index(events, "source", "line_no", ["position"], col="event_id", only=newest.checkpoint())
    text = lambda f: F.when(F.col("msg").isNotNull(), f(F.col("msg")))
    return found.select(
        "event_id", "time", "event", text(LT.template_text).alias("template"), text(LT.template_values).alias("msg_values"), "value"
    )


def message_trends(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Daily events of every message, those of the day before, and whether it is new that day."""
    daily = events.where("msg_id IS NOT NULL").groupBy("msg_id", "event_date").agg(
        F.count("*").alias("events"), F.count_distinct("source").alias("sources")
    )
    # One row per message and day: the window runs over the days of a message.
    days = Window.partitionBy("msg_id").orderBy("event_date")
    yesterday = F.lag("event_date").over(days) == F.date_sub("event_date", 1)
    daily = daily.withColumns({
        "previous": F.when(yesterday, F.lag("events").over(days)).otherwise(0), "is_new": F.row_number().over(days) == 1,
    })
    return daily.join(dictionary.select("msg_id", "template"), "msg_id").select(
        "template", "event_date", "events", "sources", "previous", "is_new"
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """Stored events per day and name, with their distinct messages and the sum of their values."""
    return events.groupBy("event_date", "event").agg(
        F.count("*").alias("events"), F.count_distinct("msg_id").alias("messages"), F.sum("value").cast("decimal(38,2)").alias("value_sum")
    )


def file_report(files: DataFrame, lines: DataFrame, events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """What was read from each file, stored and refused; files without lines show zeros."""
    read = lines.groupBy("source").agg(
        F.count("*").alias("lines"), F.count_if(F.coalesce(LT.strip_ws(F.col("line")), F.lit("")) == "").alias("blank_lines")
    )
    stored = events.groupBy("source").agg(
        F.count("*").alias("events"), F.count_if(F.col("event") == "error").alias("errors"), F.count_if(F.col("event") == "warning").alias("warnings"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )
    refused = quarantine.groupBy("source").agg(F.count("*").alias("quarantined"))
    rows = files.join(read, "source", "left").join(stored, "source", "left").join(refused, "source", "left")
    counts = ["lines", "blank_lines", "events", "quarantined", "errors", "warnings"]
    return rows.fillna(0, counts).select("source", *counts, "first_time", "last_time")


def event_summary(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row of dashboard counts; unique_messages counts dictionary rows, used or not."""
    counts = events.agg(*_summary_aggs())
    uniq = dictionary.agg(F.count(F.lit(1)).alias("unique_messages"))
    return _attach(counts, uniq).select(
        "error_count", "warning_count", "timeline_count", "unique_messages", "latency_count", "latency_average"
    )


def event_summary_by_source(events: DataFrame) -> DataFrame:
    """The summary per source; unique_messages counts distinct msg_id among its events."""
    return events.groupBy("source").agg(*_summary_aggs(), F.count_distinct("msg_id").alias("unique_messages")).select(
        "source", "error_count", "warning_count", "timeline_count", "unique_messages", "latency_count", "latency_average"
    )


def timeline_with_messages(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    return with_templates(events, dictionary).select(
        "event_id", "time", "event", "msg_id", "template", "msg_values", "value"
    )


def errors_and_warnings(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    sev = events.where(F.col("event").isin("error", "warning"))
    return with_templates(sev, dictionary).select("event_id", "time", "event", "msg_id", "template", "msg_values")


def latency_metrics(events: DataFrame) -> DataFrame:
    return events.where((F.col("event") == "latency") & F.col("value").isNotNull()).select(
        "event_id", "time", F.col("value").alias("latency")
    )


def page_bounds(page: int, per_page: int) -> tuple[int, int]:
    """Normalised (page, per_page): page at least 1; per_page 30 when below 1, at most 1000."""
    page = max(1, int(page))
    per_page = DEFAULT_PAGE_SIZE if per_page < 1 else min(int(per_page), MAX_PAGE_SIZE)
    return page, per_page


def timeline_page(
    events: DataFrame, dictionary: DataFrame, page: int = 1, per_page: int = DEFAULT_PAGE_SIZE, event_type: str | None = None
) -> DataFrame:
    """One page, newest event_id first, with the filtered total and page count on each row.

    The page is cut with a top-k (offset + limit) before templates are joined, so only one page of
    rows reaches the join. The event-type filter is on the stored lower-case key.
    """
    page, per_page = page_bounds(page, per_page)
    matching = events if event_type is None else events.where(F.col("event_key") == event_type.lower())
    rows = matching.orderBy(F.desc("event_id")).offset((page - 1) * per_page).limit(per_page)
    return _with_total(with_templates(rows, dictionary), matching, per_page)


def _with_total(rows: DataFrame, matching: DataFrame, per_page: int) -> DataFrame:
    total = matching.agg(F.count(F.lit(1)).alias("total_count")).withColumn(
        "page_count", F.greatest(F.lit(1).cast("long"), F.ceil(F.col("total_count") / F.lit(per_page)).cast("long"))
    )
    return _attach(rows, total).select(
        "event_id", "time", "event", "template", "msg_values", "value", "total_count", "page_count"
    )


def parsed_page(events: DataFrame, page: int = 1, per_page: int = DEFAULT_PAGE_SIZE, event_type: str | None = None) -> DataFrame:
    """The page that ``timeline_page`` gives, from parsed events that are fit to store."""
    page, per_page = page_bounds(page, per_page)
    matching = F.lit(True) if event_type is None else F.lower("event") == event_type.lower()
    events = _kept(events)
    rows = newest_matching(events, matching, per_page, (page - 1) * per_page)
    return _with_total(rows, events.where(matching), per_page)


def latest_events(events: DataFrame, dictionary: DataFrame, n: int = 1000) -> DataFrame:
    """The n newest stored events (highest event_id) with their templates."""
    top = events.orderBy(F.desc("event_id")).limit(n)
    return with_templates(top, dictionary).select("event_id", "time", "event", "template", "msg_values", "value")


def series_limit(limit: int) -> int:
    return DEFAULT_SERIES_LIMIT if limit < 1 else min(int(limit), MAX_SERIES_LIMIT)


def first_value(values: F.Column) -> F.Column:
    """First captured value as decimal(18,2), null when absent or not a number that fits."""
    return F.get(values, 0).try_cast("decimal(18,2)")


def metric_series(
    events: DataFrame, dictionary: DataFrame, metric: str = "latency", limit: int = DEFAULT_SERIES_LIMIT
) -> DataFrame:
    """Newest points of one metric. A name 'msg_<integer>' selects that template's message series."""
    import re

    m = re.fullmatch(r"msg_(\d+)", metric)
    if m:
        return message_series_by_id(events, int(m.group(1)), limit)
    pts = events.where((F.col("event_key") == metric.lower()) & F.col("value").isNotNull())
    return pts.orderBy(F.desc("event_id")).limit(series_limit(limit)).select("event_id", "time", "value")


def message_series_by_id(events: DataFrame, msg_id: int, limit: int = DEFAULT_SERIES_LIMIT) -> DataFrame:
    pts = events.where(F.col("msg_id") == msg_id).withColumn("v", first_value(F.col("msg_values")))
    pts = pts.where(F.col("v").isNotNull())
    return pts.orderBy(F.desc("event_id")).limit(series_limit(limit)).select("event_id", "time", F.col("v").alias("value"))


def message_series(
    events: DataFrame, dictionary: DataFrame, template: str, limit: int = DEFAULT_SERIES_LIMIT
) -> DataFrame:
    """Newest first captured numbers of the events of one template (given by its exact text)."""
    ids = dictionary.where(F.col("template") == template).select("msg_id")
    pts = events.join(ids, "msg_id", "left_semi").withColumn("v", first_value(F.col("msg_values")))
    pts = pts.where(F.col("v").isNotNull())
    return pts.orderBy(F.desc("event_id")).limit(series_limit(limit)).select("event_id", "time", F.col("v").alias("value"))


def parsed_metric_series(events: DataFrame, metric: str = "latency", limit: int = DEFAULT_SERIES_LIMIT) -> DataFrame:
    """The series that ``metric_series`` gives for the name of a metric, from parsed events that are fit to store."""
    points = (F.lower("event") == metric.lower()) & F.col("value").isNotNull()
    return newest_matching(_kept(events), points, series_limit(limit)).select("event_id", "time", "value")


def parsed_message_series(events: DataFrame, template: str, limit: int = DEFAULT_SERIES_LIMIT) -> DataFrame:
    """The series that ``message_series`` gives, from parsed events that are fit to store."""
    points = (LT.template_text(F.col("msg")) == template) & first_value(LT.template_values(F.col("msg"))).isNotNull()
    found = newest_matching(_kept(events), points, series_limit(limit))
    return found.select("event_id", "time", first_value(F.col("msg_values")).alias("value"))


def all_message_series(events: DataFrame, limit: int = 50) -> DataFrame:
    """The latest ``limit`` numeric points of every template.

    ``row_number() <= limit`` plans as a partial per-group limit before the shuffle, so a template
    with a huge number of events sends at most ``limit`` rows per input partition.
    """
    pts = events.where(F.col("msg_id").isNotNull()).withColumn("value", first_value(F.col("msg_values")))
    pts = pts.where(F.col("value").isNotNull())
    w = Window.partitionBy("msg_id").orderBy(F.desc("event_id"))
    ranked = pts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("msg_id", F.col("rank").cast("int").alias("rank"), "event_id", "time", "value")


def render_messages(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Display text of each stored event (template slots filled with its values)."""
    joined = with_templates(events, dictionary)
    msg = F.col("msg") if "msg" in events.columns else None
    return joined.select(
        "event_id", LT.render_text(F.col("template"), F.col("msg_values"), F.col("value"), msg).alias("text")
    )


def delete_templates(events: DataFrame, dictionary: DataFrame, doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the dictionary rows whose msg_id is in ``doomed``; their events keep a null msg_id."""
    gone = doomed.select(F.col("msg_id").alias("__q_gone")).distinct()
    new_dict = dictionary.join(doomed.select("msg_id"), "msg_id", "left_anti")
    new_events = events.join(gone, events["msg_id"] == gone["__q_gone"], "left").withColumn(
        "msg_id", F.when(F.col("__q_gone").isNull(), F.col("msg_id")).cast("int")
    ).drop("__q_gone")
    return new_events.select(*events.columns), new_dict
