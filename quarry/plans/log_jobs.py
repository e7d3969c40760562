"""Log jobs over a folder of tables: each function takes (spark, tables_dir) and returns a DataFrame.

The report jobs read "stored events": the events of the batch ingest, computed lazily here without
writing. ``log_ingest_batch`` runs the full ingest into an event store and returns what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logs as L
from quarry.session import job_dir
from quarry.sources import eventstore as ES
from quarry.sources.logfiles import read_log_folder
from quarry.sources.tables import read_table

TRACKED_VARIABLES = ["latency", "processed", "status"]
CPU_TEMPLATE = "WARNING CPU usage > {num}%"


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.clean_lines(read_table(spark, tables_dir, "log_lines"))


def stored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The events and dictionary that the batch ingest stores, computed without writing."""
    events, dictionary, _ = L.ingest_events(clean(spark, tables_dir))
    return events, dictionary


def log_lines_clean(spark, tables_dir):
    """Stripped, de-duplicated, non-blank lines in line order (source, then line_no)."""
    return clean(spark, tables_dir).orderBy("source", "line_no")


def log_timestamps(spark, tables_dir):
    return L.line_timestamps(clean(spark, tables_dir))


def severity_events(spark, tables_dir):
    return L.severity_events(clean(spark, tables_dir))


def metric_events(spark, tables_dir):
    return L.metric_events(clean(spark, tables_dir))


def tracked_metric_events(spark, tables_dir, variables=None):
    return L.tracked_metric_events(clean(spark, tables_dir), variables or TRACKED_VARIABLES)


def log_events(spark, tables_dir):
    return L.parse_events(clean(spark, tables_dir)).select(
        "source", "line_no", "position", "time", "event", "msg", "value"
    )


def message_templates(spark, tables_dir):
    return L.message_templates(L.parse_events(clean(spark, tables_dir)))


def template_dictionary(spark, tables_dir):
    return L.template_dictionary(L.templated_with_time(L.parse_events(clean(spark, tables_dir))))


def log_ingest_batch(spark, tables_dir, store_dir: str | None = None):
    """Ingest all log lines into an event store; returns the stored events read back.

    The store holds events partitioned by event_date, the template dictionary and the quarantine,
    published together. Rerunning with the same store appends nothing new.
    """
    root = store_dir or job_dir(spark, "log-store")
    store = ES.event_store(spark, root)
    ES.append_lines(store, clean(spark, tables_dir))
    return ES.read_events(store)


def _fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed events that the batch ingest stores, without ids."""
    return L.split_quarantine(L.parse_events(clean(spark, tables_dir)))[0]


def log_folder_report(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Ingest a folder of log text files into an event store and report per file; a second run adds nothing."""
    files, lines = read_log_folder(spark, folder)
    store = ES.event_store(spark, store_dir or job_dir(spark, "log-store"))
    # The lines of a file are numbered, so none comes twice.
    ES.append_lines(store, L.filled_lines(lines))
    return L.file_report(files, lines, ES.read_events(store), store.read("quarantine"))


def message_trends(spark, tables_dir):
    return L.message_trends(*stored(spark, tables_dir))


def event_summary(spark, tables_dir):
    return L.parsed_summary(_fit(spark, tables_dir))


def event_summary_by_source(spark, tables_dir):
    return L.parsed_summary(_fit(spark, tables_dir), ["source"])


def timeline_with_messages(spark, tables_dir):
    return L.timeline_with_messages(*stored(spark, tables_dir))


def errors_and_warnings(spark, tables_dir):
    return L.errors_and_warnings(*stored(spark, tables_dir))


def latency_metrics(spark, tables_dir):
    events, _ = stored(spark, tables_dir)
    return L.latency_metrics(events)


def timeline_page(spark, tables_dir, page=3, per_page=50, event_type="warning"):
    return L.parsed_page(_fit(spark, tables_dir), page, per_page, event_type)


def latest_events(spark, tables_dir, n=1000):
    return L.newest_parsed(_fit(spark, tables_dir), n)


def metric_series(spark, tables_dir, metric="latency", limit=500):
    if metric.startswith("msg_"):  # it may name a message by its id, which only the dictionary knows
        return L.metric_series(*stored(spark, tables_dir), metric=metric, limit=limit)
    return L.parsed_metric_series(_fit(spark, tables_dir), metric, limit)


def message_series(spark, tables_dir, template=CPU_TEMPLATE, limit=500):
    return L.parsed_message_series(_fit(spark, tables_dir), template, limit)


def all_message_series(spark, tables_dir, limit=50):
    events, _ = stored(spark, tables_dir)
    return L.all_message_series(events, limit)


def render_messages(spark, tables_dir):
    return L.render_messages(*stored(spark, tables_dir))


def delete_templates(spark, tables_dir, pattern="CPU usage", store_dir: str | None = None):
    """Ingest, then delete every template whose text contains ``pattern``; returns the new events.

    The new dictionary and event snapshots are published as one batch of the store.
    """
    root = store_dir or job_dir(spark, "log-store")
    store = ES.event_store(spark, root)
    ES.append_lines(store, clean(spark, tables_dir))
    events, dictionary = ES.read_events(store), ES.read_templates(store)
    doomed = dictionary.where(F.col("template").contains(pattern)).select("msg_id")
    new_events, new_dict = L.delete_templates(events, dictionary, doomed)
    ES.replace_snapshot(store, new_events, new_dict)
    return ES.read_events(store).select("event_id", "event", "msg_id", "msg_values", "value")
