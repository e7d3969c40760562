"""Plan checks: built-in jobs stay in the JVM, per-group top-k limits early, filters reach the scan."""

from __future__ import annotations

import pytest

from quarry.plans import booking_jobs, dataset_jobs, ledger_jobs, log_jobs
from quarry.sources.json_arrays import event_documents

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        log_jobs.log_events,
        log_jobs.template_dictionary,
        booking_jobs.revenue_by_room_type,
        booking_jobs.price_bookings,
        ledger_jobs.parse_commands,
        ledger_jobs.suggest_commands,
        dataset_jobs.scan_image_files,
        dataset_jobs.suppress_overlaps,
        dataset_jobs.confusion_matrix,
    ],
    ids=lambda f: f.__name__,
)
def test_built_in_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_k_per_template_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(log_jobs.all_message_series(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_lookup_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(booking_jobs.lookup_guests(spark, sf001))
    assert "PushedFilters: [Or(In(guest_id" in plan


def test_numbering_templates_does_not_search_messages_again(spark, sf001):
    assert "regexp_replace" not in plan_of(log_jobs.template_dictionary(spark, sf001))


def test_event_documents_are_read_once(spark):
    # made-up documents: an event and a null, no event, and no array
    docs = spark.createDataFrame([('[{"event": "a"}, null]',), ("[]",), ("{}",)], "value string")
    events, rejected = event_documents(docs)
    assert sorted(r.event or "" for r in events.collect()) == ["", "a"] and rejected.count() == 1
    # One for the document and one for the values of a message.
    assert plan_of(events).count("from_json(") == 2


def test_lines_are_sorted_once_to_drop_copies(spark, sf001):
    assert plan_of(log_jobs.log_timestamps(spark, sf001)).count("Sort [source") == 1


def test_events_are_parsed_without_functions_over_arrays(spark, sf001):
    assert "lambda" not in plan_of(log_jobs.log_events(spark, sf001))
