"""Log files that are followed while they grow."""

from __future__ import annotations

import io
import os
import random

import pytest

from quarry.operators import logs as L
from quarry.plans import log_jobs


@pytest.fixture
def contents():
    """Made-up log files, one with breaks of all kinds, one without a time, one with a byte that is no UTF-8."""
    lines = [f"2026-03-02 10:00:{n % 60:02d} ERROR düse {n} hot a={n}" for n in range(40)]
    mixed = "".join(line + ("\n", "\r\n", "\r", "\n\n")[n % 4] for n, line in enumerate(lines)) + "\n"
    return {"a/mixed.log": mixed.encode(), "b.log": b"ERROR without time\n" * 3, "c.log": b"2026-03-02 10:00:00 WARNING \xff b=1\n"}


def test_numbered_lines_of_a_folder_are_not_compared(spark, tmp_path, monkeypatch):
    (tmp_path / "a.log").write_bytes(b"2026-03-02 10:00:00 ERROR disk\n" * 2)
    monkeypatch.setattr(L, "clean_lines", None)
    assert log_jobs.log_folder_report(spark, tmp_path.as_uri()).first().errors == 2
