"""The command-line runner finds jobs by name in the plans modules."""

import pytest

from pulseboard.__main__ import _value, find_job
from pulseboard.plans import archive_rankings, jobs


def test_finds_jobs_by_name():
    assert find_job("top_languages") is archive_rankings.top_languages
    assert find_job("ingest_archive") is jobs.ingest_archive


def test_rejects_unknown_or_imported_names():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("read_records")  # imported into a plans module, not a job of it


def test_parameter_values():
    assert _value("5") == 5
    assert _value("2025-03-01T00:00:00Z") == "2025-03-01T00:00:00Z"
