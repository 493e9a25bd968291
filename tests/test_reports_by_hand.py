"""Archive reports and rankings over a few made-up events, with results worked out by hand.

The events hold a repeated document, spellings that differ by case or a space, empty and null
values, one event exactly at the cutoff of the rankings, one dated ahead, and payload fields
of other JSON types than usual.
"""

import tempfile
from datetime import date, datetime, timezone

import pytest
from tests.conftest import normalize, rows_of

from pulseboard.plans import archive_rankings as AR
from pulseboard.plans import archive_reports as RP

PUSH = '{"type":"Push","actor":{"id":7},"repo":{"name":"x/\\u00e9"},"mails_group":["a@b.c","d@e.f"]}'
OTHER_TYPES = '{"type":5,"actor":{"id":"7"},"repo":"x","mails_group":[]}'
NULLS = '{"type":"push","actor":{"id":7.5},"repo":{"name":null},"mails_group":null}'
NESTED = '{"type":"Push","actor":{"id":-3},"payload":{"type":"inner"},"mails_group":"a@b.c"}'
ONLY_ACTOR = '{"payload":{"type":"Push"},"actor":{"id":7}}'
EVENTS = [
    ("a", "2025-02-28T22:10:00", "Go", "Spain", PUSH),
    ("a", "2025-02-28T22:10:00", "Go", "Spain", PUSH),
    ("b", "2025-02-28T22:50:00", "go", None, OTHER_TYPES),
    ("c", "2025-02-28T23:57:00", None, "", NULLS),
    ("d", "2025-02-28T23:59:00", "Go", "Spain", NESTED),
    ("e", "2025-03-01T00:00:00", "Go ", "Spain", NESTED),
    ("f", "2025-03-09T10:00:00", None, None, ONLY_ACTOR),
]
FEB, MAR, LATE = date(2025, 2, 28), date(2025, 3, 1), date(2025, 3, 9)

EXPECTED = [
    (RP.daily_language_counts, [(FEB, "Go", 3), (FEB, "go", 1), (FEB, None, 1), (MAR, "Go ", 1), (LATE, None, 1)]),
    (RP.daily_nation_counts, [(FEB, "Spain", 3), (FEB, "", 1), (FEB, None, 1), (MAR, "Spain", 1), (LATE, None, 1)]),
    (RP.hourly_event_counts, [(datetime(2025, 2, 28, 22), 3, 0, 1), (datetime(2025, 2, 28, 23), 2, 1, 0),
                              (datetime(2025, 3, 1, 0), 1, 0, 0), (datetime(2025, 3, 9, 10), 1, 1, 1)]),
    (RP.language_nation_matrix, [("Go", "Spain", 3), ("go", None, 1), (None, "", 1), ("Go ", "Spain", 1), (None, None, 1)]),
    (RP.event_type_counts, [(FEB, "Push", 3), (FEB, "push", 1), (FEB, None, 1), (MAR, "Push", 1), (LATE, None, 1)]),
    (RP.daily_language_share, [(FEB, "Go", 3, 5, 0.6), (FEB, "go", 1, 5, 0.2), (FEB, None, 1, 5, 0.2),
                               (MAR, "Go ", 1, 1, 1.0), (LATE, None, 1, 1, 1.0)]),
    # The day before the first and the last date has no events; "Go " is new on the second.
    (RP.daily_language_momentum, [(FEB, "Go", 3, 5, 0.6, None, None), (FEB, "go", 1, 5, 0.2, None, None), (FEB, None, 1, 5, 0.2, None, None),
                                  (MAR, "Go ", 1, 1, 1.0, 0.0, 1.0), (LATE, None, 1, 1, 1.0, None, None)]),
    (RP.null_dimension_rates, [(FEB, 5, 0.2, 0.2), (MAR, 1, 0.0, 0.0), (LATE, 1, 1.0, 1.0)]),
    (RP.payload_fields, [("a", "Push", 7, "x/é", 2), ("a", "Push", 7, "x/é", 2), ("b", None, None, None, 0),
                         ("c", "push", None, None, None), ("d", "Push", -3, None, None), ("e", "Push", -3, None, None),
                         ("f", None, 7, None, None)]),
    (RP.top_accounts, [(1, 7, 3, 0.6), (2, -3, 2, 0.4)]),
    (RP.recent_events, [("d", datetime(2025, 2, 28, 23, 59), "Go", "Spain"), ("e", datetime(2025, 3, 1), "Go ", "Spain"),
                        ("f", datetime(2025, 3, 9, 10), None, None)]),
    (AR.leaderboards, [("language", 1, "Go", 1), ("language", 2, "Go ", 1), ("language", 3, None, 1),
                       ("nation", 1, "Spain", 2), ("nation", 2, None, 1)]),
    (AR.top_languages_per_nation, [("Spain", 1, "Go", 3), ("Spain", 2, "Go ", 1), ("", 1, None, 1),
                                   (None, 1, "go", 1), (None, 2, None, 1)]),
]


@pytest.fixture(scope="module")
def archive(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(doc, datetime.fromisoformat(at).replace(tzinfo=timezone.utc), language, nation, payload, date.fromisoformat(at[:10]))
            for doc, at, language, nation, payload in EVENTS]
    spark.createDataFrame(rows, "doc_id string, timestamp timestamp, language string, nation string, payload string, event_date date").write.parquet(
        f"{folder}/event_archive.parquet")
    return folder


@pytest.mark.parametrize("job,want", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_result(spark, archive, job, want):
    assert rows_of(job(spark, archive)) == normalize(want)


def test_date_range_is_inclusive(spark, archive):
    found = RP.scan_archive_range(spark, archive, "2025-02-28", "2025-03-01")
    assert sorted(r.doc_id for r in found.collect()) == ["a", "a", "b", "c", "d", "e"]
    assert RP.scan_archive_range(spark, archive, "2025-03-02", "2025-03-08").count() == 0
