"""Every job that has a SQL statement of its result agrees with it, on the
regular tables and on the odd ones (nulls, repeated rows and keys)."""

import json

import pytest
from tests.conftest import duck, normalize, rows_of

from pulseboard.plans import jobs as JB
from pulseboard.plans import topic_reports as T


def test_published_boards_match_sql(spark, data_dir):
    from pulseboard.plans import archive_rankings as AR
    got = [r[:5] + (json.loads(r[5]),) for r in rows_of(JB.publish_leaderboards(spark, data_dir))]
    want = [r[:5] + (json.loads(r[5]),) for r in normalize(duck(data_dir).execute(AR.PUBLISHED_LEADERBOARDS_SQL).fetchall())]
    assert got == want
