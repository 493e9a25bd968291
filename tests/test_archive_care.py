"""Archive profile, account bursts and erasure against plain Python.  Accounts, addresses and payloads are made up for the test."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from tests.conftest import normalize, rows_of

from pulseboard.functions.json_walk import values_of, without_elements
from pulseboard.plans import archive_care as AC


def test_paths_of_values():
    text = '{"a":{"b":[1,[null,{}],{"c":true}],"b":"x"},"a.b":[],"":2.5}'
    assert sorted(values_of(text)) == sorted([
        ("a", "object"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "array"), ("a.b[][]", "null"), ("a.b[][]", "object"), ("a.b[]", "object"),
        ("a.b[].c", "boolean"), ("a.b", "string"), ("a.b", "array"), ("", "number")])
    assert list(values_of("[1]")) == list(values_of('{"a":NaN}')) == list(values_of("")) == []


@pytest.mark.parametrize("before, after, kept, gone", [
    ('{"mails_group": ["A@x ", "b@x", null,""], "n":1.50}', '{"mails_group": ["b@x", null,""], "n":1.50}', ["b@x", None, ""], True),
    ('{"r":{"mails_group":["b@x" , "a@x", " a@X"]},"x":["a@x"]}', '{"r":{"mails_group":["b@x"]},"x":["a@x"]}', ["b@x"], True),
    ('{"mails_group":[ "\\u0061@x" ]}', '{"mails_group":[  ]}', [], True),
    ('{"mails_group":["a@x",{"mails_group":["c","a@x"]},7],"k":"mails_group"}', '{"mails_group":[{"mails_group":["c"]},7],"k":"mails_group"}', None, True),
    ('{"mails_group":["to a@x"],"mails":["a@x"],"note":"\\"mails_group\\":[\\"a@x\\"]"}', None, ["to a@x"], False),
    ('{"mails_group":"a@x"}', None, [], False)])
def test_elements_leave_the_text(before, after, kept, gone):
    text, found, count = without_elements(before, "mails_group", {"a@x"})
    assert text == (after or before) and bool(count) == gone
    assert kept is None or found == kept


def test_schema_profile(spark, data_dir):
    want = defaultdict(lambda: [0, 0, None, None])
    for day, payload in pd.read_parquet(f"{data_dir}/event_archive.parquet", columns=["event_date", "payload"]).itertuples(index=False):
        counts = pd.Series(list(values_of(payload))).value_counts()
        for key, n in counts.items():
            w = want[key]
            w[0], w[1], w[2], w[3] = w[0] + 1, w[1] + int(n), min(w[2] or day, day), max(w[3] or day, day)
    assert rows_of(AC.archive_schema_profile(spark, data_dir)) == normalize((*k, *v) for k, v in want.items())


@pytest.mark.parametrize("piece", [60, 86400])
def test_bursts_join_over_pieces(spark, piece):
    start = datetime(2025, 2, 1, 23, 50, tzinfo=timezone.utc)
    seconds = {1: [0, 0, 30, 60.5, 90.5, 500, 530.001], 2: [29.999, 60]}
    rows = [(actor, start + timedelta(seconds=s)) for actor, times in seconds.items() for s in times]
    found = AC.bursts(spark.createDataFrame(rows, "actor_id bigint, timestamp timestamp"), 30, piece).collect()
    assert sorted((r.actor_id, r.events) for r in found) == [(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 1)]


def test_account_sessions(spark, data_dir):
    times = defaultdict(list)
    for at, payload in pd.read_parquet(f"{data_dir}/event_archive.parquet", columns=["timestamp", "payload"]).itertuples(index=False):
        actor = json.loads(payload).get("actor")
        if isinstance(actor, dict) and type(actor.get("id")) is int:
            times[actor["id"]].append(at.to_pydatetime().replace(tzinfo=None))
    want = []
    for actor, found in times.items():
        found.sort()
        runs = [[found[0]]]
        for at in found[1:]:
            runs.append([at]) if at - runs[-1][-1] > timedelta(minutes=30) else runs[-1].append(at)
        want += [(actor, r[0], r[-1], len(r), (r[-1] - r[0]).total_seconds()) for r in runs]
    assert rows_of(AC.account_sessions(spark, data_dir)) == normalize(want)


def test_erasure_rewrites_only_dates_with_a_match(spark, data_dir, scratch_dir):
    archive = f"{scratch_dir}/archive"
    spark.read.parquet(f"{data_dir}/event_archive.parquet").write.partitionBy("event_date").parquet(archive)
    payloads = lambda: {r.doc_id: r.payload for r in spark.read.parquet(archive).select("doc_id", "payload").collect()}
    files = lambda: {d: sorted(f for f in fs if f.endswith(".parquet")) for d, _, fs in os.walk(archive)}
    before, old_files = payloads(), files()
    want, days = {}, set()
    for doc, day, payload in pd.read_parquet(f"{data_dir}/event_archive.parquet", columns=["doc_id", "event_date", "payload"]).itertuples(index=False):
        actor = json.loads(payload).get("actor")
        text, kept, gone = without_elements(payload, "mails_group", {"ops-alerts@example.net"})
        if isinstance(actor, dict) and type(actor.get("id")) is int and actor["id"] == 7340021:
            want[doc] = ("deleted", None, None)
        elif gone:
            want[doc] = ("edited", kept, text)
        if doc in want:
            days.add(f"{archive}/event_date={day}")
    found = {r.doc_id: (r.action, r.recipients) for r in AC.erase_personal_data(spark, data_dir, archive=archive).collect()}
    assert found == {d: w[:2] for d, w in want.items()}
    assert payloads() == {d: want[d][2] if d in want else p for d, p in before.items() if want.get(d, " ")[0] != "deleted"}
    assert {d for d, f in files().items() if f != old_files[d]} == days
    assert AC.erase_personal_data(spark, data_dir, archive=archive).collect() == []
