"""Jobs that run on a schedule over stored tables: results, second runs and failures.  Addresses and accounts are made up for the test."""

import os
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pandas as pd
import pytest
from tests.conftest import duck, normalize, rows_of

from pulseboard.plans import archive_care as AC
from pulseboard.plans import consumers as C
from pulseboard.plans import digests as D
from pulseboard.plans import jobs as JB
from pulseboard.plans import live_boards as LB


@pytest.mark.parametrize("job,sql", [
    (AC.account_retention, AC.ACCOUNT_RETENTION_SQL),
    (D.notification_digests, D.NOTIFICATION_DIGESTS_SQL), (C.catch_up_consumers, C.CAUGHT_UP_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_results(spark, data_dir, job, sql):
    found = rows_of(job(spark, data_dir))
    assert found and found == normalize(duck(data_dir).execute(sql).fetchall())


def test_unified_spellings(spark, data_dir):
    archive = pd.read_parquet(f"{data_dir}/event_archive.parquet", columns=["doc_id", "language", "nation"])
    for column in ("language", "nation"):
        alike = defaultdict(list)
        for value, n in Counter(v for v in archive[column] if v is not None).items():
            alike[unicodedata.normalize("NFKC", value).strip().lower()].append((-n, value))
        stays = {value: min(found)[1] for found in alike.values() for _, value in found}
        archive[column] = [stays.get(v) for v in archive[column]]
    assert rows_of(AC.unify_spellings(spark, data_dir)) == normalize(archive.itertuples(index=False))


def files_under(folder):
    return sorted((d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))


def test_respelling_changes_only_dates_with_a_replaced_value(spark, scratch_dir):
    archive = f"{scratch_dir}/archive"
    rows = [("a", "Go", "Italy", 1), ("b", "Go", "italy ", 1), ("c", " go", "Réunion", 2), ("d", "Go", "Reunion", 3), ("e", None, "", 3), ("f", "Ｇｏ", "italy ", 4),
            ("g", "Go", "Italy", 3)]
    spark.createDataFrame([(*r[:3], "{}", date(2025, 2, r[3])) for r in rows], "doc_id string, language string, nation string, payload string, event_date date") \
        .write.partitionBy("event_date").parquet(archive)
    before = files_under(archive)
    AC.respell(spark, archive, f"{scratch_dir}/replaced")
    assert rows_of(spark.read.parquet(archive).select("doc_id", "language", "nation")) == normalize([
        ("a", "Go", "Italy"), ("b", "Go", "Italy"), ("c", "Go", "Réunion"), ("d", "Go", "Reunion"), ("e", None, ""), ("f", "Go", "Italy"), ("g", "Go", "Italy")])
    assert rows_of(spark.read.parquet(f"{scratch_dir}/replaced")) == normalize([
        ("language", " go", "Go", 1), ("language", "Ｇｏ", "Go", 1), ("nation", "italy ", "Italy", 2)])
    after = files_under(archive)
    assert {d[-1] for d, _ in set(before) ^ set(after)} == {"1", "2", "4"}
    AC.respell(spark, archive, f"{scratch_dir}/again")
    assert files_under(archive) == after and spark.read.parquet(f"{scratch_dir}/again").isEmpty()


def test_retention_over_many_weeks(spark):
    monday = date(2025, 3, 3)
    weeks = {1: [0, 0, 61, 62, 140], 2: [0, 62], 3: [1], 4: [-2900, 0]}  # account 4 begins before 1970
    rows = [(a, monday + timedelta(days=7 * w + (i % 2) * 6)) for a, ws in weeks.items() for i, w in enumerate(ws)]
    found = {(r.cohort_week, r.weeks_later): (r.active, r.cohort_size) for r in AC.retention(spark.createDataFrame(rows, "actor_id bigint, event_date date")).collect()}
    early, second = monday - timedelta(days=7 * 2900), monday + timedelta(days=7)
    assert found == {(monday, 0): (2, 2), (monday, 61): (1, 2), (monday, 62): (2, 2), (monday, 140): (1, 2), (second, 0): (1, 1), (early, 0): (1, 1), (early, 2900): (1, 1)}


class Outbox:
    """Writes the names of sent messages to a file and refuses one recipient."""

    def __init__(self, path):
        self.path = path

    def send(self, message):
        if message["recipient"] == "full@x.org":
            raise OSError("mailbox full")
        with open(self.path, "a") as f:
            f.write(message["message_id"] + "\n")


def test_a_logged_digest_is_not_sent_again(spark, scratch_dir):
    def records(*listed):
        return spark.createDataFrame([(key, datetime(2025, 3, day, 23, 59, tzinfo=timezone.utc), names) for key, day, names in listed],
                                     "key binary, timestamp timestamp, recipients array<string>")

    outbox, log = f"{scratch_dir}/sent", f"{scratch_dir}/log"
    first = [(b"1", 1, ["A@x.org", "a@x.org", "no address", None]), (b"2", 1, ["a@X.org", "full@x.org"]), (None, 1, ["a@x.org"])]
    D.send_unlogged(D.daily_digests(records(*first)), log, lambda: Outbox(outbox))
    columns = ["recipient", "events", "accounts", "body", "status", "error"]
    logged = [("a@x.org", 3, 2, D.TEXT + "3", "sent", None), ("full@x.org", 1, 1, D.TEXT + "1", "failed", "OSError: mailbox full")]
    assert rows_of(spark.read.parquet(log).select(*columns)) == normalize(logged)
    D.send_unlogged(D.daily_digests(records(*first, (b"3", 1, ["a@x.org", "b@x.org"]), (b"3", 2, ["a@x.org"]))), log, lambda: Outbox(outbox))
    with open(outbox) as f:
        assert sorted(f.read().split()) == ["2025-03-01/a@x.org", "2025-03-01/b@x.org", "2025-03-02/a@x.org"]
    assert spark.read.parquet(log).count() == 4


def test_groups_catch_up_on_their_own(spark, small_dir, scratch_dir, monkeypatch):
    def fail(*args):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(JB.J, "notify_batch", fail)
    with pytest.raises(ExceptionGroup) as raised:
        C.catch_up_consumers(spark, small_dir, scratch_dir)
    assert [e.__notes__ for e in raised.value.exceptions] == [["consumer group notifier"]]
    monkeypatch.undo()
    stored = files_under(f"{scratch_dir}/archive-writer") + files_under(f"{scratch_dir}/keyed-writer")
    consumed = lambda rows: {g: sum(r.consumed for r in rows if r.group_id == g) for g in C.GROUPS}
    second = C.catch_up_consumers(spark, small_dir, scratch_dir).collect()
    assert consumed(second)["notifier"] > 0 == consumed(second)["archive-writer"] == consumed(second)["keyed-writer"]
    assert stored == files_under(f"{scratch_dir}/archive-writer") + files_under(f"{scratch_dir}/keyed-writer")
    stored = files_under(scratch_dir)
    third = C.catch_up_consumers(spark, small_dir, scratch_dir).collect()
    assert set(consumed(third).values()) == {0} and all(r.start_offset == r.next_offset for r in third)
    assert stored == files_under(scratch_dir)
    assert {(r.group_id, r.partition, r.next_offset) for r in second} == {(r.group_id, r.partition, r.next_offset) for r in third}


def test_refreshed_boards_are_appended(spark, small_dir, scratch_dir):
    boards = f"{scratch_dir}/boards"
    first = rows_of(LB.live_leaderboards(spark, small_dir, boards=boards))
    assert first and rows_of(LB.live_leaderboards(spark, small_dir, boards=boards)) == sorted(2 * first, key=repr)
