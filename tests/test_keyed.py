"""The keyed table against the plain-Python model of conforming and merging."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import brute
import pyarrow.parquet as pq

from pulseboard.plans import keyed_tables as KT


def keyed(data_dir):
    return pq.read_table(f"{data_dir}/keyed_records.parquet").to_pylist()


def store(data_dir):
    return pq.read_table(f"{data_dir}/keyed_store.parquet").to_pylist()


def naive(t):
    return t.replace(tzinfo=None) if t is not None else None


def test_conform_and_rejects(spark, data_dir):
    want = {}
    for r in brute.distinct(keyed(data_dir)):
        reason, eid, t, lang, nation = brute.conform_keyed(r["value"])
        want[(r["partition"], r["offset"])] = (reason, eid, naive(t), lang, nation)
    got = {(r.partition, r.offset): (r.reason, r.event_id, r.timestamp, r.language, r.nation)
           for r in KT.conform_keyed_rows(spark, data_dir).collect()}
    assert got == want
    rejects = {(r.partition, r.offset): r.reason for r in KT.keyed_rejects(spark, data_dir).collect()}
    assert rejects == {k: v[0] for k, v in want.items() if v[0] is not None}


def test_versions(spark, data_dir):
    want = {}
    for eid, vs in brute.keyed_versions(keyed(data_dir)).items():
        for i, v in enumerate(vs, 1):
            want[(v["partition"], v["offset"])] = (eid, i, len(vs), i == len(vs))
    got = {(r.partition, r.offset): (r.event_id, r.version, r.versions, r.is_current)
           for r in KT.keyed_versions(spark, data_dir).collect()}
    assert got == want


def test_merge(spark, data_dir):
    want = {eid: tuple(naive(x) if isinstance(x, datetime) else x for x in row)
            for eid, row in brute.merged_store(store(data_dir), keyed(data_dir)).items()}
    got = {r.event_id: tuple(r) for r in KT.merge_keyed_store(spark, data_dir).collect()}
    assert got == want


def test_keyed_rankings_resolve_before_filtering(spark, data_dir):
    rows = brute.merged_store(store(data_dir), keyed(data_dir)).values()
    cutoff = datetime(2025, 3, 15, tzinfo=timezone.utc) - timedelta(seconds=180)
    recent = [r for r in rows if r[1] is not None and r[1] > cutoff]
    for i, (job, dim) in enumerate(((KT.top_languages_keyed, 2), (KT.top_nations_keyed, 3))):
        c = Counter(r[dim] for r in recent)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is None, (kv[0] or "").encode()))[:3]
        got = [tuple(r) for r in job(spark, data_dir).orderBy("rank").collect()]
        assert got == [(rank, key, n) for rank, (key, n) in enumerate(ranked, 1)]


def test_whole_row_replaced(spark, scratch_dir):
    # Made-up keyed records: the second write of id 7 omits nation, id 8 only has a bad record.
    import json
    from pyspark.sql import functions as F
    t0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
    recs = [
        ("forge.rows.keyed", 0, 0, {"event_id": 7, "timestamp": "2025-03-01T00:00:00Z", "language": "Go", "nation": "Italy"}),
        ("forge.rows.keyed", 0, 1, {"event_id": 7, "timestamp": "2025-03-01T00:00:01Z", "language": "Go"}),
        ("forge.rows.keyed", 0, 2, {"event_id": 8, "repo_id": 1}),
        ("forge.rows.keyed", 0, 2, {"event_id": 8, "repo_id": 1}),
        ("forge.rows.keyed", 1, 0, {"event_id": None}),
    ]
    rows = [(t, p, o, None, json.dumps(v).encode(), t0 + timedelta(seconds=o), 0) for t, p, o, v in recs]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, "
                                "timestamp timestamp, timestamp_type int").write.parquet(f"{scratch_dir}/keyed_records.parquet")
    spark.createDataFrame([(8, t0, "C", "Peru", t0)], "event_id bigint, timestamp timestamp, language string, "
                          "nation string, written_at timestamp").write.parquet(f"{scratch_dir}/keyed_store.parquet")
    merged = {r.event_id: r for r in KT.merge_keyed_store(spark, scratch_dir).collect()}
    assert merged[7].nation is None and merged[7].language == "Go"
    assert merged[8].nation == "Peru"
    reasons = sorted(r.reason for r in KT.keyed_rejects(spark, scratch_dir).collect())
    assert reasons == ["null_key", "unknown_field"]
    assert KT.keyed_rejects(spark, scratch_dir).where(F.col("reason") == "unknown_field").count() == 1


def test_hot_id_numbered_piecewise(spark, data_dir):
    from pulseboard.operators import keyed as K
    versions = KT.distinct_versions(KT.keyed_records(spark, data_dir))
    plain = {(r.partition, r.offset): tuple(r) for r in K.number_versions(versions).collect()}
    split = {(r.partition, r.offset): tuple(r) for r in K.number_versions(versions, piece_offsets=3, piece_seconds=60).collect()}
    assert split == plain
    spans = sorted((tuple(r) for r in K.version_intervals(versions).collect()), key=repr)
    split_spans = sorted((tuple(r) for r in K.version_intervals(versions, piece_offsets=3, piece_seconds=60).collect()), key=repr)
    assert split_spans == spans


def test_one_id_holding_most_versions(spark):
    # Made-up versions: one id written 3,000 times across the range pieces.
    from datetime import datetime, timedelta
    from pulseboard.operators import keyed as K
    t0 = datetime(2025, 3, 1)
    rows = [(1, t0, "Go", "Peru", 0, o, t0 + timedelta(seconds=(o * 7919) % 5000)) for o in range(3000)]
    rows += [(2, t0, "C", None, 1, o, t0) for o in range(3)]
    df = spark.createDataFrame(rows, "event_id bigint, timestamp timestamp, language string, nation string, "
                                     "partition int, offset bigint, record_time timestamp")
    numbered = {(r.event_id, r.offset): r.version for r in K.number_versions(df, piece_offsets=100).collect()}
    assert all(numbered[(1, o)] == o + 1 for o in range(3000))
    spans = K.version_intervals(df, piece_offsets=100).collect()
    times = {o: t0 + timedelta(seconds=(o * 7919) % 5000) for o in range(3000)}
    want = {}
    for o in range(3000):
        later = [times[x] for x in range(o + 1, 3000)]
        end = min(later) if later else None
        if end is None or times[o] < end:
            want[times[o], end] = want.get((times[o], end), 0) + 1
    got = {}
    for r in spans:
        if r.nation == "Peru":
            got[r.valid_from, r.valid_to] = got.get((r.valid_from, r.valid_to), 0) + 1
    assert got == want


def test_versions_across_partitions_follow_record_time(spark, scratch_dir):
    # Made-up keyed records: id 5 is written in two partitions, so its versions
    # are ordered by record time, then partition, then offset; id 6 stays in one
    # partition, where the greatest offset wins even with an older record time.
    import json
    from pulseboard.operators import keyed as K
    t0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
    recs = [(0, 10, 5, "A", 30), (1, 2, 5, "B", 40), (1, 3, 5, "C", 20), (0, 11, 6, "D", 50), (0, 12, 6, "E", 10)]
    rows = [("forge.rows.keyed", p, o, None,
             json.dumps({"event_id": e, "timestamp": "2025-03-01T00:00:00Z", "language": lang}).encode(),
             t0 + timedelta(seconds=s), 0) for p, o, e, lang, s in recs]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, "
                                "timestamp timestamp, timestamp_type int").write.parquet(f"{scratch_dir}/keyed_records.parquet")
    versions = KT.distinct_versions(KT.keyed_records(spark, scratch_dir))
    current = {r.event_id: r.language for r in K.resolve_latest(versions).collect()}
    assert current == {5: "B", 6: "E"}
    numbered = {(r.partition, r.offset): r.version for r in K.number_versions(versions).collect()}
    assert numbered == {(1, 3): 1, (0, 10): 2, (1, 2): 3, (0, 11): 1, (0, 12): 2}
    for seconds in (3600, 10):
        spans = {(r.language, r.valid_from, r.valid_to) for r in K.version_intervals(versions, piece_seconds=seconds).collect()}
        at = lambda s: (t0 + timedelta(seconds=s)).replace(tzinfo=None)
        assert spans == {("C", at(20), at(30)), ("A", at(30), at(40)), ("B", at(40), None), ("E", at(10), None)}
