"""Offset ranges against plain sets of offsets, and streams that meet copies late."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tests.conftest import rows_of
from pyspark.sql import functions as F

from pulseboard.operators.offset_ranges import RANGES, add_to_ranges
from pulseboard.plans import jobs as JB
from pulseboard.sources.topic import read_records_stream
from pulseboard.streaming import jobs as J
from pulseboard.streaming.consumed import consumed_ranges, each_record_once

NAMES = "topic string, partition int, offset bigint"


def plain_ranges(offsets):
    """Ranges of a list of names with repeats."""
    counts, out = Counter(offsets), []
    for topic, part, offset in sorted(counts):
        if out and out[-1][:2] == [topic, part] and out[-1][3] == offset - 1:
            out[-1][3] = offset
            out[-1][4] += counts[topic, part, offset] - 1
        else:
            out.append([topic, part, offset, offset, counts[topic, part, offset] - 1])
    return [tuple(r) for r in out]


@pytest.mark.parametrize("piece", [1_000_000, 7])
def test_ranges_grow_with_the_gaps(spark, piece):
    draw, seen = random.Random(piece), []
    ranges = spark.createDataFrame([], RANGES)
    for _ in range(4):
        batch = [("t", draw.randint(0, 1), draw.choice([draw.randint(0, 60), draw.randint(0, 9)])) for _ in range(40)]
        seen += batch
        found = sorted(tuple(r) for r in add_to_ranges(ranges, spark.createDataFrame(batch, NAMES), piece).collect())
        assert found == plain_ranges(seen)
        ranges = spark.createDataFrame(found, RANGES)


def test_late_copies_are_met_once_across_restarts_and_failures(spark, small_dir, scratch_dir):
    records = pq.read_table(f"{small_dir}/topic_records.parquet")
    os.makedirs(f"{scratch_dir}/src")
    third = records.num_rows // 3
    seen, failed = [], []

    def work(df, batch_id):
        seen.append((batch_id, {tuple(r) for r in df.select("partition", "offset").collect()}, df.count()))
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped on purpose")

    def run():
        (read_records_stream(spark, f"{scratch_dir}/src").writeStream.option("checkpointLocation", f"{scratch_dir}/ck")
         .trigger(availableNow=True).foreachBatch(each_record_once(work, f"{scratch_dir}/ranges")).start().awaitTermination())

    pq.write_table(records.slice(0, 2 * third), f"{scratch_dir}/src/a.parquet")
    run()
    pq.write_table(records.slice(third), f"{scratch_dir}/src/b.parquet")  # its first half landed before
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    run()
    (_, first, n1), (_, attempt, _), (_, second, n2) = seen
    assert attempt == second and not first & second and (len(first), len(second)) == (n1, n2)
    offsets = list(zip(*(records[c].to_pylist() for c in ("topic", "partition", "offset")), strict=True))
    assert first | second == {o[1:] for o in offsets}
    twice = offsets[: 2 * third] + offsets[third:]
    assert sorted(tuple(r) for r in consumed_ranges(spark, f"{scratch_dir}/ranges").collect()) == plain_ranges(twice)


def test_registered_ranges(spark, data_dir):
    found = JB.consumed_offset_ranges(spark, data_dir)
    rows = spark.read.parquet(f"{data_dir}/topic_records.parquet").select("topic", "partition", "offset").collect()
    assert rows_of(found) == sorted(plain_ranges([tuple(r) for r in rows]), key=repr)


def test_ingest_keeps_no_record_names(spark, small_dir, scratch_dir):
    stream = read_records_stream(spark, small_dir, "topic_records.parquet")
    query = J.start_archive_ingest(stream, f"{scratch_dir}/archive", f"{scratch_dir}/quarantine", f"{scratch_dir}/ck")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    archive = spark.read.parquet(f"{scratch_dir}/archive")
    assert archive.count() == archive.select("partition", "offset").distinct().count()
    assert archive.where(F.col("timestamp").isNull()).count() == 0
