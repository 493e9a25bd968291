"""Physical plans: filters reach the scan, only needed columns are read, and
Python runs only where it must (normal forms of distinct values, custom
transports)."""

import re

import pytest

from pulseboard.plans import archive_rankings as AR
from pulseboard.plans import archive_reports as RP
from pulseboard.plans import live_boards as LB
from pulseboard.plans import topic_reports as T


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_window_pushes_filters_and_prunes_columns(spark, small_dir):
    plan = plan_of(AR.top_languages(spark, small_dir))
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(event_date), GreaterThan(timestamp," in plan
    assert "(event_date#" in plan and ">= 2025-02-28)" in plan
    assert "ReadSchema: struct<timestamp:timestamp,language:string,event_date:date>" in plan


def test_counts_read_one_column_with_partial_aggregation(spark, small_dir):
    plan = plan_of(RP.count_by_language(spark, small_dir))
    assert "ReadSchema: struct<language:string>" in plan
    assert "partial_count" in plan


def test_top_k_uses_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in plan_of(AR.leaderboards(spark, small_dir))


def test_date_range_scan_filters_dates(spark, small_dir):
    plan = plan_of(RP.scan_archive_range(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,2025-02-10), LessThanOrEqual" in plan


def test_parse_runs_once_per_record(spark, small_dir):
    # The JSON parse may appear in one projection only, never inside filters.
    plan = T.leaderboards_from_topic(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_live_boards_broadcast_the_schedule(spark, small_dir):
    plan = plan_of(LB.archive_boards(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_duplicate_values_shuffle_digests_only(spark, small_dir):
    plan = T.duplicate_payloads(spark, small_dir)._jdf.queryExecution()
    text = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(plan, "formatted")
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", text)
    assert shuffled and not any(re.search(r"\bvalue#", columns) for columns in shuffled)
