"""Physical plans: filters reach the scan, reads are pruned, no Python runs per row."""

import os
import tempfile

import pytest

from eventlake import jobs
from eventlake.plans import lake
from eventlake.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "silver_events", "orders_daily_summary", "payment_daily_summary", "user_daily_activity_summary",
    "revenue_trend", "ingest_audit", "duplicate_events", "partition_route", "event_time_keys",
    "late_event_routing", "schema_discovery", "bronze_misfiled_lines", "restamp_events",
])
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_topic_filter_reaches_scan_and_reads_two_columns(spark, small_dir):
    plan = _plan(jobs.orders_daily_summary(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(topic,order-events)" in scan
    assert "ReadSchema: struct<topic:string,value:string>" in scan


def test_written_at_filter_reaches_scan(spark, small_dir):
    plan = _plan(jobs.refresh_dates(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThan(written_at" in scan


def test_date_range_prunes_partitions(spark, small_dir):
    root = tempfile.mkdtemp(prefix="plan-")
    lake.write_silver(tables.bronze_lines(spark, small_dir), root)
    plan = _plan(lake.read_silver(spark, root, ("2026-03-10", "2026-03-12")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PartitionFilters: [isnotnull(date" in scan and "2026-03-10" in scan


def test_gold_is_partial_then_final(spark, small_dir):
    plan = _plan(jobs.orders_daily_summary(spark, small_dir))
    assert "partial_count" in plan and plan.count("Exchange hashpartitioning") == 1


def test_archive_rows_parse_once_after_range_exchange(spark, small_dir):
    from eventlake.streaming.ingest import archive_rows
    plan = _plan(archive_rows(tables.topic_messages(spark, small_dir)))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange rangepartitioning" in line)
    parses = [i for i, line in enumerate(lines) if "parseJson" in line]
    # Plan text lists parents first: the parse must sit above (before) the exchange.
    assert parses and all(i < exchange for i in parses)
    assert not any("parseJson" in line for line in lines[exchange:])
