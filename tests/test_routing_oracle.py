"""Routing and audit queries against DuckDB statements over the same raw tables."""

import os

import pytest

from eventlake import jobs
from eventlake.operators.audit import (
    BRONZE_SILVER_RECONCILIATION_SQL,
    DUPLICATE_EVENTS_SQL,
    INGEST_AUDIT_SQL,
)
from eventlake.operators.routing import (
    BRONZE_MISFILED_LINES_SQL,
    EVENT_TIME_KEYS_SQL,
    LATE_EVENT_ROUTING_SQL,
    PARTITION_ROUTE_SQL,
)

from helpers import assert_same_bag

CASES = [
    (jobs.partition_route, PARTITION_ROUTE_SQL),
    (jobs.event_time_keys, EVENT_TIME_KEYS_SQL),
    (jobs.bronze_misfiled_lines, BRONZE_MISFILED_LINES_SQL),
    (jobs.late_event_routing, LATE_EVENT_ROUTING_SQL),
    (jobs.ingest_audit, INGEST_AUDIT_SQL),
    (jobs.bronze_silver_reconciliation, BRONZE_SILVER_RECONCILIATION_SQL),
    (jobs.duplicate_events, DUPLICATE_EVENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb(spark, data_dir, scale, job, sql):
    tables_dir = os.path.join(data_dir, scale)
    assert_same_bag(job(spark, tables_dir), sql, tables_dir)
