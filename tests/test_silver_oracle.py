"""Silver against DuckDB statements over the same raw tables."""

import os

import pytest

from eventlake import jobs
from eventlake.operators.silver import SILVER_EVENTS_SQL

from helpers import assert_same_bag

CASES = [
    (jobs.silver_events, SILVER_EVENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb(spark, data_dir, scale, job, sql):
    tables_dir = os.path.join(data_dir, scale)
    assert_same_bag(job(spark, tables_dir), sql, tables_dir)
