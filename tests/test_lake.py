"""Lake build, create mode, refresh of late dates, compaction and layer scans."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.plans import lake
from eventlake.plans.compaction import compact
from eventlake.sources import tables


def _bag(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return tables.bronze_lines(spark, small_dir)


@pytest.fixture(scope="module")
def cutoff(lines):
    row = lines.agg(F.min("written_at").alias("lo"), F.max("written_at").alias("hi")).first()
    return row.lo + (row.hi - row.lo) / 2


def _root():
    return tempfile.mkdtemp(prefix="lake-")


def _files(root, layer):
    out = {}
    for d, _, names in os.walk(os.path.join(root, layer)):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.path.getmtime(p)
    return out


def test_refresh_equals_full_build_and_is_idempotent(spark, lines, cutoff):
    full = _root()
    lake.build_lake(lines, full)
    root = _root()
    lake.build_lake(lines.where(F.col("written_at") <= F.lit(cutoff)), root)
    dates = [r.date for r in lake.refresh_dates(lines, cutoff).collect()]
    assert dates
    folders = [f"date={d}/" if d is not None else "date=__HIVE_DEFAULT_PARTITION__/" for d in dates]
    untouched = {p: t for p, t in _files(root, "silver_events").items()
                 if not any(f in p for f in folders)}
    assert untouched
    lake.refresh(lines, root, dates)
    assert _bag(lake.layer_rows(spark, root)) == _bag(lake.layer_rows(spark, full))
    after = _files(root, "silver_events")
    assert all(after.get(p) == t for p, t in untouched.items())
    lake.refresh(lines, root, dates)
    assert _bag(lake.layer_rows(spark, root)) == _bag(lake.layer_rows(spark, full))


def test_create_mode_changes_nothing_and_fills_missing(spark, lines, cutoff):
    root = _root()
    early = lines.where(F.col("written_at") <= F.lit(cutoff))
    lake.build_lake(early, root)
    before = _bag(lake.layer_rows(spark, root))
    files = _files(root, "silver_events")
    lake.build_lake(lines, root, "create")
    assert _bag(lake.layer_rows(spark, root)) == before
    assert _files(root, "silver_events") == files

    partial = _root()
    lake.write_silver(early, partial)
    lake.build_lake(lines, partial, "create")
    gold_from_early = _root()
    lake.build_lake(early, gold_from_early)
    assert _bag(lake.layer_rows(spark, partial)) == _bag(lake.layer_rows(spark, gold_from_early))


def test_layer_scan_range_and_empty_location(spark, lines):
    root = _root()
    lake.write_silver(lines, root)
    rng = lake.read_silver(spark, root, ("2026-03-10", "2026-03-12"))
    assert rng.schema == schemas.SILVER
    got = {r.date for r in rng.select("date").distinct().collect()}
    assert got and all(dt.date(2026, 3, 10) <= d <= dt.date(2026, 3, 12) for d in got)
    assert lake.read_silver(spark, root).count() == lake.silver_events(lines).count()
    empty = lake.read_silver(spark, _root(), ("2026-03-10", "2026-03-12"))
    assert empty.count() == 0 and empty.schema == schemas.SILVER


def test_create_mode_treats_empty_folder_as_missing(spark, lines):
    from eventlake.sinks.layers import has_data, write_layer
    from eventlake.operators.silver import silver_events
    root = _root()
    path = os.path.join(root, "silver_events")
    os.makedirs(path)
    assert not has_data(spark, path)
    assert write_layer(silver_events(lines), path, ("date", "hour"), "create")
    assert has_data(spark, path)
    assert not write_layer(silver_events(lines), path, ("date", "hour"), "create")


def test_nothing_new_means_nothing_to_refresh(spark, lines):
    latest = lines.agg(F.max("written_at").alias("t")).first().t
    assert lake.refresh_dates(lines, latest).count() == 0
    root = _root()
    lake.build_lake(lines, root)
    files = _files(root, "silver_events")
    lake.refresh(lines, root, [])
    assert _files(root, "silver_events") == files
