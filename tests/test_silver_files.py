"""Silver files: looked up by key, upgraded in place, kept when empty. All events are made up for the tests."""

import glob
import os
import subprocess
import sys

from pyspark.sql.types import StringType

from eventlake import jobs, schemas
from eventlake.operators.silver import silver_events
from eventlake.plans import lake
from eventlake.sinks.layers import register_table


def _lines(spark, count, more=""):
    rows = [(schemas.ORDERS, f'{{"event_time": "2026-03-{1 + i % 20:02}T05:00:00Z", "order_id": "{kind}{i}"{more}}}')
            for i in range(count) for kind in "AZ"]
    return spark.createDataFrame(rows, "topic string, value string")


def _files(root):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def _rows_read(rows):
    """Rows that the scan behind a collected result took from its files."""
    found = rows._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numOutputRows").get()
    return found.value()


def test_a_lookup_skips_files_without_the_order(spark, tmp_path):
    lines = _lines(spark, 200)
    for name, keys in (("plain", ()), ("filtered", ("order_id",))):
        lake.write_silver(lines, f"{tmp_path}/{name}", lookup_keys=keys)
    # Every file has ids from A to Z, so that its statistics rule nothing out.
    for name, most in (("plain", 400), ("filtered", 100)):
        found = lake.find_rows(spark, f"{tmp_path}/{name}", "order_id", ["M7", "Z33", "Z33"])
        rows = found.collect()
        assert [row["order_id"] for row in rows] == ["Z33"]
        assert 0 < _rows_read(found) <= most and (name == "filtered" or _rows_read(found) > 100)


def test_new_fields_join_a_table_in_place(spark, tmp_path):
    old, new = _lines(spark, 5, ', "coupon_code": "early"'), _lines(spark, 3, ', "coupon_code": "C"')
    lake.write_silver(old, str(tmp_path))
    register_table(spark, "upgraded_silver", lake.layer_path(str(tmp_path), lake.SILVER), schemas.SILVER, lake.SILVER_PARTITIONS)
    before = _files(tmp_path)
    lake.append_silver(new, str(tmp_path), [("coupon_code", StringType())], "upgraded_silver")
    assert before.items() <= _files(tmp_path).items()
    for table in (spark.table("upgraded_silver"), lake.read_silver(spark, str(tmp_path), extra_fields=[("coupon_code", StringType())])):
        assert sorted(str(row["coupon_code"]) for row in table.collect()) == ["C"] * 6 + ["None"] * 10
    wanted = sorted(map(str, silver_events(old.union(new)).collect()))
    assert sorted(map(str, lake.read_silver(spark, str(tmp_path)).collect())) == wanted


def test_tables_without_rows_exist(spark, tmp_path):
    lines = _lines(spark, 2)
    lake.build_lake(lines.limit(0), str(tmp_path))
    lake.build_lake(lines, str(tmp_path), mode="create")
    assert lake.layer_rows(spark, str(tmp_path)).count() == 0
    os.makedirs(f"{tmp_path}/other/{lake.SILVER}")  # a folder alone is no table
    lake.build_lake(lines, f"{tmp_path}/other", mode="create")
    assert lake.read_silver(spark, f"{tmp_path}/other").count() == 4


def test_write_times_are_exact_in_any_zone(spark):
    rows = spark.sql("SELECT timestamp_micros(m) AS written_at FROM VALUES (1772900000000000), (1772900000000003) AS t(m)")
    assert jobs.midpoint_written_at(rows).microsecond == 1
    script = """
from pyspark.sql import SparkSession, functions as F
from eventlake import jobs
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.sql("SELECT timestamp_micros(m) AS written_at FROM VALUES (1772900000000000), (1773000000000000) AS t(m)")
print(rows.select(F.unix_micros(F.lit(jobs.midpoint_written_at(rows)))).first()[0])
"""  # summer time begins between the two in New York
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, env={**os.environ, "TZ": "America/New_York"})
    assert done.stdout.strip() == "1772950000000000", done.stderr[-2000:]
