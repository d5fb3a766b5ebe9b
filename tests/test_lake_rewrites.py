"""Repeated writes of a lake leave neither old nor missing rows. All events are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from eventlake import schemas
from eventlake.functions import is_object, parse
from eventlake.plans import lake

DAY = dt.date(2026, 3, 1)


def _lines(spark, *times):
    return spark.createDataFrame(
        [("order-events", f'{{"event_id":"e{i}","event_time":"{time}","order_amount":5.5}}') for i, time in enumerate(times)],
        "topic string, value string")


def _rows(spark, root):
    return {(r["layer"], str(r["date"]), r["hour"]): r["rows"] for r in lake.layer_rows(spark, root).collect()
            if r["layer"] in (lake.SILVER, "orders_daily_summary")}


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' {"a":1} ', True), ('{"a":1,"a":2}', True), ("{}", True),
    ('{"a":1} trailing', False), ('{"a":1}{"b":2}', False), ('{"a":1}}', False), ('{"a":1}]', False),
    ('{"a":1},{"b":2}', False), ('{"a":1},"b":2', False), ("{'a':1}", False), ("[1]", False), ("", False), (None, False),
])
def test_only_one_whole_object_counts(spark, text, whole):
    rows = spark.createDataFrame([(text,)], "value string")
    assert rows.select(is_object("value")).first()[0] is whole


def test_last_of_repeated_keys_wins(spark):
    row = spark.createDataFrame([('{"a":1,"a":2}',)], "value string").select(parse("value").cast("string")).first()
    assert row[0] == '{"a":2}'


def test_overwrite_replaces_all_dates_under_any_setting(spark, tmp_path):
    root = str(tmp_path / "lake")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        lake.build_lake(_lines(spark, "2026-03-01T10:00:00Z", "2026-03-02T10:00:00Z"), root)
        lake.build_lake(_lines(spark, "2026-03-02T11:00:00Z"), root)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert _rows(spark, root) == {(lake.SILVER, "2026-03-02", 11): 1, ("orders_daily_summary", "2026-03-02", None): 1}


def test_refresh_empties_hours_and_dates_without_rows(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake.build_lake(_lines(spark, "2026-03-01T10:00:00Z", "2026-03-01T11:00:00Z", "2026-03-02T10:00:00Z"), root)
    lake.refresh(_lines(spark, "2026-03-01T11:30:00Z"), root, [DAY])
    assert _rows(spark, root) == {
        (lake.SILVER, "2026-03-01", 11): 1, (lake.SILVER, "2026-03-02", 10): 1,
        ("orders_daily_summary", "2026-03-01", None): 1, ("orders_daily_summary", "2026-03-02", None): 1}
    lake.refresh(_lines(spark, "2026-03-05T11:30:00Z"), root, [DAY])
    assert {date for _, date, _ in _rows(spark, root)} == {"2026-03-02"}


def test_gold_survives_missing_silver(spark, tmp_path):
    root = tmp_path / "lake"
    lake.build_lake(_lines(spark, "2026-03-01T10:00:00Z"), str(root))
    (root / lake.SILVER).rename(root / "elsewhere")
    with pytest.raises(AnalysisException):
        lake.write_gold(spark, str(root))
    assert (("orders_daily_summary", "2026-03-01", None)) in _rows(spark, str(root))


def test_registered_table_follows_a_new_location(spark, tmp_path):
    for name, times in (("a", ["2026-03-01T10:00:00Z"]), ("b", ["2026-03-02T10:00:00Z", "2026-03-02T11:00:00Z"])):
        lake.build_lake(_lines(spark, *times), str(tmp_path / name), database="moved_lake")
    try:
        assert spark.table(f"moved_lake.{lake.SILVER}").count() == 2
    finally:
        spark.sql("DROP DATABASE moved_lake CASCADE")
