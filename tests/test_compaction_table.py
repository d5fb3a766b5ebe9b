"""A registered archive is compacted under its readers. All lines are made up for the tests."""

import os

from pyspark.sql import functions as F
from eventlake.plans import compaction


def _bag(rows):
    return sorted(map(tuple, rows.select("topic", "date", "hour", "value").collect()))


def _folders(rows):
    return {row[0] for row in rows.select(F.regexp_replace("_metadata.file_path", "^file:/*|/[^/]*$", "")).collect()}


def test_only_folders_of_several_files_are_numbered(spark, tmp_path, monkeypatch):
    rows = [("order-events", "2026-03-01", "05", f"file {i % 3}", f"line {i}") for i in range(10)]
    rows += [("user-events", "2026-03-02", "00", f"file {i % 3}", f"line {i}") for i in range(4)]
    numbered, number_lines = [], compaction.number_lines

    def number(lines):
        numbered.extend(row["topic"] for row in lines.collect())
        return number_lines(lines)

    monkeypatch.setattr(compaction, "number_lines", number)
    lines = spark.createDataFrame(rows, "topic string, date string, hour string, file_name string, value string")
    report = compaction.compact(lines, str(tmp_path / "new"), target_lines=4).collect()
    assert numbered == ["order-events"] * 10
    assert sorted((row["topic"], row["lines"], row["files_after"]) for row in report) == [
        ("order-events", 10, 3), ("user-events", 4, 1)]
