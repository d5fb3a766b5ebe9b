"""Writing silver and gold as partitioned Parquet, and registering them as tables.

Three write modes:

- 'overwrite' replaces whatever the location held;
- 'create' writes only when no table was built at the location, so a retry
  of a finished build changes nothing, even if the table has no rows;
- 'refresh' replaces only the partitions present in the new rows (dynamic
  partition overwrite), leaving every other partition's files untouched.

Rows are rebalanced on the partition columns before writing: adaptive
execution then splits a hot partition over several tasks and merges small
ones, so each folder gets a few well-sized files instead of one task per
folder or one file per task and folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

MODES = ("overwrite", "create", "refresh")
# Written once a table is complete. Readers skip it, and an overwrite removes it with the rows.
BUILT = "_built"


def has_data(spark: SparkSession, path: str, suffix: str = "*.parquet") -> bool:
    """Whether a location holds at least one data file (searched recursively)."""
    try:
        files = (spark.read.format("binaryFile")
                 .option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", suffix)
                 .load(path)
                 .select("path"))
        return bool(files.limit(1).count())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def is_built(spark: SparkSession, path: str) -> bool:
    """Whether `write_layer` finished a table at this location, with rows or without."""
    try:
        return bool(spark.read.text(f"{path}/{BUILT}").count())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_layer(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite",
                cluster_by: Sequence[str] = (), bloom_filters: Sequence[str] = ()) -> bool:
    """Write a layer as Parquet partitioned by `partition_cols`.

    `cluster_by` sorts rows within each file (e.g. by topic) so Parquet
    min/max statistics let readers skip row groups, and columns named in
    `bloom_filters` let them skip those without a wanted value. Returns whether
    anything was written (False only in 'create' mode where a table exists).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    spark = df.sparkSession
    if mode == "create" and is_built(spark, path):
        return False
    out = df.hint("rebalance", *partition_cols)
    if cluster_by:
        out = out.sortWithinPartitions(*partition_cols, *cluster_by)
    replaces = "dynamic" if mode == "refresh" else "static"  # whatever the session's setting
    writer = out.write.mode("overwrite").partitionBy(*partition_cols).option("partitionOverwriteMode", replaces)
    if bloom_filters:  # as large as each file's own values need
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for name in bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    writer.parquet(path)
    spark.range(1).selectExpr("'complete'").coalesce(1).write.mode("overwrite").text(f"{path}/{BUILT}")
    return True


def refresh_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], within: Column,
                       cluster_by: Sequence[str] = ()) -> None:
    """Replace all partitions that a condition selects by those of the new rows.

    A dynamic overwrite keeps partitions that no longer have rows. Their old
    files are still there afterwards, which tells them, and they are emptied.
    """
    spark = df.sparkSession

    def files() -> set[str]:
        if not has_data(spark, path):
            return set()
        there = spark.read.schema(df.schema).parquet(path).where(within)
        return {row[0] for row in there.select("_metadata.file_path").distinct().collect()}

    old = files()
    write_layer(df, path, partition_cols, "refresh", cluster_by)
    empty = spark.createDataFrame([], df.drop(*partition_cols).schema)
    # A small job each, which would spend most of their time waiting in turn.
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda folder: empty.write.mode("overwrite").parquet(folder),
                      {file.rpartition("/")[0] for file in old & files()}))


def register_table(spark: SparkSession, name: str, path: str, schema: StructType,
                   partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Register an external table over `path` and pick up new partitions.

    `fmt` is the files' format: 'parquet' for silver and gold, 'text' for
    the bronze archive. An external table of that name is registered anew, so
    it reads this location and only partitions that exist; its files stay.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table with data of its own")
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} "
              f"PARTITIONED BY ({parts}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
