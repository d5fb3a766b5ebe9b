"""Building and refreshing the lake: bronze lines to silver to the three gold tables.

A lake lives under one root folder:

    <root>/silver_events/date=…/hour=…/part-*.parquet
    <root>/orders_daily_summary/date=…/part-*.parquet
    <root>/payment_daily_summary/date=…/part-*.parquet
    <root>/user_daily_activity_summary/date=…/part-*.parquet

Gold is always computed from silver as written, read back from its
location, so the two layers cannot disagree; one small daily rollup of
silver feeds all three gold tables. A refresh recomputes whole
dates (the NULL date being one more date) and replaces only their
partitions, so repeating it changes nothing and other dates keep their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from eventlake import schemas
from eventlake.session import shared_root
from eventlake.operators import gold as gold_ops
from eventlake.operators.silver import bad_time_events, silver_events
from eventlake.sinks.layers import is_built, refresh_partitions, register_table, write_layer
from eventlake.sources.layers import in_dates, read_layer

SILVER = "silver_events"
UNKNOWN = "unknown"  # the folder of events without a valid time
SILVER_PARTITIONS = ("date", "hour")
GOLD_PARTITIONS = ("date",)


def layer_path(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}"


class BadEventTime(ValueError):
    """A strict build met an event whose time names no instant."""


def write_silver(lines: DataFrame, root: str, mode: str = "overwrite", strict: bool = False,
                 lookup_keys: Sequence[str] = ()) -> bool:
    """Materialise silver from raw lines at <root>/silver_events, by date and hour.

    A `strict` build raises BadEventTime if any event has an event_time that is
    no valid instant. It looks before it writes, so the table stays as it was.
    Files get a Bloom filter for each of the `lookup_keys`, so that `find_rows` can skip most of them.
    """
    if strict:
        bad = bad_time_events(lines.select("topic", "value")).first()
        if bad:
            raise BadEventTime(f"event on {bad.topic} without a valid event_time: {bad.value[:200]}")
    return write_layer(silver_events(lines), layer_path(root, SILVER), SILVER_PARTITIONS, mode,
                       cluster_by=("topic",), bloom_filters=lookup_keys)


def append_silver(lines: DataFrame, root: str, extra_fields: Sequence[tuple[str, DataType]],
                  table: str | None = None) -> None:
    """Add rows to silver that carry fields which its earlier rows don't have.

    Files already written stay as they are. With `table`, the registered table gains
    the columns that it lacks, and queries that don't name them keep working.
    """
    spark, path = lines.sparkSession, layer_path(root, SILVER)
    (silver_events(lines, extra_fields).hint("rebalance", *SILVER_PARTITIONS).write.mode("append")
     .partitionBy(*SILVER_PARTITIONS).parquet(path))
    if table:
        known = spark.table(table).columns
        new = ", ".join(f"{name} {kind.simpleString()}" for name, kind in extra_fields if name not in known)
        if new:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new})")
        spark.catalog.recoverPartitions(table)


def find_rows(spark: SparkSession, root: str, key: str, values: Sequence[str]) -> DataFrame:
    """The silver rows that have one of the values in a column.

    Row groups whose statistics or Bloom filter rule the values out are skipped; see
    `lookup_keys` of `write_silver`.
    """
    return read_silver(spark, root).where(F.col(key).isin(list(values)))


def read_silver(spark: SparkSession, root: str, dates=None,
                extra_fields: Sequence[tuple[str, DataType]] = ()) -> DataFrame:
    """Silver with its declared columns, and those of `extra_fields`, NULL in files without them."""
    return read_layer(spark, layer_path(root, SILVER), schemas.silver_with(extra_fields), dates)


def write_gold(spark: SparkSession, root: str, mode: str = "overwrite",
               dates: Sequence[dt.date | None] | None = None) -> dict[str, bool]:
    """Compute the gold tables from the silver at `root` and write each by date.

    With `dates`, only those dates are recomputed and replaced ('refresh').
    Without a silver layer it fails, and gold stays as it is. In 'create' mode
    silver is only read if a gold table is missing.
    """
    if mode == "create" and all(is_built(spark, layer_path(root, name)) for name in schemas.GOLD_TABLES):
        return dict.fromkeys(schemas.GOLD_TABLES, False)
    silver = read_layer(spark, layer_path(root, SILVER), schemas.SILVER, must_exist=True)
    if dates is not None:
        silver = silver.where(in_dates(dates))
    # One scan of silver feeds all three tables: the rollup is small and is
    # materialised once in the shared checkpoint folder.
    shared_root(spark)
    tables = gold_ops.gold_from_rollup(gold_ops.daily_rollup(silver).checkpoint())
    if dates is not None:
        for name, df in tables.items():
            refresh_partitions(df, layer_path(root, name), GOLD_PARTITIONS, in_dates(dates))
        return dict.fromkeys(tables, True)
    return {name: write_layer(df, layer_path(root, name), GOLD_PARTITIONS, mode)
            for name, df in tables.items()}


def register_lake(spark: SparkSession, root: str, database: str) -> None:
    """Register the four tables of a lake in `database`, new partitions included."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    register_table(spark, f"{database}.{SILVER}", layer_path(root, SILVER), schemas.SILVER,
                   SILVER_PARTITIONS)
    for name, schema in schemas.GOLD_TABLES.items():
        register_table(spark, f"{database}.{name}", layer_path(root, name), schema, GOLD_PARTITIONS)


def build_lake(lines: DataFrame, root: str, mode: str = "overwrite",
               database: str | None = None) -> None:
    """Build silver and the three gold tables from raw lines.

    'overwrite' replaces all four tables. 'create' leaves every table that
    a build made untouched, even one without rows, and builds only the missing ones (a gold
    table from the silver that exists).
    """
    spark = lines.sparkSession
    write_silver(lines, root, mode)
    write_gold(spark, root, mode)
    if database:
        register_lake(spark, root, database)


def refresh(lines: DataFrame, root: str, dates: Iterable[dt.date | None],
            database: str | None = None, filed_by_event_time: bool = False) -> None:
    """Recompute silver and gold for the given dates from all raw lines.

    Only the partitions of those dates are replaced (None stands for the
    NULL date). Late events are included because every line is re-read. On an
    archive `filed_by_event_time`, as the ingest and the re-filing write it, the
    folders of those dates hold all their lines, so only they are read.
    """
    dates = list(dates)
    if not dates:
        return
    spark = lines.sparkSession
    if filed_by_event_time:
        lines = lines.where(F.col("date").isin([str(d) if d else UNKNOWN for d in dates]))
    fresh = silver_events(lines).where(in_dates(dates))
    refresh_partitions(fresh, layer_path(root, SILVER), SILVER_PARTITIONS, in_dates(dates), cluster_by=("topic",))
    write_gold(spark, root, "refresh", dates)
    if database:
        register_lake(spark, root, database)


def refresh_dates(lines: DataFrame, since: dt.datetime) -> DataFrame:
    """Event dates touched by raw lines written after `since` (the last build).

    Each such line that gives a silver row contributes that row's own date
    (NULL included); the filter on written_at reaches the Parquet scan.
    """
    newer = lines.where(F.col("written_at") > F.lit(since))
    return silver_events(newer).select("date").distinct()


def layer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows per written partition of each table of a lake.

    Silver reports (date, hour); gold tables report date with NULL hour.
    Partitions without rows do not appear.
    """
    silver = (read_silver(spark, root).groupBy("date", "hour").count()
              .select(F.lit(SILVER).alias("layer"), "date", "hour", F.col("count").alias("rows")))
    out = silver
    for name, schema in schemas.GOLD_TABLES.items():
        gold = (read_layer(spark, layer_path(root, name), schema).groupBy("date").count()
                .select(F.lit(name).alias("layer"), "date", F.lit(None).cast("int").alias("hour"),
                        F.col("count").alias("rows")))
        out = out.unionByName(gold)
    return out


def gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table and date of the gold tables of a lake (NULL date included)."""
    return layer_rows(spark, root).where(F.col("layer") != SILVER).select("layer", "date", "rows")
