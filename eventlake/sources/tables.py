"""Readers for the raw input tables stored as Parquet.

Each reader takes the folder that holds the tables and applies the declared
schema, so column types never depend on what a file happens to infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas

SCAN_PARTITIONS = "eventlake.scan.partitions"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal rows to as many partitions as the session's `eventlake.scan.partitions` says.

    Spark reads a row group in one task, so a table stored as a few large ones
    is parsed by few tasks. Where that is so, set this to the number of cores.
    Unset, as it should be for large tables, rows stay where the scan puts them.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived JSON lines with their folder labels, file name and write time."""
    return spread(read_table(spark, tables_dir, "bronze_lines", schemas.BRONZE_LINES))


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages as read from the topics, keyed by (topic, msg_partition, msg_offset)."""
    return spread(read_table(spark, tables_dir, "topic_messages", schemas.TOPIC_MESSAGES))


def outage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines of a second archiver, which lost some messages."""
    return read_table(spark, tables_dir, "outage_lines", schemas.BRONZE_LINES)


def topic_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared event fields per topic and schema version."""
    return read_table(spark, tables_dir, "topic_schemas", schemas.TOPIC_SCHEMAS)
