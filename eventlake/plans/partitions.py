"""Listing the partitions of the bronze and silver layers with their row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_partitions(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per partition: layer, topic, date, hour (as text) and rows.

    Bronze partitions are (topic, date, hour) folder labels as stored;
    silver partitions are (date, hour), the NULL pair being one partition,
    with topic NULL, the date as yyyy-MM-dd and the hour unpadded.
    """
    b = bronze.groupBy("topic", "date", "hour").agg(F.count(F.lit(1)).alias("rows"))
    s = silver.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("rows"))
    return (b.select(F.lit("bronze").alias("layer"), "topic", "date", "hour", "rows")
            .unionByName(s.select(F.lit("silver").alias("layer"), F.lit(None).cast("string").alias("topic"),
                                  F.col("date").cast("string").alias("date"),
                                  F.col("hour").cast("string").alias("hour"), "rows")))


def _partitions_sql() -> str:
    from eventlake.operators.silver import SILVER_EVENTS_SQL
    return f"""
SELECT 'bronze' AS layer, topic, date, hour, CAST(count(*) AS BIGINT) AS rows
FROM bronze_lines GROUP BY ALL
UNION ALL
SELECT 'silver', CAST(NULL AS VARCHAR), CAST(date AS VARCHAR), CAST(hour AS VARCHAR),
  CAST(count(*) AS BIGINT)
FROM ({SILVER_EVENTS_SQL}) GROUP BY date, hour
"""


# DuckDB statement over a `bronze_lines` view listing bronze and silver partitions.
PARTITIONS_SQL = _partitions_sql()
