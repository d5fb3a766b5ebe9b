"""Reading silver and gold back from their locations with their declared types."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def in_dates(dates: Iterable[dt.date | None]) -> Column:
    """Whether a row's date is one of these, None standing for the NULL date."""
    dates = set(dates)
    date = F.col("date")
    return F.when(date.isNull(), F.lit(None in dates)).otherwise(date.isin([F.lit(d) for d in dates if d]))


def read_layer(spark: SparkSession, path: str, schema: StructType,
               dates: tuple[dt.date | str, dt.date | str] | None = None,
               must_exist: bool = False) -> DataFrame:
    """Read a layer with its declared schema, optionally for an inclusive date range.

    The range becomes a partition filter, so only folders inside it are
    read; rows with a NULL date fall outside every range. A location with
    no data files yet reads as an empty table of the schema, and so does one
    that doesn't exist, unless it must.
    """
    try:
        df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if must_exist or error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    if dates is not None:
        lo, hi = (F.lit(d).cast("date") for d in dates)
        df = df.where(F.col("date").between(lo, hi))
    return df
