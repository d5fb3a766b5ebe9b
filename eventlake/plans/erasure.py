"""Erasing users from the archive and from every table built on it.

An erased line is one that names a user anywhere in its text. Only archive files
with such lines are rewritten: each is replaced under its own name by a copy
without them, so all other files keep their bytes. Silver is recomputed for the
date and hour partitions that lose events, gold for their dates.

The tables come first. If the job fails part way, the archive still holds the
lines that tell the next run what is left to do.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import utc_date, utc_hour
from eventlake.operators.routing import with_instant
from eventlake.operators.silver import silver_events
from eventlake.plans import lake
from eventlake.session import run_folder, written
from eventlake.sinks.layers import refresh_partitions
from eventlake.sources.bronze import read_bronze
from eventlake.sources.layers import read_layer

EPOCH = dt.date(1970, 1, 1)
UNDATED = -2**31  # earlier than the hour of any date


def names_user(text: Column, user_ids: Sequence[str]) -> Column:
    """Whether one of the ids stands in a text, in any case, with no letter or digit beside it."""
    ids = "|".join(re.escape(user_id) for user_id in user_ids)
    # The pattern is slow, so it only sees texts that hold the longest part of an id without letters.
    parts = {max(re.split("[A-Za-z]+", user_id), key=len) for user_id in user_ids}
    return reduce(or_, map(text.contains, parts)) & text.rlike(f"(?i)(?<![A-Za-z0-9])(?:{ids})(?![A-Za-z0-9])")


def _in_partitions(partitions: Sequence[Row]) -> Column:
    """Whether a silver row lies in one of these (date, hour) partitions.

    One number stands for both, so that a row's event time is parsed once and not for every date.
    """
    hours = [(row["date"] - EPOCH).days * 24 + row["hour"] if row["date"] else UNDATED for row in partitions]
    return F.coalesce(F.unix_date("date") * 24 + F.col("hour"), F.lit(UNDATED)).isin(hours)


def erase_users(spark: SparkSession, archive: str, root: str, user_ids: Sequence[str]) -> int:
    """Remove all lines that name the users from an archive, and their events from the lake at `root`.

    Returns the number of archive files that were rewritten, 0 if there was nothing
    to erase.
    """
    if not user_ids or not all(user_ids):
        raise ValueError("user_ids must name users")
    lines = read_bronze(spark, archive)
    erased = names_user(F.col("value"), user_ids)
    instant = F.col("_instant")
    places = written(with_instant(lines.where(erased), F.col("value")).select(
        "file_path", "_is_object", utc_date(instant).alias("date"), utc_hour(instant).alias("hour")).distinct(),
        "places-of-users")
    partitions = places.where("_is_object").select("date", "hour").distinct().collect()
    if partitions:
        within = _in_partitions(partitions)
        refresh_partitions(silver_events(lines.where(~erased)).where(within), lake.layer_path(root, lake.SILVER),
                           lake.SILVER_PARTITIONS, within, cluster_by=("topic",))
        lake.write_gold(spark, root, "refresh", list({row["date"] for row in partitions}))
    return _rewrite_files(spark, archive, places.select("file_path").distinct(), ~erased)


def _rewrite_files(spark: SparkSession, archive: str, files: DataFrame, keep: Column) -> int:
    """Replace each of the files by a copy that holds only the lines to keep, in their order."""
    staging = run_folder(spark, "rewritten-files")
    files = files.withColumn("file", F.sha2("file_path", 256))
    lines = spark.read.schema(schemas.BRONZE_FOLDER).text(archive).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    (lines.where(keep).join(files, "file_path")
     .repartition("file").sortWithinPartitions("file", "block", "line")
     .select("value", "file").write.partitionBy("file").text(staging))

    # Only names reach the driver, those of a thousand files at a time.
    jvm, configuration = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    folder = path(staging)
    system = folder.getFileSystem(configuration)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), configuration)
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE

    def put_back(row: Row) -> None:
        old = path(jvm.java.net.URI(row["file_path"]))
        parts = system.globStatus(path(f"{staging}/file={row['file']}/part-*"))
        if parts:
            context.rename(parts[0].getPath(), old, replace)
        else:  # no line is left
            old.getFileSystem(configuration).create(old, True).close()

    count, rows = 0, files.toLocalIterator()
    # A file system takes its time over each file, but takes many at once.
    with ThreadPoolExecutor(max_workers=16) as pool:
        while batch := list(islice(rows, 1000)):
            count += len(list(pool.map(put_back, batch)))
    return count


def rows_per_date(spark: SparkSession, archive: str, root: str) -> DataFrame:
    """Rows of the archive and of each table of the lake, as (layer, date, rows) with the date as text."""
    tables = {"bronze_lines": read_bronze(spark, archive), lake.SILVER: lake.read_silver(spark, root)} | {
        name: read_layer(spark, lake.layer_path(root, name), schema) for name, schema in schemas.GOLD_TABLES.items()}
    counts = (rows.groupBy(F.col("date").cast("string").alias("date")).agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("layer"), "date", "rows") for name, rows in tables.items())
    return reduce(DataFrame.unionByName, counts)
