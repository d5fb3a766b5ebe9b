"""Compacting the archive: many small files per folder into a few large ones.

Lines are numbered within their folder without sending a folder to one
task: lines are dealt to sub-groups of their folder by a content hash and
counted per sub-group, a running sum over those small counts gives each
sub-group its first position, and each line's position is that offset plus
its rank inside its sub-group. Position divided by
the target gives the line's new file, so a folder of n lines becomes exactly
ceil(n / target) files, and a folder holding a third of the archive is
still spread over as many tasks as it has files. Folders that fit in one file
need no numbers, so their lines are shuffled only once, to be written.

The compacted lines are written to a new root. For an archive registered as a
table, `compact_table` then points the table's partitions there, one catalog
change each, so a query sees a folder's old files or its new ones and every line
once. The old folders are removed last.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.session import remove_own, written
from eventlake.sinks.bronze import BRONZE_PARTITIONS
from eventlake.sinks.layers import has_data
from eventlake.sources.bronze import read_bronze

FOLDER = list(BRONZE_PARTITIONS)


ROWS_PER_SPLIT = 1_000_000


def number_lines(lines: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Add `pos`, a 0-based position of each line within its folder.

    Lines are dealt to sub-groups of their folder by a hash of their content,
    one for each `rows_per_split` lines of that folder, ranked inside the split,
    and offset by the line counts of the folder's earlier splits. Split and rank
    depend only on the rows, so every re-execution numbers the same way;
    identical lines are interchangeable, so their relative order does not matter.
    """
    splits = lines.groupBy(*FOLDER).agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_split)).alias("_splits"))
    tagged = lines.join(splits, FOLDER).withColumn(
        "_split", F.pmod(F.xxhash64("file_name", "value"), F.col("_splits"))).drop("_splits")
    split_key = FOLDER + ["_split"]
    ranked = tagged.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy(*split_key).orderBy("file_name", "value")) - 1)
    counts = tagged.groupBy(*split_key).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*FOLDER).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*split_key, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = ranked.join(offsets, split_key)
    return joined.withColumn("pos", F.col("_offset") + F.col("_rank")).drop("_split", "_rank", "_offset")


def compact(lines: DataFrame, target_root: str, target_lines: int) -> DataFrame:
    """Rewrite archive lines (topic, date, hour, file_name, value) into target_root.

    Returns per folder: lines, files_before (distinct source files) and
    files_after (files written), with files_after = ceil(lines / target_lines).
    A target that already holds lines is refused, since they would be doubled.
    """
    if target_lines < 1:
        raise ValueError("target_lines must be at least 1")
    if has_data(lines.sparkSession, target_root, "*.txt"):
        raise ValueError(f"{target_root} already holds an archive")
    before = written(lines.groupBy(*FOLDER).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files_before")), "folder-sizes")
    large = before.where(F.col("lines") > target_lines)
    small = before.where(F.col("lines") <= target_lines)
    whole = lines.join(small, FOLDER, "left_semi").select(*FOLDER, "value", F.lit(0).cast("bigint").alias("_file"))
    numbered = number_lines(lines.join(large, FOLDER, "left_semi").select(*FOLDER, "file_name", "value"))
    cut = numbered.select(*FOLDER, "value", F.floor(F.col("pos") / F.lit(target_lines)).alias("_file"))
    (whole.unionByName(cut).repartition(*FOLDER, "_file")
     .select("value", *FOLDER)
     .write.mode("append")
     .option("maxRecordsPerFile", int(target_lines))
     .partitionBy(*FOLDER)
     .text(target_root))
    after = (read_bronze(lines.sparkSession, target_root)
             .groupBy(*FOLDER).agg(F.count_distinct("file_path").alias("files_after")))
    return before.join(after, FOLDER).select(
        *FOLDER, "lines", "files_before", "files_after")


def compact_table(spark: SparkSession, table: str, new_root: str, target_lines: int,
                  lines: DataFrame | None = None) -> DataFrame:
    """Compact the folders of a registered archive that have more files than they need.

    `new_root` takes the new files. `lines` stands for the table's own lines where
    they are at hand with other file names. Returns a report like that of
    `compact` for all folders. Old folders are deleted if this process made them;
    others stay for their owner to remove, since nothing reads them any more.
    """
    own = spark.table(table)
    if lines is None:
        lines = own.select(*FOLDER, F.col("_metadata.file_path").alias("file_name"), "value")
    folders = written(lines.groupBy(*FOLDER).agg(
        F.count("*").alias("lines"), F.count_distinct("file_name").alias("files_before")), "archive-folders")
    crowded = folders.where(F.col("files_before") > F.ceil(F.col("lines") / target_lines))
    rewritten = written(compact(lines.join(crowded, FOLDER, "left_semi"), new_root, target_lines), "rewritten-folders")
    place = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    old = own.select(*FOLDER, place.alias("place")).join(crowded, FOLDER, "left_semi").select("place").distinct().collect()

    def switch(folder: Row) -> None:
        labels = ", ".join(f"{name}='{folder[name]}'" for name in FOLDER)
        new = "/".join([new_root, *(f"{name}={folder[name]}" for name in FOLDER)])
        spark.sql(f"ALTER TABLE {table} PARTITION ({labels}) SET LOCATION '{new}'")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(switch, rewritten.select(*FOLDER).collect()))
    remove_own(spark, [row["place"] for row in old])
    return folders.join(rewritten.select(*FOLDER, "files_after"), FOLDER, "left").withColumn(
        "files_after", F.coalesce("files_after", "files_before"))


# DuckDB statement over a `bronze_lines` view: the compaction report for a
# target of 100,000 lines a file.
COMPACTION_REPORT_SQL = """
SELECT topic, date, hour, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT file_name) AS BIGINT) AS files_before,
  CAST(ceil(count(*) / 100000.0) AS BIGINT) AS files_after
FROM bronze_lines GROUP BY ALL
"""
