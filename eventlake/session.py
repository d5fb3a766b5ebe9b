"""Where jobs that write keep their data.

Jobs that materialise tables or run streams need a shared, durable folder
that every executor can reach. The cluster names it in `spark.checkpoint.dir`;
each run takes a fresh sub-folder of it, so runs never collide and a rerun
never sees another run's half-written files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's `spark.checkpoint.dir`.

    Where the setting is absent, the context's own checkpoint folder serves;
    in local mode, where every task runs on this machine, a new one is made.
    """
    context = spark.sparkContext
    root = spark.conf.get(SETTING, None) or context.getConf().get(SETTING, None)
    if not context.getCheckpointDir():
        if not root and not context.master.startswith("local"):
            raise RuntimeError(
                f"{SETTING} is not set: name a shared folder every executor can reach")
        # DataFrame.checkpoint() writes under the context's checkpoint folder.
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="eventlake-"))
    return (root or context.getCheckpointDir()).rstrip("/")


_own_folders: set[str] = set()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    folder = f"{shared_root(spark)}/eventlake/{job}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(folder)
    return folder


def remove_own(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Delete those of the folders that lie in a run folder of this process; return the others."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    own = tuple(f"{new_path(folder).toUri().getPath()}/" for folder in _own_folders)
    configuration, others = spark._jsc.hadoopConfiguration(), []
    for folder in folders:
        path = new_path(folder)
        if path.toUri().getPath().startswith(own):
            path.getFileSystem(configuration).delete(path, True)
        else:
            others.append(folder)
    return others


def written(rows: DataFrame, job: str) -> DataFrame:
    """The rows as a Parquet table in the shared folder.

    Later reads of it compute nothing anew and survive the loss of executors.
    """
    spark = rows.sparkSession
    path = run_folder(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
