"""Watching a running ingest by the counts that it takes while it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from eventlake.streaming.ingest import INGEST_METRICS

COUNTS = "query string, batch long, finished_at string, lines long, json_objects long"


class IngestMonitor(StreamingQueryListener):
    """Store what every batch of the session's ingests archived, as soon as it is written.

    The counts come with a batch's progress report, so no message is read or parsed
    again. Add it with `spark.streams.addListener`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        counts = progress.observedMetrics.get(INGEST_METRICS)
        if counts is not None and counts["lines"]:
            row = (str(progress.id), progress.batchId, progress.timestamp, counts["lines"], counts["json_objects"])
            # A batch that is reported again replaces its own counts.
            (self.spark.createDataFrame([row], COUNTS).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.path}/{progress.id}-{progress.batchId}"))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts of all batches that a monitor stored."""
    return spark.read.schema(COUNTS).option("recursiveFileLookup", "true").parquet(path)
