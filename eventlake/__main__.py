"""Command line for the lake's routine jobs.

    python -m eventlake build   --lines DIR | --archive ROOT  --lake ROOT [--mode create] [--database NAME]
    python -m eventlake refresh --lines DIR | --archive ROOT  --lake ROOT --since ISO-TIME [--database NAME]
    python -m eventlake ingest  --source DIR|kafka --archive ROOT --checkpoint ROOT [--brokers HOST:PORT] [--once]
                            [--min-messages N --max-delay SECONDS]
    python -m eventlake replay  --archive ROOT --sink DIR|kafka [--brokers HOST:PORT]
    python -m eventlake compact --archive ROOT --target ROOT [--lines-per-file N]

`--lines` names a folder holding bronze_lines.parquet (archive lines as a
table); `--archive` names a bronze root of topic=/date=/hour= text folders.
Spark settings (master, spark.checkpoint.dir, ...) come from spark-submit or
the environment as usual.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.replay import replay_messages
from eventlake.plans import compaction, lake
from eventlake.sinks.publish import publish
from eventlake.sources import tables
from eventlake.sources.bronze import read_bronze
from eventlake.streaming.flush import ingest_gathered, stop_when_written
from eventlake.streaming.ingest import CATCH_UP, TIMED_FLUSH, ingest_bronze
from eventlake.streaming.topics import read_topics


def _lines(spark: SparkSession, args) -> DataFrame:
    if args.lines:
        return tables.bronze_lines(spark, args.lines)
    return read_bronze(spark, args.archive).drop("file_path")


def _brokers(args) -> dict[str, str]:
    return {"kafka.bootstrap.servers": args.brokers} if args.brokers else {}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m eventlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    for name in ("build", "refresh"):
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--lines", help="folder holding bronze_lines.parquet")
        src.add_argument("--archive", help="bronze archive root")
        p.add_argument("--lake", required=True, help="lake root for silver and gold")
        p.add_argument("--database", help="register the tables in this database")
        if name == "build":
            p.add_argument("--mode", choices=("overwrite", "create"), default="overwrite")
        else:
            p.add_argument("--since", required=True, help="time of the last build, ISO-8601 with zone")

    p = sub.add_parser("ingest")
    p.add_argument("--source", required=True, help="'kafka' or a folder of Parquet message files")
    p.add_argument("--brokers", help="Kafka bootstrap servers")
    p.add_argument("--archive", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-records", type=int)
    p.add_argument("--once", action="store_true", help="catch up on what is there, then stop")

    p.add_argument("--min-messages", type=int, help="write a topic once so many messages are pending ...")
    p.add_argument("--max-delay", type=float, default=20, help="... or the first has waited so many seconds")

    p = sub.add_parser("replay")
    p.add_argument("--archive", required=True, help="bronze archive root")
    p.add_argument("--sink", required=True, help="'kafka' or a folder for Parquet message files")
    p.add_argument("--brokers", help="Kafka bootstrap servers")

    p = sub.add_parser("compact")
    p.add_argument("--archive", required=True)
    p.add_argument("--target", required=True, help="new archive root")
    p.add_argument("--lines-per-file", type=int, default=100_000)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"eventlake-{args.command}").getOrCreate()
    if args.command == "build":
        lake.build_lake(_lines(spark, args), args.lake, args.mode, args.database)
        lake.layer_rows(spark, args.lake).orderBy("layer", "date", "hour").show(50, truncate=False)
    elif args.command == "refresh":
        lines = _lines(spark, args)
        since = dt.datetime.fromisoformat(args.since)
        dates = [r.date for r in lake.refresh_dates(lines, since).collect()]
        lake.refresh(lines, args.lake, dates, args.database, filed_by_event_time=bool(args.archive))
        print(f"refreshed {len(dates)} dates: {sorted(str(d) for d in dates)}")
    elif args.command == "ingest":
        messages = read_topics(spark, args.source, kafka_options=_brokers(args))
        if args.min_messages:
            query = ingest_gathered(messages, args.archive, args.checkpoint, args.min_messages, args.max_delay)
        else:
            query = ingest_bronze(messages, args.archive, args.checkpoint,
                                  trigger=CATCH_UP if args.once else TIMED_FLUSH, max_records=args.max_records)
        if args.min_messages and args.once:
            stop_when_written(query)
        query.awaitTermination()
    elif args.command == "replay":
        now = dt.datetime.now(dt.timezone.utc)
        publish(replay_messages(read_bronze(spark, args.archive), now), args.sink, _brokers(args))
    elif args.command == "compact":
        report = compaction.compact(read_bronze(spark, args.archive), args.target, args.lines_per_file)
        report.orderBy("topic", "date", "hour").show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
