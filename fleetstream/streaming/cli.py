"""Command-line entry points for the streaming jobs.

    spark-submit --py-files fleetstream.zip fleetstream/streaming/cli.py normalize \\
        --source /data/topics/positions.raw --destination /data/topics/positions.stage \\
        --checkpoint /shared/checkpoints/normalize [--on-error quarantine --quarantine /data/quarantine]

A source or destination is a folder of envelope files, or a Kafka topic
given as kafka://host1:9092,host2:9092/topic-name. Jobs run with a
one-second trigger until stopped; --once processes what is available and
exits.
"""

from __future__ import annotations

import argparse
import datetime as dt

from fleetstream.session import build_session
from fleetstream.streaming import jobs, runner, state
from fleetstream.streaming.jobs import Outputs, Topic


def parse_topic(
    spec: str, start: str = "earliest", max_per_batch: int | None = None, group_id: str | None = None,
    min_partitions: int | None = None, kafka_options: list[str] | None = None,
) -> Topic:
    if spec.startswith("kafka://"):
        brokers, _, topic = spec[len("kafka://"):].partition("/")
        return Topic(brokers=brokers, topic=topic, start=start, max_records_per_batch=max_per_batch, group_id=group_id,
                     min_partitions=min_partitions, options=dict(o.split("=", 1) for o in kafka_options or []))
    return Topic(path=spec, start=start, max_files_per_batch=max_per_batch, min_partitions=min_partitions)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fleetstream", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, destination: str = "--destination"):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--source", required=True)
        s.add_argument(destination, required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--start", choices=["earliest", "latest"], default="latest")
        s.add_argument("--max-per-batch", type=int)
        s.add_argument("--group-id", help="Kafka consumer group name")
        s.add_argument("--min-partitions", type=int, help="tasks to spread each batch over, for topics with few partitions")
        s.add_argument("--kafka-option", action="append", metavar="NAME=VALUE", help="passed to Kafka, as kafka.security.protocol=SSL; may be repeated")
        s.add_argument("--once", action="store_true", help="process what is available, then stop")
        return s

    for name, help_text in (("normalize", "raw reports to stage documents"), ("typed", "raw reports to keyed typed records")):
        s = job(name, help_text)
        s.add_argument("--on-error", choices=["fail", "quarantine"], default="fail")
        s.add_argument("--quarantine")
        s.add_argument("--metrics")
        s.add_argument("--partitions", type=int, default=1)
    s = job("repartition", "a raw topic to one with more partitions, keyed by device name")
    s.add_argument("--partitions", type=int, default=8)
    s = job("direct-index", "raw reports to one index named for the run date", "--table")
    s.add_argument("--on-error", choices=["fail", "quarantine"], default="fail")
    s.add_argument("--quarantine")
    s.add_argument("--run-date", type=dt.date.fromisoformat)
    s.add_argument("--prefix", default="fleet-data-")
    s = job("stage-index", "stage topic to daily index partitions", "--table")
    s.add_argument("--prefix", default="fleet-data-")
    s.add_argument("--quiet", action="store_true", help="do not print every document")
    s = job("raw-to-index", "raw reports to daily index partitions in one query", "--table")
    s.add_argument("--quarantine", required=True)
    s.add_argument("--prefix", default="fleet-data-")
    s = job("fleet-map", "keep current positions and a tile snapshot up to date", "--table")
    s.add_argument("--snapshot", required=True)
    s.add_argument("--zoom", type=int, default=14)
    s = job("dedup", "drop bodies repeated within a window", "--table")
    s.add_argument("--window-seconds", type=int, default=600)
    b = sub.add_parser("backfill", help="rebuild the daily index from the whole raw topic")
    b.add_argument("--source", required=True)
    b.add_argument("--kafka-option", action="append", metavar="NAME=VALUE", help="passed to Kafka; may be repeated")
    b.add_argument("--table", required=True)
    b.add_argument("--quarantine", required=True)
    b.add_argument("--prefix", default="fleet-data-")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"fleetstream-{args.job}")
    if args.job == "backfill":
        jobs.raw_backfill(spark, parse_topic(args.source, kafka_options=args.kafka_option), args.table, args.quarantine, prefix=args.prefix)
        return
    source = parse_topic(args.source, args.start, args.max_per_batch, args.group_id, args.min_partitions, args.kafka_option)
    trigger = None if args.once else runner.ONE_SECOND
    if source.path and args.start == "latest":
        if not _has_checkpoint(spark, args.checkpoint):
            state.skip_existing(spark, source, args.checkpoint)
    if args.job in ("normalize", "typed"):
        outputs = Outputs(quarantine=args.quarantine, metrics=args.metrics)
        run = jobs.normalize_job if args.job == "normalize" else jobs.typed_job
        query = run(spark, source, parse_topic(args.destination, kafka_options=args.kafka_option), args.checkpoint, on_error=args.on_error,
                    outputs=outputs, trigger=trigger, partitions=args.partitions)
    elif args.job == "repartition":
        destination = parse_topic(args.destination, kafka_options=args.kafka_option)
        query = jobs.repartition_job(spark, source, destination, args.checkpoint, partitions=args.partitions, trigger=trigger)
    elif args.job == "direct-index":
        query = jobs.direct_index_job(spark, source, args.table, args.checkpoint, run_date=args.run_date, prefix=args.prefix,
                                      on_error=args.on_error, outputs=Outputs(quarantine=args.quarantine), trigger=trigger)
    elif args.job == "stage-index":
        query = jobs.stage_index_job(spark, source, args.table, args.checkpoint, prefix=args.prefix, echo=not args.quiet, trigger=trigger)
    elif args.job == "raw-to-index":
        query = jobs.raw_to_daily_index(spark, source, args.table, args.quarantine, args.checkpoint, prefix=args.prefix, trigger=trigger)
    elif args.job == "fleet-map":
        query = jobs.fleet_map_refresh(spark, source, args.table, args.snapshot, args.checkpoint, zoom=args.zoom, trigger=trigger)
    else:
        query = state.stream_dedup(spark, source, args.table, args.checkpoint, window_seconds=args.window_seconds, trigger=trigger)
    runner.run_until_done(query)


def _has_checkpoint(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path, "offsets")
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


if __name__ == "__main__":
    main()
