"""Command line: list the jobs, run one over a folder of landed tables, or start the live monitor.

    python -m sluice list
    python -m sluice run top_provinces --folder /data/landed [--out /data/reports/top] [--show 20]
    python -m sluice monitor --landing /data/landing --regions /data/landed --root /shared/monitor

``run`` writes the job's result as Parquet to ``--out`` (a folder that must not exist yet) or prints
``--show`` rows.
Streaming and output jobs need ``spark.checkpoint.dir`` (``--checkpoint-dir`` sets it when the
session has none).

``monitor`` follows a folder of landed files, or a message queue with ``--kafka``, until it is stopped. It writes its
outputs and checkpoints below ``--root`` and goes on from there when it is started again.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sluice.plans import keyed, offsets, outputs, postings, recharge, streams
from sluice.sources.streams import DEFAULT_TOPICS

MODULES = [recharge, postings, keyed, offsets, outputs, streams]
HELPERS = {"messages", "dimension_lines", "region_lookup", "facts", "lines", "normalized", "changes",
           "salary_metrics"}


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, folder, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def start_monitor(args: argparse.Namespace) -> None:
    from sluice.plans.recharge import region_lookup
    from sluice.session import build_session
    from sluice.sources.streams import follow_records, read_event_stream, read_kafka_stream
    from sluice.streaming.monitor import StreamSettings, run_monitor

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)

    def messages():
        if args.kafka:
            return read_kafka_stream(spark, args.kafka, args.topics.split(","), args.starting, args.max_records)
        if args.once:
            return read_event_stream(spark, args.landing, topics=args.topics.split(","))
        return follow_records(spark, args.landing, args.topics.split(","), args.starting, args.max_records)

    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    settings = StreamSettings(trigger, report_url=args.reports,
                              report_properties=dict(p.split("=", 1) for p in args.reports_option))
    run_monitor(spark, messages, region_lookup(spark, args.regions), args.root, settings, tuple(args.outputs.split(",")),
                wait=args.once)
    if not args.once:
        spark.streams.awaitAnyTermination()  # raises if a query fails


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sluice")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--folder", required=True, help="folder holding the landed tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--checkpoint-dir", default=None, help="shared checkpoint folder if the session has none")
    monitor = sub.add_parser("monitor", help="start the live top-up monitor")
    source = monitor.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder where recharge_messages*.parquet files land")
    source.add_argument("--kafka", help="bootstrap servers of a message queue")
    monitor.add_argument("--topics", default=",".join(DEFAULT_TOPICS), help="topics to follow, comma-separated")
    monitor.add_argument("--starting", default="latest", help="where the first start begins: earliest or latest")
    monitor.add_argument("--max-records", type=int, default=1_000_000, help="records that a micro-batch takes at most")
    monitor.add_argument("--outputs", default="published,batch_reports,rejects,read_positions",
                         help="outputs to keep; `published` is one table of totals and minute trend, replaced in place")
    monitor.add_argument("--regions", required=True, help="folder holding the region_code_lines table")
    monitor.add_argument("--root", required=True, help="shared folder for outputs and checkpoints")
    monitor.add_argument("--reports", help="JDBC address of a database that takes the per-batch reports")
    monitor.add_argument("--reports-option", action="append", default=[], metavar="NAME=VALUE",
                         help="JDBC connection property, for example driver=...; may be repeated")
    monitor.add_argument("--interval", default="5 seconds", help="time between micro-batches")
    monitor.add_argument("--once", action="store_true", help="take all files that are there, then end")
    for command in (run, monitor):
        command.add_argument("--master", default=None,
                             help="Spark master, for example local[*]; by default the one spark-submit provides")
        command.add_argument("--shuffle-partitions", type=int, default=None,
                             help="shuffle partition count; by default the session's own setting")
    args = parser.parse_args(argv)
    if args.command == "monitor":
        start_monitor(args)
        return 0

    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:30s} {doc}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m sluice list'", file=sys.stderr)
        return 2

    from sluice.session import build_session, checkpoint_root

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.checkpoint_dir:
        try:
            checkpoint_root(spark)
        except RuntimeError:
            spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
