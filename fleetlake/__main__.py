"""Command line: list the packaged jobs, run one over a folder of raw feed tables, or start a stream.

    python -m fleetlake list
    python -m fleetlake run buses_by_region /data/feeds --day 2025-09-15 --show 20
    python -m fleetlake run fact_position_load /data/feeds --output s3://bucket/reports/fact
    python -m fleetlake stream positions --source s3://bucket/landing --target s3://bucket/silver/positions \
        --checkpoint s3://bucket/checkpoints/positions
    python -m fleetlake stream fact --source s3://bucket/silver/positions --dimension s3://bucket/gold/dim_line \
        --target s3://bucket/gold/fact_position --checkpoint s3://bucket/checkpoints/fact --once
    python -m fleetlake timetable s3://bucket/landing/gtfs s3://bucket/warehouse
    python -m fleetlake daily s3://bucket/landing s3://bucket/warehouse --day 2025-09-15 --publish gold
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from fleetlake.jobs import checks, loads, reports, storage, streams
from fleetlake.jobs.daily import load_day
from fleetlake.streaming import streams as stream_queries

JOB_MODULES = (reports, loads, checks, storage, streams)
# Stream name -> default processing-time trigger.
STREAMS = {"positions": "2 minutes", "fact": "10 minutes", "activity": "1 minute", "last_position": "1 minute"}


def packaged_jobs() -> dict:
    """Job name -> function taking (spark, tables_dir, ...), from the jobs modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the packaged jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding the raw feeds as {name}.parquet")
    run.add_argument("--day", help="report day (YYYY-MM-DD) for jobs that take one")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--output", help="write the result as Parquet to this path")
    run.add_argument("--master", default=None, help="Spark master; default from the environment")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    stream = sub.add_parser("stream", help="start a stream")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="landing root (positions) or stored input table")
    stream.add_argument("--target", required=True, help="table (or folder) the stream writes")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--dimension", help="stored line dimension (fact stream)")
    stream.add_argument("--interval", help="processing-time trigger; default per stream")
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    stream.add_argument("--master", default=None, help="Spark master; default from the environment")
    timetable = sub.add_parser("timetable", help="replace the timetable tables of a warehouse from GTFS text files")
    timetable.add_argument("source", help="folder holding routes.txt, stops.txt, trips.txt, stop_times.txt and shapes.txt")
    day = sub.add_parser("daily", help="load what landed on one day into a warehouse")
    day.add_argument("source", help="landing root holding posicao, linhas and paradas")
    day.add_argument("--day", default=str(dt.datetime.now(dt.timezone.utc).date()), help="UTC day (YYYY-MM-DD), today by default")
    day.add_argument("--publish", metavar="NAMESPACE", help="publish the gold tables under this SQL namespace afterwards; "
                     "needs a catalog that outlives the session")
    for command in (timetable, day):
        command.add_argument("warehouse", help="root of the stored tables, kept between runs")
        command.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)

    jobs = packaged_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"fleetlake {getattr(args, 'job', None) or getattr(args, 'name', args.command)}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.command == "stream":
        run_stream(spark, args)
        return
    if args.command == "timetable":
        loads.load_timetable(spark, None, args.warehouse, gtfs_dir=args.source)
        return
    if args.command == "daily":
        for table, rows in load_day(spark, args.source, args.warehouse, args.day, args.publish).items():
            print(f"{table:16s}{rows}")
        return
    job = jobs[args.job]
    kwargs = {"day": args.day} if args.day and "day" in inspect.signature(job).parameters else {}
    result = job(spark, args.tables_dir, **kwargs)
    if args.explain:
        result.explain(mode="formatted")
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


def run_stream(spark, args) -> None:
    """Starts the named stream and waits for it (until stopped, or until drained with ``--once``)."""
    options = {"available_now": args.once, "interval": args.interval or STREAMS[args.name]}
    if args.name == "positions":
        started = [stream_queries.start_position_stream(spark, args.source, args.target, args.checkpoint, **options)]
    elif args.name == "fact":
        if not args.dimension:
            raise SystemExit("the fact stream needs --dimension")
        started = [stream_queries.start_fact_stream(spark, args.source, args.dimension, args.target,
                                                    args.checkpoint, **options)]
    elif args.name == "activity":
        started = stream_queries.start_activity_streams(spark, args.source, args.target, args.checkpoint,
                                                        **options)
    else:
        started = [stream_queries.start_last_position_stream(spark, args.source, args.target, args.checkpoint,
                                                             **options)]
    for query in started:
        query.awaitTermination()


if __name__ == "__main__":
    main()
