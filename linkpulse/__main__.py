"""Run one job over a data folder and write its result as Parquet.

    python -m linkpulse questions.traffic_report /data/traffic /out/report \\
        --set start="01/04/2026 07:00:00" --set end="01/04/2026 09:00:00"
    python -m linkpulse import_csv /export/output.csv /data/traffic/trajectories.parquet
    python -m linkpulse ingest kafka://broker:9092/traffic.positions /stores

The job is ``<module>.<function>`` from ``linkpulse.plans``; every job takes
the session and the data folder and returns a DataFrame, and ``--set`` gives
its other parameters. ``import_csv`` turns the simulator's CSV into the
trajectory table. ``ingest`` reads a topic until it is stopped and keeps both
stores, the current answers to the three traffic questions and its checkpoint
in the output folder. The session is the one
``spark-submit`` (or the environment) provides.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkpulse.sources.files import read_simulator_csv
from linkpulse.sources.topic import topic_at
from linkpulse.streaming.ingest import IngestTarget, start_ingest
from linkpulse.streaming.report import keep_answers

MODULES = ("questions", "exports", "stores", "network", "streams")


def resolve(job: str):
    """The job function named ``<module>.<function>`` in ``linkpulse.plans``."""
    module, _, name = job.partition(".")
    if module not in MODULES or not name:
        raise SystemExit(f"job must be <module>.<function> with module one of {', '.join(MODULES)}")
    return getattr(importlib.import_module(f"linkpulse.plans.{module}"), name)


def parameters(function: Callable, settings: list[str]) -> dict[str, object]:
    """``name=value`` settings as arguments of a job, typed like their defaults."""
    known = inspect.signature(function).parameters
    values = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known or known[name].default is inspect.Parameter.empty:
            raise SystemExit(f"{function.__name__} has no parameter {name!r}")
        default = known[name].default
        values[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return values


def import_csv(spark: SparkSession, source: str, output: str) -> None:
    """Store the simulator's CSV export as the trajectory table."""
    read_simulator_csv(spark, source).write.mode("errorifexists").parquet(output)


def ingest(spark: SparkSession, source: str, output: str, processing_time: str = "5 seconds") -> StreamingQuery:
    """Start reading a topic into the two stores under ``output``, with the answers beside them."""
    target = IngestTarget(f"{output}/raw_positions.parquet", f"{output}/link_batch_stats.parquet", f"{output}/checkpoint")
    answers = keep_answers(target.stats_store, f"{output}/report")
    return start_ingest(spark, topic_at(source), target, processing_time=processing_time, on_stored=answers)


def main(arguments: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="linkpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="for example questions.traffic_report, import_csv or ingest")
    parser.add_argument("source", help="folder holding the telemetry tables, a CSV file, or a topic")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(arguments)
    job = {"import_csv": import_csv, "ingest": ingest}.get(args.job) or resolve(args.job)
    settings = parameters(job, args.set)
    spark = SparkSession.builder.appName(f"linkpulse {args.job}").getOrCreate()
    if job is import_csv:
        import_csv(spark, args.source, args.output)
    elif job is ingest:
        ingest(spark, args.source, args.output, **settings).awaitTermination()
    else:
        job(spark, args.source, **settings).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
