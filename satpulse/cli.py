"""Command line: run the full refresh, or any job over a folder of tables.

    spark-submit --py-files satpulse.zip satpulse/__main__.py refresh \
        --raw s3a://bucket/raw/telemetry --out s3a://bucket/mart
    spark-submit --py-files satpulse.zip satpulse/__main__.py job anomaly_detection \
        --tables s3a://bucket/landing --out s3a://bucket/report

Locally, ``python -m satpulse ...`` does the same.  ``job`` writes the job's
result as Parquet under ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from satpulse.operators.rules import Limits
from satpulse.plans import analysis, health, incidents, ingest, landings, refresh, streams, views


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job whose first parameters are ``(spark, tables_dir)``, by name."""
    found = {}
    for module in (refresh, ingest, analysis, health, incidents, landings, streams, views):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="satpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="raw telemetry -> marts -> rules -> alert outbox")
    run.add_argument("--raw", required=True, help="raw telemetry Parquet path or URI")
    run.add_argument("--out", required=True, help="folder for the marts and the outbox")
    run.add_argument("--temperature", type=float, default=Limits.temperature)
    run.add_argument("--temperature-change", type=float, default=Limits.temperature_change)
    run.add_argument("--speed-low", type=float, default=Limits.speed_low)
    run.add_argument("--speed-high", type=float, default=Limits.speed_high)
    one = sub.add_parser("job", help="run one job over a folder of tables")
    one.add_argument("name", choices=sorted(jobs()))
    one.add_argument("--tables", required=True, help="folder holding the input tables")
    one.add_argument("--out", required=True, help="where to write the job's result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"satpulse-{args.command}").getOrCreate()
    if args.command == "refresh":
        limits = Limits(args.temperature, args.temperature_change, args.speed_low, args.speed_high)
        refresh.run_refresh(spark, args.raw, args.out, limits)
    else:
        jobs()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
