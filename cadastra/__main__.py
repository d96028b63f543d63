"""Command line: run the layer jobs or one report against a Spark session.

    spark-submit --py-files cadastra.zip cadastra/__main__.py all \
        --source s3a://bucket/raw/2026-11 --root s3a://bucket/registry
    python -m cadastra bronze --source /data/raw --root /data/registry
    python -m cadastra report count_by_state --raw /data/registry/raw --out /data/reports/by_state

``bronze``, ``silver``, ``gold`` and ``all`` run the layer jobs under
``--root``; ``report`` runs any job of ``cadastra.jobs`` over raw Parquet
tables and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from cadastra import jobs
from cadastra.plans import layers
from cadastra.sources.layers import LayerStore


def _report_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadastra", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("bronze", "all"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder of raw text shards")
        p.add_argument("--root", required=True, help="root of the bronze, silver and gold layers")
    for name in ("silver", "gold"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True)
        if name == "silver":
            p.add_argument("--table", action="append", help="rebuild only this table; may be repeated")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("--raw", required=True, help="folder of raw tables as <name>.parquet")
    rep.add_argument("--out", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"cadastra-{args.command}").getOrCreate()
    if args.command == "report":
        getattr(jobs, args.name)(spark, args.raw).write.mode("overwrite").parquet(args.out)
        return 0
    store = LayerStore(args.root)
    if args.command == "bronze":
        result = layers.ingest_bronze(spark, args.source, store)
    elif args.command == "silver":
        result = layers.refresh_silver(spark, store, tables=args.table)
    elif args.command == "gold":
        result = layers.refresh_gold(spark, store)
    else:
        result = layers.run_all_layers(spark, args.source, store)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
