"""Command-line runner: ``python -m kartwheel list`` or ``python -m kartwheel run JOB TABLES``.

``run`` evaluates one job over a folder of shop tables and writes its rows to
``--out`` (Parquet, or JSON lines with ``--format json``), or shows the first
rows when no output is given. Spark settings come from the environment
(``spark-defaults.conf``, ``--master``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kartwheel.plans.registry import jobs
from kartwheel.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kartwheel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job over a folder of shop tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="output folder (must not exist yet)")
    run.add_argument("--format", choices=["parquet", "json"], default="parquet")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master, args.shuffle_partitions,
                                      f"kartwheel-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
