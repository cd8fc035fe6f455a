"""Run one job over a data folder and write its result as Parquet.

    python -m heliocrop <job> <data_folder> <output_folder> [--master local[8]]
    spark-submit -m heliocrop ...   (or: spark-submit heliocrop/__main__.py ...)

``<job>`` is any function of ``heliocrop.jobs`` (``transform_job``,
``weather_tables_seasonal``, ``extract_job``, ``refresh``, ...); ``--list``
prints them.  The result replaces ``<output_folder>``.  Jobs that write archives,
staging or published tables leave them in the folder given as ``--target``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from heliocrop import jobs
from heliocrop.session import TARGET_SETTING, build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="heliocrop", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument("--shuffle-partitions", default=None)
    parser.add_argument("--target", default=None, help="folder for archives, staging and published tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not (args.data_folder and args.output_folder):
        parser.error("need a known job, a data folder and an output folder (see --list)")
    conf = {}
    if args.shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = args.shuffle_partitions
    if args.target:
        conf[TARGET_SETTING] = args.target
    spark = build_session(master=args.master, app_name=f"heliocrop-{args.job}", conf=conf)
    registry[args.job](spark, args.data_folder).write.mode("overwrite").parquet(args.output_folder)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
