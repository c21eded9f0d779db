"""Run a ready-made job from the command line.

    python -m ticketflow JOB TABLES_FOLDER [--show N] [--output PATH]

``--show`` prints the first rows; ``--output`` writes the whole result as Parquet to a
new folder. Jobs that write tables put them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ticketflow.plans import jobs, stream_jobs


def available_jobs() -> dict:
    """Job name to function, for every public job of ``plans.jobs`` and ``plans.stream_jobs``."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="ticketflow", description="Run a ready-made booking-analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding booking_events.parquet and the other tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the whole result as Parquet to this new folder")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"ticketflow-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = known[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
