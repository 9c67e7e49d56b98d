"""Command line: run the daily batch or any named job over a folder of sources.

    spark-submit --py-files salescope.zip salescope/plans/cli.py daily-run \\
        --sources /data/sales/2025-12-31 --out /warehouse/sales
    python -m salescope.plans.cli job category_performance --sources /data/sales \\
        --write /warehouse/reports/category_performance

``job`` writes the result as Parquet when ``--write`` is given, else prints
its first rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys

from salescope.plans import daily_run, jobs
from salescope.session import build_session
from salescope.sources import load_sources


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "folder"]
                  and name not in ("sources", "fact"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salescope")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("daily-run", help="checks, KPI gate, marts, KPI history, extracts")
    run.add_argument("--sources", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    run.add_argument("--threshold", type=float, default=0.5)
    one = commands.add_parser("job", help="run one named job")
    one.add_argument("name", choices=job_names())
    one.add_argument("--sources", required=True)
    one.add_argument("--write", default=None, help="write the result as Parquet here")
    one.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session("salescope")
    if args.command == "daily-run":
        row = daily_run.daily_sales_run(spark, load_sources(spark, args.sources), args.out, as_of=args.as_of,
                                        threshold=args.threshold).first()
        logging.info("daily run %s: %s", row["status"], row["message"])
        return 0 if row["status"] == "SUCCESS" else 1
    result = getattr(jobs, args.name)(spark, args.sources)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
