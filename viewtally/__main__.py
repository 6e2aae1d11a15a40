"""Command line: run one named report over a folder of tables.

    python -m viewtally list
    python -m viewtally run hourly_view_counts /data/tables [--out /data/out/hourly] [--show 20]
"""

from __future__ import annotations

import argparse
import sys

from viewtally.plans.catalog import REPORTS
from viewtally.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewtally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("name", choices=sorted(REPORTS))
    run.add_argument("tables", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = build_session(master=args.master)
    result = REPORTS[args.name](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
