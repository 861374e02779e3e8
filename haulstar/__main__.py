"""Run one warehouse job from the command line.

    python -m haulstar JOB FOLDER [--out PATH] [--format parquet|csv] [--show N]

JOB is a job of ``haulstar.runs`` (``python -m haulstar --list`` prints them),
FOLDER the folder of raw source tables. With ``--out`` the result is stored
there (replacing earlier output); otherwise its first rows are printed. Under
``spark-submit`` the cluster's session settings apply; locally a session with
the warehouse's settings is created.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from haulstar import runs
from haulstar.session import build_session
from haulstar.sources.tables import write_table


def jobs() -> dict:
    """Every job of ``haulstar.runs``: public functions taking (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if fn.__module__ != runs.__name__ or name.startswith("_"):
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m haulstar", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("folder", nargs="?", help="folder of raw source tables")
    parser.add_argument("--out", help="store the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"give a job and a folder; jobs: {', '.join(sorted(available))}")
    spark = build_session(app_name=f"haulstar-{args.job}")
    result = available[args.job](spark, args.folder)
    if args.out:
        write_table(result, args.out, fmt=args.format)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
