"""Run one named job over a folder of tables and write its result as Parquet.

    python -m freightlens <job> <data_dir> <output_dir> [--master local[8]]

The output folder must not exist yet. ``python -m freightlens --list`` names
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from freightlens.plans import audits, bookings, defects, desk, exports, model, reports, serving
from freightlens.session import build_session

_MODULES = (bookings, reports, audits, serving, defects, desk, model, exports)
_HELPERS = {"booking_records", "silver", "keyed_silver", "write_silver", "stored_split", "train_logistic", "stored_mart", "published_mart", "published_model", "published_training"}


def jobs() -> dict:
    """Every batch job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="freightlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.data_dir or not args.output_dir:
        parser.error(f"give a known job, a data folder and an output folder; jobs: {', '.join(sorted(known))}")
    spark = build_session(args.master)
    known[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
