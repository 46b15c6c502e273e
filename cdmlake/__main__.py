"""Run one job from the command line.

    python -m cdmlake JOB SOURCE_DIR [--out PATH] [--format parquet|csv] [--show N] [--master URL]

JOB is any job of :mod:`cdmlake.runs` (``load_all_tables``, ``condition_era``,
``cast_failure_profile``...). Without ``--out`` the first rows are printed;
with it the result is written by the executors to PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cdmlake import runs
from cdmlake.session import build_session
from cdmlake.sources.sinks import write_csv


def jobs() -> dict:
    """Public functions of cdmlake.runs that run with just (spark, source_dir)."""
    out = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        takes_folder = [p.name for p in params[:2]] == ["spark", "source_dir"]
        rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if takes_folder and rest_optional:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m cdmlake", description="Run one cdmlake job.")
    parser.add_argument("job", choices=sorted(available), metavar="JOB")
    parser.add_argument("source_dir", help="folder holding the raw extracts (tb_person.parquet, ...)")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, for example local[*]; default: the environment's")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = available[args.job](spark, args.source_dir)
    if args.out:
        if args.format == "csv":
            write_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
