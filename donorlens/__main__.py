"""Run one job from the command line (for example under ``spark-submit``).

    python -m donorlens full_refresh /data/raw
    python -m donorlens party_trend /data/raw --output /data/reports/party_trend
    python -m donorlens annual_contributions /data/raw --table warehouse.contributions
    python -m donorlens top_districts /data/raw --param as_of=2019-11-20 --param k=5

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); the job reads the raw tables under the given
folder. Without ``--output`` or ``--table`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from donorlens.plans import jobs


def available_jobs() -> dict:
    """Public functions of ``jobs`` that take (spark, data_dir), optionally
    keyword parameters with defaults, and return a DataFrame."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        returns_frame = sig.return_annotation not in (None, "None")
        params = list(sig.parameters.values())
        optional = all(p.default is not p.empty or p.kind is p.VAR_KEYWORD for p in params[2:])
        if [p.name for p in params[:2]] == ["spark", "data_dir"] and optional and returns_frame:
            out[name] = fn
    return out


def _parse_param(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv: list[str] | None = None) -> int:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="donorlens", description="Run a donorlens job.")
    parser.add_argument("job", choices=sorted(names), metavar="JOB",
                        help="one of: " + ", ".join(sorted(names)))
    parser.add_argument("data_dir", help="folder holding the raw tables as Parquet")
    parser.add_argument("--output", help="write the result as Parquet to this folder (replacing it)")
    parser.add_argument("--table", help="replace the rows of this catalog table with the result")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter such as as_of=2019-11-20, year=2016 or k=5")
    args = parser.parse_args(argv)
    params = dict(_parse_param(p) for p in args.param)

    spark = SparkSession.builder.appName(f"donorlens-{args.job}").getOrCreate()
    result = names[args.job](spark, args.data_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.table:
        from donorlens.sources.tables import replace_table
        replace_table(result, args.table)
    if not args.output and not args.table:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
