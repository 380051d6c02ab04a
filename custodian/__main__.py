"""Run one job from the command line and write or show its result.

    python -m custodian retention.stale_responses_by_survey /data/governance --show 20
    python -m custodian roles.reassign_roles /data/governance --param cutoff="2024-05-23 00:00:00"
    python -m custodian scan.extract_emails /data/governance --out /data/reports/emails

The job is ``<module>.<function>`` of ``custodian.plans``; ``--param`` passes
keyword arguments: JSON where the value is JSON, else text.  Where a job takes
a list of names, a single name is a list of one.  With ``--out`` the result is written as Parquet
to that new path; with ``--show`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
from collections.abc import Callable

from custodian.session import local_session
from custodian.sources import write_snapshot


def job_params(job: Callable, given: list[str]) -> dict[str, object]:
    """Keyword arguments of ``job`` from ``keyword=value`` texts."""
    known, params = inspect.signature(job).parameters, {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise SystemExit(f"{job.__name__} has no parameter {name}")
        default = known[name].default
        if isinstance(default, str):
            params[name] = value
            continue
        try:
            params[name] = json.loads(value)
        except ValueError:
            params[name] = value
        if isinstance(default, (tuple, list, set, frozenset)) and not isinstance(params[name], list):
            params[name] = [value]
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="custodian", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> of custodian.plans, e.g. retention.expire_responses")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="keyword=value passed to the job")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="local[N] for a local run; omit under spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"custodian.plans.{module_name}"), func_name)
    params = job_params(job, args.param)
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").rstrip("]"))
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"custodian {args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **params)
    if args.out:
        write_snapshot(result, args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
