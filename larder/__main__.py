"""Command line: run one job over a folder of raw tables, or the full refresh.

    python -m larder run retail.retail_summary_job /data/tables --show 20
    python -m larder run crawl.listing_cutoff_job /data/tables --out /data/out/cutoff
    python -m larder refresh /data/tables

``run`` takes any ``*_job`` function of ``larder.plans`` by module and name;
its result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from larder.session import build_session


def resolve_job(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function.endswith("_job"):
        raise SystemExit(f"expected <module>.<name>_job, got {name!r}")
    job = getattr(importlib.import_module(f"larder.plans.{module}"), function, None)
    if job is None:
        raise SystemExit(f"no job {function} in larder.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larder")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    refresh = sub.add_parser("refresh", help="refresh all ten datasets and print the rule report")
    refresh.add_argument("tables_dir")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "refresh":
        from larder.plans.refresh import refresh_quality_report_job
        refresh_quality_report_job(spark, args.tables_dir).orderBy("dataset", "rule").show(50, truncate=False)
        return
    df = resolve_job(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
