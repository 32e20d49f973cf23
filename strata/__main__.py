"""Command-line runner: ``python -m strata <job> --tables <folder> [--out <folder>]``.

``python -m strata retail_lake --landing <folder> --lake <folder>`` builds the whole retail lake from landed
files and prints the rows of every dataset and the top TV state.

Runs one job on the tables in ``<folder>`` (``<table>.parquet`` each) and either writes
its result as Parquet to ``--out`` or prints the first rows.  Meant for ``spark-submit``
style runs, where the cluster's session settings (checkpoint folder, adaptive execution)
come from the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import crawl, gold_updates, history, lake, lake_run, loads, measurements, nutrients, rental, retail, text_reports, training

JOB_MODULES = [retail, lake, history, gold_updates, nutrients, rental, text_reports, measurements, loads, crawl, training]


def job_names() -> list[str]:
    """Functions of ``(spark, tables_dir)`` offered by the job modules."""
    names = []
    for module in JOB_MODULES:
        for name, obj in vars(module).items():
            code = getattr(obj, "__code__", None)
            if (callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "tables_dir")):
                names.append(name)
    return sorted(names)


def find_job(name: str):
    if name in job_names():
        for module in JOB_MODULES:
            if hasattr(module, name):
                return getattr(module, name)
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(job_names())}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example top_tv_state or nutrient_reports_job")
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--landing", help="retail_lake: folder with the landed sales, customers and user_profiles")
    parser.add_argument("--lake", help="retail_lake: folder for the bronze, silver and gold datasets")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    if args.job == "retail_lake":
        if not (args.landing and args.lake):
            parser.error("retail_lake needs --landing and --lake")
        spark = SparkSession.builder.appName("strata-retail_lake").getOrCreate()
        lake_run.run_lake(spark, args.landing, args.lake).show(truncate=False)
        lake_run.top_tv_state(spark, args.lake).show(truncate=False)
        return 0
    job = find_job(args.job)
    if not args.tables:
        parser.error("this job needs --tables")
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
