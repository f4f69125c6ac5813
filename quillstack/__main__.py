"""Run one job from the command line.

    python -m quillstack signs.sign_distribution /data/exports --show 20
    python -m quillstack dialogue.mention_report /data/exports --output /data/out/mentions

The job is ``module.function`` under ``quillstack.plans`` (or ``streaming.jobs``
for the streams); it is called with the session and the data folder. The
result is shown, or written as Parquet to ``--output`` (replacing it).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    package = "quillstack" if module_name.startswith("streaming.") else "quillstack.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    job = getattr(module, function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quillstack", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. signs.sign_distribution")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"quillstack {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = resolve(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
