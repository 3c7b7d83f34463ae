"""Run one job from the command line.

    python -m meteoflow list
    python -m meteoflow run JOB DATA_DIR [--show N] [--out PATH]

``DATA_DIR`` holds one Parquet dataset per table. ``--out`` writes the
result as Parquet; otherwise the first ``N`` rows are printed. Jobs that
stage data need ``spark.checkpoint.dir`` set to shared storage (for
example ``spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/ckpt``).
"""

from __future__ import annotations

import argparse
import sys

from meteoflow.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meteoflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"meteoflow-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
