"""Run one job and write its result.

    python -m carteira.plans.run <job> --data <raw folder> --out <path> [--format parquet] [--explain]

``<job>`` is any function of ``carteira.plans.jobs``; without ``--out`` the
first rows are printed; ``--explain`` prints the formatted physical plan
first (scans with their pushed filters and read schema, exchanges, joins).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carteira.plans import jobs


def available_jobs() -> list[str]:
    return sorted(n for n, f in vars(jobs).items() if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("--data", required=True, help="folder with the raw Parquet tables")
    parser.add_argument("--out", default=None, help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"carteira-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.data)
    if args.explain:
        df.explain("formatted")
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
