"""Command-line checks of stored layer tables, without rebuilding them.

    python -m carteira.plans.check --namespace wallet [--bronze-checks]

Prints every check result and the summary, then exits with status 1 when the
gate fails.  Creates, changes and drops no table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carteira.operators.quality import quality_summary
from carteira.plans.pipeline import run_checks
from carteira.plans.refresh import report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--namespace", default="wallet", help="prefix of the layer databases")
    parser.add_argument("--bronze-checks", action="store_true", help="also run the bronze suite")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("carteira-check").getOrCreate()
    results = run_checks(spark, args.namespace, args.bronze_checks)
    return report(results, quality_summary(results))


if __name__ == "__main__":
    sys.exit(main())
