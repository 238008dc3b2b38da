"""Command-line full refresh: rebuild the layers, report the checks, gate the run.

    python -m carteira.plans.refresh --data <raw folder> --namespace wallet [--bronze-checks]

Prints every check result and the summary, then exits with status 1 when the
gate fails (after all results are reported), so a scheduler can alert.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from carteira.operators.quality import QualityGateFailed, enforce_gate
from carteira.plans.chain import LayerChain
from carteira.plans.pipeline import full_refresh_run


def report(results: DataFrame, summary: DataFrame) -> int:
    """Print every check result and the summary; exit status 1 if the gate fails."""
    results.show(results.count(), truncate=False)
    summary.show(truncate=False)
    try:
        enforce_gate(summary)
    except QualityGateFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with the raw Parquet tables")
    parser.add_argument("--namespace", default="wallet", help="prefix of the layer databases")
    parser.add_argument("--at", type=dt.datetime.fromisoformat, default=None, help="processing time stamped on all rows (ISO format; default: now)")
    parser.add_argument("--as-of", default=None, help="reference date for age bands (YYYY-MM-DD; default: the day of --at)")
    parser.add_argument("--bronze-checks", action="store_true", help="also run the bronze suite")
    args = parser.parse_args(argv)

    at = (args.at or dt.datetime.now()).astimezone(dt.timezone.utc)
    spark = SparkSession.builder.appName("carteira-refresh").getOrCreate()
    chain = LayerChain(spark, args.data)
    run = full_refresh_run(
        spark, chain.raw_users, chain.raw_transactions, args.namespace, as_of=args.as_of or at.date().isoformat(), at=at,
        include_bronze_checks=args.bronze_checks,
    )
    return report(run.results, run.summary)


if __name__ == "__main__":
    sys.exit(main())
