"""Command-line entry points for schedulers (run with ``spark-submit`` or ``python -m``).

    python -m meldkamer ingest --landing DIR --tables DIR --append DIR --work DIR
    python -m meldkamer analyze --tables DIR --store DIR [--day YYYY-MM-DD ...] [--force]
                                [--analyzer package.module:callable]

``ingest`` drains the pages landed since its last run into the incident
store; ``analyze`` analyses the pending (or given) days into the analysis
store.  Both print one summary row per micro-batch or analysed day.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from meldkamer.operators.insights import RuleAnalyzer
from meldkamer.plans.ingest import scheduled_ingest
from meldkamer.plans.insights import scheduled_daily_analysis


def load_analyzer(spec: str | None):
    """``package.module:callable`` to the analyzer it names; the rule analyzer by default."""
    if not spec:
        return RuleAnalyzer()
    module, _, name = spec.partition(":")
    target = getattr(importlib.import_module(module), name)
    return target() if isinstance(target, type) else target


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meldkamer")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="store incidents of newly landed pages")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--append", required=True)
    ingest.add_argument("--work", required=True)
    analyze = sub.add_parser("analyze", help="analyse pending days into the analysis store")
    analyze.add_argument("--tables", required=True)
    analyze.add_argument("--store", required=True)
    analyze.add_argument("--day", action="append", default=None)
    analyze.add_argument("--force", action="store_true")
    analyze.add_argument("--analyzer", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"meldkamer-{args.command}").getOrCreate()
    if args.command == "ingest":
        result = scheduled_ingest(spark, args.landing, args.tables, args.append, args.work)
    else:
        result = scheduled_daily_analysis(
            spark, args.tables, args.store, load_analyzer(args.analyzer), args.day, args.force
        ).select("date", "total_incidents", "summary")
    result.show(truncate=False)


if __name__ == "__main__":
    main()
