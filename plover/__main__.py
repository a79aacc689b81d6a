"""Command line: run the batch report, or one analysis, over a dataset folder.

    python -m plover report TABLES_DIR OUT_DIR
    python -m plover report-files JSON_LINES_DIR OUT_DIR
    python -m plover run ANALYSIS TABLES_DIR OUT_DIR

``ANALYSIS`` is the name of an analysis in ``plover.plans`` (for example
``hashtag_frequency`` or ``author_sessions``); its result is written to
``OUT_DIR`` as Parquet.  The Spark master and settings come from
``spark-submit`` or the environment, as for any Spark application.
"""

import argparse
import importlib
import pkgutil
import sys

from pyspark.sql import SparkSession

import plover.plans


def find_analysis(name: str):
    """The ``<name>_from(spark, folder)`` function of that analysis in ``plover.plans``."""
    for info in pkgutil.iter_modules(plover.plans.__path__):
        module = importlib.import_module(f"plover.plans.{info.name}")
        fn = getattr(module, f"{name}_from", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no analysis named {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plover")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="parse the feed, run and save the ten analyses")
    rep.add_argument("tables")
    rep.add_argument("out")
    raw = sub.add_parser("report-files", help="the same report over a folder of JSON-lines files")
    raw.add_argument("tables")
    raw.add_argument("out")
    run = sub.add_parser("run", help="run one analysis and save it as Parquet")
    run.add_argument("analysis")
    run.add_argument("tables")
    run.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("plover").getOrCreate()
    if args.command in ("report", "report-files"):
        from plover.plans.report import report_batch, report_from_files

        run_report = report_batch if args.command == "report" else report_from_files
        for row in run_report(spark, args.tables, args.out).collect():
            print(f"{row.analysis}\t{row.n_rows}")
    else:
        find_analysis(args.analysis)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
