"""Command line: run the survey jobs with spark-submit or python -m.

    python -m labour_analytics publish  TABLES OUT
    python -m labour_analytics validate TABLES OUT
    python -m labour_analytics upsert   TABLES TARGET QUARANTINE
    python -m labour_analytics ingest   LANDING TABLES OUT [--continuous]

TABLES is a folder with respondents, cantons, provinces, codebook and
survey_lines Parquet tables.  The Spark master and settings come from
spark-submit or the environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from labour_analytics.plans import data_quality, deliveries, publish
from labour_analytics.sources import tables
from labour_analytics.streaming import deliveries as streaming


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="labour_analytics", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    p = commands.add_parser("publish", help="write the prepared survey and every analysis")
    p.add_argument("tables")
    p.add_argument("out")
    p = commands.add_parser("validate", help="write the data-quality rule counts and quarantined lines")
    p.add_argument("tables")
    p.add_argument("out")
    p = commands.add_parser("upsert", help="merge the delivered lines into a new respondents table")
    p.add_argument("tables")
    p.add_argument("target")
    p.add_argument("quarantine")
    p = commands.add_parser("ingest", help="stream delivery files from a landing folder")
    p.add_argument("landing")
    p.add_argument("tables")
    p.add_argument("out")
    p.add_argument("--continuous", action="store_true", help="keep running and pick up new files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"labour_analytics {args.command}").getOrCreate()
    if args.command == "publish":
        publish.publish_survey_results(
            spark,
            tables.respondents(spark, args.tables),
            tables.cantons(spark, args.tables),
            tables.provinces(spark, args.tables),
            args.out,
        )
    elif args.command == "validate":
        rules = data_quality.validate_respondents(
            tables.respondents(spark, args.tables),
            tables.cantons(spark, args.tables),
            tables.provinces(spark, args.tables),
            tables.codebook(spark, args.tables),
        )
        rules.write.mode("overwrite").parquet(f"{args.out}/validate_respondents")
        deliveries.write_validation(
            tables.survey_lines(spark, args.tables),
            tables.codebook(spark, args.tables),
            f"{args.out}/validate_survey_deliveries",
            f"{args.out}/accepted_survey_deliveries",
        )
    elif args.command == "upsert":
        deliveries.write_upsert(
            tables.respondents(spark, args.tables),
            tables.survey_lines(spark, args.tables),
            tables.codebook(spark, args.tables),
            args.target,
            args.quarantine,
        )
    else:
        lines = streaming.read_delivery_stream(spark, args.landing)
        started = streaming.start_delivery_ingest(
            lines,
            tables.codebook(spark, args.tables),
            f"{args.out}/deliveries",
            f"{args.out}/wave_counts",
            f"{args.out}/quarantine",
            f"{args.out}/checkpoints",
            available_now=not args.continuous,
        )
        for query in started:
            query.awaitTermination()


if __name__ == "__main__":
    main()
