"""Streaming delivery jobs over a folder of survey tables.

Each job streams the folder's ``survey_lines`` table through the ingest,
runs it until every available line is processed, and returns the resulting
table.  Outputs and checkpoints go to the folder ``run``.  Give the folder of an
earlier run to go on from where it stopped; by default it is a new one under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labour_analytics.checkpoints import new_run_folder
from labour_analytics.sources import tables
from labour_analytics.streaming import deliveries as SD


def survey_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's ``survey_lines`` table read as a stream.

    A table stored as a folder of part files streams that folder; a single
    ``survey_lines.parquet`` file streams from the table folder, filtered by name.
    """
    path = tables.table_path(tables_dir, "survey_lines")
    files = tables.survey_lines(spark, tables_dir).inputFiles()
    if files and all("/survey_lines.parquet/" in f for f in files):
        return SD.read_delivery_stream(spark, path)
    return SD.read_delivery_stream(spark, tables_dir, "survey_lines.parquet")


def _run_ingest(spark: SparkSession, tables_dir: str, run: str) -> str:
    lines = survey_lines_stream(spark, tables_dir)
    started = SD.start_delivery_ingest(
        lines,
        tables.codebook(spark, tables_dir),
        f"{run}/deliveries",
        f"{run}/counts",
        f"{run}/quarantine",
        f"{run}/checkpoints",
    )
    for query in started:
        query.awaitTermination()
    return run


def stream_survey_deliveries(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Latest delivered row per (person, year, month) after streaming every line."""
    run = _run_ingest(spark, tables_dir, run or new_run_folder(spark, "stream_survey_deliveries"))
    return SD.current_deliveries(spark, f"{run}/deliveries")


def stream_wave_counts(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Delivered keys per (year, month, province code) after streaming every line."""
    run = _run_ingest(spark, tables_dir, run or new_run_folder(spark, "stream_wave_counts"))
    return SD.current_wave_counts(spark, f"{run}/counts")


def stream_dedup_lines(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """First copy of every line text within its file after streaming every line."""
    run = run or new_run_folder(spark, "stream_dedup_lines")
    lines = survey_lines_stream(spark, tables_dir)
    SD.start_line_dedup(lines, f"{run}/lines", f"{run}/checkpoint").awaitTermination()
    return SD.first_copies(spark, f"{run}/lines")
