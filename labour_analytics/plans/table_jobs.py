"""Data-quality, delivery and approximate jobs over a folder of survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labour_analytics import schema as S
from labour_analytics.checkpoints import new_run_folder
from labour_analytics.operators.prepare import prepare_survey
from labour_analytics.plans import approximate as X
from labour_analytics.plans import data_quality as Q
from labour_analytics.plans import deliveries as D
from labour_analytics.plans.survey_jobs import survey
from labour_analytics.sources import tables


def dedupe_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents without exactly repeated rows (all 17 columns compared, NULL equal to NULL)."""
    return Q.dedupe_respondents(tables.respondents(spark, tables_dir))


def validate_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule: always six rows ``(regla, n)``."""
    return Q.validate_respondents(
        tables.respondents(spark, tables_dir),
        tables.cantons(spark, tables_dir),
        tables.provinces(spark, tables_dir),
        tables.codebook(spark, tables_dir),
    )


def unmatched_canton_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canton codes (NULL included) that the survey join drops, and the rows each loses."""
    return Q.unmatched_canton_rows(tables.respondents(spark, tables_dir), tables.cantons(spark, tables_dir))


def duplicate_canton_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canton codes listed more than once, and how many respondents rows each multiplies."""
    return Q.duplicate_canton_codes(tables.cantons(spark, tables_dir), tables.respondents(spark, tables_dir))


def read_survey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines parsed into ``id_linea`` plus the 17 typed survey columns."""
    return D.read_survey_lines(tables.survey_lines(spark, tables_dir))


def validate_survey_deliveries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the quarantined lines and the typed rows of all others; return the quarantined ones.

    They go to ``quarantine`` and ``accepted`` in the folder ``out``, by default a
    new one under the shared checkpoint folder.
    """
    out = out or new_run_folder(spark, "validate-deliveries")
    D.write_validation(
        tables.survey_lines(spark, tables_dir), tables.codebook(spark, tables_dir), f"{out}/quarantine", f"{out}/accepted"
    )
    return spark.read.parquet(f"{out}/quarantine")


def upsert_survey_deliveries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write respondents with every delivered (person, year, month) replaced by its latest delivery.

    The merged table goes to ``respondents`` in the folder ``out`` and is returned
    from there, the invalid lines go to ``quarantine``.
    """
    out = out or new_run_folder(spark, "upsert-deliveries")
    D.write_upsert(
        tables.respondents(spark, tables_dir),
        tables.survey_lines(spark, tables_dir),
        tables.codebook(spark, tables_dir),
        f"{out}/respondents",
        f"{out}/quarantine",
    )
    return spark.read.schema(S.RESPONDENTS_SCHEMA).parquet(f"{out}/respondents").select(*S.SURVEY_COLUMNS)


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave: how many good lines arrived, first and last arrival, and how many late."""
    return D.late_delivery_report(
        tables.survey_lines(spark, tables_dir), tables.codebook(spark, tables_dir)
    )


def approx_median_income_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of answered incomes per province, with the exact count."""
    return X.approx_median_income_by_province(survey(spark, tables_dir))


def approx_income_quantiles_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate income quartiles and 90th percentile per (year, sector)."""
    return X.approx_income_quantiles_by_sector(survey(spark, tables_dir))


def approx_distinct_persons_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year and the approximate number of distinct persons behind them."""
    return X.approx_distinct_persons_by_year(tables.respondents(spark, tables_dir))


def sample_respondents_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample: each survey row kept on its own with probability ``fraction``."""
    prepared = prepare_survey(
        tables.stored_rows(spark, tables_dir, "respondents", "_row"),
        tables.cantons(spark, tables_dir),
        tables.provinces(spark, tables_dir),
        keep=["_row"],
    )
    return X.sample_respondents_by_province(prepared, "_row")
