"""Publishing: the prepared survey and every analysis, written as tables.

The prepared survey is written once, partitioned by year, and every analysis
then reads that table instead of decoding and joining the raw tables again:
one shared preparation, a cut lineage, and scans that read only the columns
and years each analysis needs.  Each result goes to its own folder.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from labour_analytics import schema as S
from labour_analytics.operators.prepare import prepare_survey
from labour_analytics.plans import analyses as A
from labour_analytics.plans import approximate as X
from labour_analytics.plans import indicators as I

# Every analysis of the prepared survey, by the name of its output table.
SURVEY_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "minors_by_province": A.minors_by_province,
    "minors_adequate_by_province": A.minors_adequate_by_province,
    "minors_unpaid_by_province": A.minors_unpaid_by_province,
    "minors_unpaid_year_province": A.minors_unpaid_year_province,
    "min_age_unpaid_total": A.min_age_unpaid_total,
    "min_age_unpaid_by_province": A.min_age_unpaid_by_province,
    "min_age_unpaid_year_province": A.min_age_unpaid_year_province,
    "age_bands_by_province": A.age_bands_by_province,
    "age_bands_year_province": A.age_bands_year_province,
    "income_by_province": A.income_by_province,
    "industry_income_top_provinces": A.industry_income_top_provinces,
    "income_year_province": A.income_year_province,
    "max_income_by_occupation": A.max_income_by_occupation,
    "top_province_for_industry": A.top_province_for_industry,
    "literacy_by_province": A.literacy_by_province,
    "literacy_area_share": A.literacy_area_share,
    "literacy_year_province": A.literacy_year_province,
    "status_by_year": A.status_by_year,
    "status_share_by_year": A.status_share_by_year,
    "unemployed_by_province": A.unemployed_by_province,
    "unemployed_year_province": A.unemployed_year_province,
    "open_unemployment_by_province": A.open_unemployment_by_province,
    "employed_by_province": A.employed_by_province,
    "employed_by_province_as_published": lambda s: A.employed_by_province(s, as_published=True),
    "employed_year_province": A.employed_year_province,
    "employed_year_province_as_published": lambda s: A.employed_year_province(s, as_published=True),
    "adequate_by_province": A.adequate_by_province,
    "adequate_year_province": A.adequate_year_province,
    "adequate_total_by_province": A.adequate_total_by_province,
    "sector_by_year": A.sector_by_year,
    "sector_share_by_year": A.sector_share_by_year,
    "province_sector_by_year": A.province_sector_by_year,
    "province_sector_share_by_year": A.province_sector_share_by_year,
    "province_sector_rate": A.province_sector_rate,
    "province_unemployed_by_gender": A.province_unemployed_by_gender,
    "province_employed_by_gender": A.province_employed_by_gender,
    "province_employed_by_gender_as_published": lambda s: A.province_employed_by_gender(
        s, as_published=True
    ),
    "province_ethnicity_share": A.province_ethnicity_share,
    "province_ethnicity_table": A.province_ethnicity_table,
    "province_respondents": A.province_respondents,
    "survey_summary": A.survey_summary,
    "unemployment_rate_by_year": A.unemployment_rate_by_year,
    "labour_indicators_by_year": I.labour_indicators_by_year,
    "labour_indicators_by_province_year": I.labour_indicators_by_province_year,
    "canton_unemployment_ranking": I.canton_unemployment_ranking,
    "youth_unemployment_by_province": I.youth_unemployment_by_province,
    "gender_income_gap_by_province": I.gender_income_gap_by_province,
    "weighted_population_by_province": I.weighted_population_by_province,
    "weighted_unemployment_rate_by_year": I.weighted_unemployment_rate_by_year,
    "top_earners_by_province": I.top_earners_by_province,
    "income_deciles_by_year": I.income_deciles_by_year,
    "ethnicity_by_year": I.ethnicity_by_year,
    "province_profile": I.province_profile,
    "informality_by_province_year": I.informality_by_province_year,
    "weighted_status_share_by_year": I.weighted_status_share_by_year,
    "income_by_education_level": I.income_by_education_level,
    "approx_median_income_by_province": X.approx_median_income_by_province,
    "approx_income_quantiles_by_sector": X.approx_income_quantiles_by_sector,
}


def write_prepared_survey(
    respondents: DataFrame, cantons: DataFrame, provinces: DataFrame, path: str
) -> None:
    """Write the prepared survey, partitioned by year, for all analyses to read.

    Rows are sorted by year and province within each task (a local sort, no shuffle, so
    a province holding a third of the rows cannot skew it): Parquet row groups
    then hold few provinces, and a filter on one province, pushed into the
    scan, skips most of them.  A year filter prunes whole partitions.
    """
    prepared = prepare_survey(respondents, cantons, provinces)
    prepared.sortWithinPartitions("anio", "provincia").write.mode("overwrite").partitionBy("anio").parquet(path)


def read_prepared_survey(spark: SparkSession, path: str) -> DataFrame:
    """The prepared survey written by ``write_prepared_survey``, columns in their usual order."""
    return spark.read.parquet(path).select(*S.PREPARED_COLUMNS)


def publish_survey_results(
    spark: SparkSession,
    respondents: DataFrame,
    cantons: DataFrame,
    provinces: DataFrame,
    out_dir: str,
    parallelism: int = 4,
) -> list[tuple[str, str]]:
    """Prepare the survey once and write every analysis to ``out_dir/<name>``.

    ``parallelism`` analyses are submitted at a time from driver threads, so
    small result jobs share the cluster instead of queueing one by one.
    Returns ``(name, path)`` for every written table; the prepared survey is
    at ``out_dir/prepared_survey``.
    """
    out_dir = out_dir.rstrip("/")
    prepared_path = f"{out_dir}/prepared_survey"
    write_prepared_survey(respondents, cantons, provinces, prepared_path)
    survey = read_prepared_survey(spark, prepared_path)

    def write(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, str]:
        name, analysis = item
        path = f"{out_dir}/{name}"
        analysis(survey).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(write, SURVEY_ANALYSES.items()))
