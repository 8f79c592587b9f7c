"""Survey analyses as jobs over a folder of survey tables.

Each job takes a SparkSession and the folder holding ``respondents``,
``cantons`` and ``provinces`` (one ``<name>.parquet`` each), prepares the
survey and returns the analysis as a lazy DataFrame.  The caller decides
whether to collect, show or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labour_analytics.checkpoints import new_run_folder
from labour_analytics.operators.prepare import prepare_survey
from labour_analytics.plans import analyses as A
from labour_analytics.plans import publish
from labour_analytics.sources import tables


def survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared survey: decoded provinces, canton names joined, keys dropped."""
    return prepare_survey(
        tables.respondents(spark, tables_dir),
        tables.cantons(spark, tables_dir),
        tables.provinces(spark, tables_dir),
    )


def prepare_and_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the prepared survey for all analyses to read, and return it from there.

    ``path`` is by default a new folder under the shared checkpoint folder.
    """
    path = path or new_run_folder(spark, "prepared-survey")
    publish.write_prepared_survey(
        tables.respondents(spark, tables_dir), tables.cantons(spark, tables_dir), tables.provinces(spark, tables_dir), path
    )
    return publish.read_prepared_survey(spark, path)


def minors_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents aged 15 to 17 in ``year``, per province."""
    return A.minors_by_province(survey(spark, tables_dir))


def minors_adequate_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents aged 15 to 17 in adequate employment in ``year``, per province."""
    return A.minors_adequate_by_province(survey(spark, tables_dir))


def minors_unpaid_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents aged 15 to 17 in unpaid work in ``year``, per province."""
    return A.minors_unpaid_by_province(survey(spark, tables_dir))


def minors_unpaid_year_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents aged 15 to 17 in unpaid work, year by province."""
    return A.minors_unpaid_year_province(survey(spark, tables_dir))


def min_age_unpaid_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents of exactly the minimum working age in unpaid work, all years."""
    return A.min_age_unpaid_total(survey(spark, tables_dir))


def min_age_unpaid_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents of exactly the minimum working age in unpaid work, per province."""
    return A.min_age_unpaid_by_province(survey(spark, tables_dir))


def min_age_unpaid_year_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents of exactly the minimum working age in unpaid work, year by province."""
    return A.min_age_unpaid_year_province(survey(spark, tables_dir))


def age_bands_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per age band (by default 15-30, 31-50, 51-70, 71+) and province, all years."""
    return A.age_bands_by_province(survey(spark, tables_dir))


def age_bands_year_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per age band and year, by province."""
    return A.age_bands_year_province(survey(spark, tables_dir))


def income_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total labour income per province, all years (income summed as stored)."""
    return A.income_by_province(survey(spark, tables_dir))


def industry_income_top_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income per industry within the ``k`` highest-income provinces."""
    return A.industry_income_top_provinces(survey(spark, tables_dir))


def income_year_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total labour income, year by province."""
    return A.income_year_province(survey(spark, tables_dir))


def max_income_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest labour income per occupation group in one province."""
    return A.max_income_by_occupation(survey(spark, tables_dir))


def top_province_for_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The province with most respondents in ``industry``; ties go to the first name."""
    return A.top_province_for_industry(survey(spark, tables_dir))


def literacy_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents whose education level is a literacy centre, per province."""
    return A.literacy_by_province(survey(spark, tables_dir))


def literacy_area_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urban and rural counts and shares of literacy-centre respondents in one province."""
    return A.literacy_area_share(survey(spark, tables_dir))


def literacy_year_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literacy-centre respondents, year by province."""
    return A.literacy_year_province(survey(spark, tables_dir))


def status_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents, year by activity status."""
    return A.status_by_year(survey(spark, tables_dir))


def status_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity status as a percentage of its year's listed statuses."""
    return A.status_share_by_year(survey(spark, tables_dir))


def unemployed_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployed respondents per province for each chosen year, zero years kept."""
    return A.unemployed_by_province(survey(spark, tables_dir))


def unemployed_year_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployed respondents (open or hidden), year by province."""
    return A.unemployed_year_province(survey(spark, tables_dir))


def open_unemployment_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents in open unemployment per province, all years."""
    return A.open_unemployment_by_province(survey(spark, tables_dir))


def employed_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employed respondents per province for each chosen year, zero years kept."""
    return A.employed_by_province(survey(spark, tables_dir))


def employed_year_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employed respondents, year by province (see ``employed_by_province``)."""
    return A.employed_year_province(survey(spark, tables_dir))


def adequate_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents in adequate employment per province for each chosen year."""
    return A.adequate_by_province(survey(spark, tables_dir))


def adequate_year_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents in adequate employment, year by province."""
    return A.adequate_year_province(survey(spark, tables_dir))


def adequate_total_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents in adequate employment per province, all years."""
    return A.adequate_total_by_province(survey(spark, tables_dir))


def sector_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents, year by employment sector, with a column for missing sector."""
    return A.sector_by_year(survey(spark, tables_dir))


def sector_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector as a percentage of its year, missing sector excluded."""
    return A.sector_share_by_year(survey(spark, tables_dir))


def province_sector_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One province's respondents, year by employment sector."""
    return A.province_sector_by_year(survey(spark, tables_dir))


def province_sector_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector as a percentage of its year within one province, missing sector excluded."""
    return A.province_sector_share_by_year(survey(spark, tables_dir))


def province_sector_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector percentages over all years in one province, missing sector included."""
    return A.province_sector_rate(survey(spark, tables_dir))


def province_unemployed_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One province's unemployed respondents, year by gender."""
    return A.province_unemployed_by_gender(survey(spark, tables_dir))


def province_employed_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One province's employed respondents, year by gender (see ``employed_by_province``)."""
    return A.province_employed_by_gender(survey(spark, tables_dir))


def province_ethnicity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of each of the eight ethnic groups in one province, zeros kept."""
    return A.province_ethnicity_share(survey(spark, tables_dir))


def province_ethnicity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One province's ethnic shares with short names, truncated to two decimals."""
    return A.province_ethnicity_table(survey(spark, tables_dir))


def province_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of survey rows in one province, all years."""
    return A.province_respondents(survey(spark, tables_dir))


def survey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of survey rows and of distinct (non-NULL) years."""
    return A.survey_summary(survey(spark, tables_dir))


def unemployment_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open plus hidden unemployed as a percentage of respondents with a known status."""
    return A.unemployment_rate_by_year(survey(spark, tables_dir))


def employed_by_province_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As published: every respondent with a known status counts as employed."""
    return A.employed_by_province(survey(spark, tables_dir), as_published=True)


def employed_year_province_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As published: every respondent with a known status counts as employed."""
    return A.employed_year_province(survey(spark, tables_dir), as_published=True)


def province_employed_by_gender_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As published: every respondent with a known status counts as employed."""
    return A.province_employed_by_gender(survey(spark, tables_dir), as_published=True)


def publish_survey_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared survey and every analysis; one row per written table.

    Outputs go to a new folder under the cluster's shared checkpoint folder;
    each row gives the table's name, folder and row count.
    """
    out_dir = new_run_folder(spark, "publish_survey_results")
    written = publish.publish_survey_results(
        spark,
        tables.respondents(spark, tables_dir),
        tables.cantons(spark, tables_dir),
        tables.provinces(spark, tables_dir),
        out_dir,
    )
    index = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(index, "tabla string, ruta string, filas long")
