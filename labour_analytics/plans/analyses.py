"""The survey analyses: rankings, cross-tabulations and shares.

Each function takes the prepared survey (see ``operators.prepare``) and
returns a lazy DataFrame; its defaults are the survey's standard questions
(2019, Loja, Chimborazo, agriculture, ...).  All figures count sample rows:
repeated rows count each time and nothing is weighted.

Shared output conventions:

* rankings: one row per group, measure descending with NULL last, ties by the
  group key ascending with NULL last;
* cross-tabulations: one row per year (or band and year), one column per
  listed category with a fixed name, NULL where a cell has no rows;
* shares: ``pct`` is ``100 * n / denominator`` as a double, NULL when the
  denominator is 0.

Each analysis has a SQL statement beside it (``*_SQL``) that states the same
result over the raw tables; the tests run it in DuckDB as an oracle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.functions import cohorts as C
from labour_analytics.functions.numbers import percent, truncated_percent
from labour_analytics.operators import tabulate as T
from labour_analytics.operators.prepare import PREPARED_SURVEY_SQL
from labour_analytics.plans.sql_text import count_cells, in_list, quote, sum_cells, with_survey

PROVINCE_VALUES = S.province_pivot_values()
STATUS_VALUES = list(zip(S.STATUS_LABELS, S.STATUS_COLUMNS))
SECTOR_VALUES = [(None, S.SECTOR_NULL_COLUMN), *zip(S.SECTOR_LABELS, S.SECTOR_COLUMNS)]
GENDER_VALUES = list(zip(S.GENDER_LABELS, S.GENDER_COLUMNS))
ETHNIC_VALUES = list(zip(S.ETHNIC_LABELS, S.ETHNIC_COLUMNS))


def _rank_sql(where: str) -> str:
    return with_survey(
        f"SELECT provincia, COUNT(*) AS n FROM survey WHERE {where} GROUP BY provincia"
    )


def _province_wide_sql(where: str) -> str:
    return with_survey(
        f"SELECT anio,\n  {count_cells('provincia', PROVINCE_VALUES)}\n"
        f"FROM survey WHERE {where} GROUP BY anio"
    )


def _years_sql(where: str, years: Sequence[int]) -> str:
    years_list = ", ".join(f"({y})" for y in years)
    return with_survey(
        f"SELECT CAST(y.anio AS INTEGER) AS anio, c.provincia,\n"
        f"  COUNT(*) FILTER (WHERE c.anio = y.anio) AS n\n"
        f"FROM (SELECT * FROM survey WHERE {where}) c CROSS JOIN (VALUES {years_list}) y(anio)\n"
        f"GROUP BY y.anio, c.provincia"
    )


MINORS_SQL = "edad BETWEEN 15 AND 17"
UNEMPLOYED_SQL = in_list("condicion_actividad", S.UNEMPLOYED_LABELS)
EMPLOYED_SQL = f"condicion_actividad IS NOT NULL AND NOT {UNEMPLOYED_SQL}"
EMPLOYED_AS_PUBLISHED_SQL = (
    f"(condicion_actividad != {quote(S.OPEN_UNEMPLOYMENT)} "
    f"OR condicion_actividad != {quote(S.HIDDEN_UNEMPLOYMENT)})"
)
LITERACY_SQL = f"nivel_de_instruccion = {quote(S.LITERACY_CENTRE)}"


# Column lists of the cross-tabulations; every wide analysis takes ``values``
# to override its list, or ``values=None`` to discover the values from the data.
Values = Sequence[tuple[object, str]] | None


def _province_wide(cohort: DataFrame, values: Values = PROVINCE_VALUES) -> DataFrame:
    return T.pivot_table(cohort, ["anio"], "provincia", values)


def _rank_provinces(cohort: DataFrame) -> DataFrame:
    return T.rank_by(cohort, "provincia", T.n_rows())


# ------------------------------------------------------ age and work by minors


def minors_by_province(survey: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Respondents aged 15 to 17 in ``year``, per province."""
    return _rank_provinces(survey.where(C.minors() & (F.col("anio") == year)))


MINORS_BY_PROVINCE_SQL = _rank_sql(f"{MINORS_SQL} AND anio = {S.DEFAULT_YEAR}")


def minors_adequate_by_province(survey: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Respondents aged 15 to 17 in adequate employment in ``year``, per province."""
    return _rank_provinces(
        survey.where(C.minors() & (F.col("anio") == year) & C.status_in(S.ADEQUATE))
    )


MINORS_ADEQUATE_BY_PROVINCE_SQL = _rank_sql(
    f"{MINORS_SQL} AND anio = {S.DEFAULT_YEAR} AND condicion_actividad = {quote(S.ADEQUATE)}"
)


def minors_unpaid_by_province(survey: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Respondents aged 15 to 17 in unpaid work in ``year``, per province."""
    return _rank_provinces(
        survey.where(C.minors() & (F.col("anio") == year) & C.status_in(S.UNPAID))
    )


MINORS_UNPAID_BY_PROVINCE_SQL = _rank_sql(
    f"{MINORS_SQL} AND anio = {S.DEFAULT_YEAR} AND condicion_actividad = {quote(S.UNPAID)}"
)


def minors_unpaid_year_province(survey: DataFrame, values: Values = PROVINCE_VALUES) -> DataFrame:
    """Respondents aged 15 to 17 in unpaid work, year by province."""
    return _province_wide(survey.where(C.minors() & C.status_in(S.UNPAID)), values)


MINORS_UNPAID_YEAR_PROVINCE_SQL = _province_wide_sql(
    f"{MINORS_SQL} AND condicion_actividad = {quote(S.UNPAID)}"
)


def _min_age_unpaid(survey: DataFrame, age: int) -> DataFrame:
    return survey.where((F.col("edad") == age) & C.status_in(S.UNPAID))


def min_age_unpaid_total(survey: DataFrame, age: int = S.MINIMUM_WORKING_AGE) -> DataFrame:
    """Respondents of exactly the minimum working age in unpaid work, all years."""
    return T.count_rows(_min_age_unpaid(survey, age))


MIN_AGE_UNPAID_TOTAL_SQL = with_survey(
    f"SELECT COUNT(*) AS n FROM survey WHERE edad = {S.MINIMUM_WORKING_AGE} "
    f"AND condicion_actividad = {quote(S.UNPAID)}"
)


def min_age_unpaid_by_province(survey: DataFrame, age: int = S.MINIMUM_WORKING_AGE) -> DataFrame:
    """Respondents of exactly the minimum working age in unpaid work, per province."""
    return _rank_provinces(_min_age_unpaid(survey, age))


MIN_AGE_UNPAID_BY_PROVINCE_SQL = _rank_sql(
    f"edad = {S.MINIMUM_WORKING_AGE} AND condicion_actividad = {quote(S.UNPAID)}"
)


def min_age_unpaid_year_province(
    survey: DataFrame, age: int = S.MINIMUM_WORKING_AGE, values: Values = PROVINCE_VALUES
) -> DataFrame:
    """Respondents of exactly the minimum working age in unpaid work, year by province."""
    return _province_wide(_min_age_unpaid(survey, age), values)


MIN_AGE_UNPAID_YEAR_PROVINCE_SQL = _province_wide_sql(
    f"edad = {S.MINIMUM_WORKING_AGE} AND condicion_actividad = {quote(S.UNPAID)}"
)


def _banded(survey: DataFrame, bands: Sequence[tuple[str, int, int | None]]) -> DataFrame:
    return survey.withColumn("banda", C.age_band(bands)).where(F.col("banda").isNotNull())


def age_bands_by_province(
    survey: DataFrame, bands: Sequence[tuple[str, int, int | None]] = S.AGE_BANDS
) -> DataFrame:
    """Respondents per age band (by default 15-30, 31-50, 51-70, 71+) and province, all years."""
    counts = T.count_by(_banded(survey, bands), ["banda", "provincia"])
    return counts.orderBy("banda", F.col("n").desc(), F.col("provincia").asc_nulls_last())


_BAND_SQL = (
    "CASE WHEN edad BETWEEN 15 AND 30 THEN '15-30' WHEN edad BETWEEN 31 AND 50 THEN '31-50' "
    "WHEN edad BETWEEN 51 AND 70 THEN '51-70' WHEN edad >= 71 THEN '71+' END"
)
AGE_BANDS_BY_PROVINCE_SQL = with_survey(
    f"SELECT banda, provincia, COUNT(*) AS n FROM "
    f"(SELECT {_BAND_SQL} AS banda, provincia FROM survey) WHERE banda IS NOT NULL "
    f"GROUP BY banda, provincia"
)


def age_bands_year_province(
    survey: DataFrame, bands: Sequence[tuple[str, int, int | None]] = S.AGE_BANDS
) -> DataFrame:
    """Respondents per age band and year, by province."""
    return T.pivot_table(_banded(survey, bands), ["banda", "anio"], "provincia", PROVINCE_VALUES)


AGE_BANDS_YEAR_PROVINCE_SQL = with_survey(
    f"SELECT banda, anio,\n  {count_cells('provincia', PROVINCE_VALUES)}\n"
    f"FROM (SELECT {_BAND_SQL} AS banda, * FROM survey) WHERE banda IS NOT NULL "
    f"GROUP BY banda, anio"
)


# --------------------------------------------------------- income and industry


def income_by_province(survey: DataFrame) -> DataFrame:
    """Total labour income per province, all years (income summed as stored)."""
    return T.rank_by(survey, "provincia", F.sum("ingreso_laboral"), "total_income")


INCOME_BY_PROVINCE_SQL = with_survey(
    "SELECT provincia, CAST(SUM(ingreso_laboral) AS BIGINT) AS total_income "
    "FROM survey GROUP BY provincia"
)


def industry_income_top_provinces(
    survey: DataFrame, k: int = 4, provinces: Sequence[str] | None = None
) -> DataFrame:
    """Income per industry within the ``k`` highest-income provinces.

    One scan: income is summed per (province, industry); province totals, and
    from them the top ``k``, come from those few aggregated rows.  A province
    total is the sum of its industry sums, which equals the direct sum.
    ``provinces`` pins the province list (in that order) instead.
    """
    by_industry = T.sum_by(survey, ["provincia", "rama_actividad"], "ingreso_laboral", "total_income")
    if provinces is None:
        totals = by_industry.groupBy("provincia").agg(F.sum("total_income").alias("_total"))
        order = Window.orderBy(F.col("_total").desc_nulls_last(), F.col("provincia").asc_nulls_last())
        top = totals.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    else:
        top = by_industry.sparkSession.createDataFrame(
            [(p, i + 1) for i, p in enumerate(provinces)], "provincia string, _rank int"
        )
    # At most k rows: a broadcast of proven size.
    top = F.broadcast(top.select(F.col("provincia").alias("_top"), "_rank"))
    joined = by_industry.join(top, F.col("provincia").eqNullSafe(F.col("_top")))
    return joined.select("provincia", "rama_actividad", "total_income", "_rank").orderBy(
        "_rank", F.col("total_income").desc_nulls_last(), F.col("rama_actividad").asc_nulls_last()
    ).drop("_rank")


INDUSTRY_INCOME_TOP_PROVINCES_SQL = with_survey(
    """, totals AS (
  SELECT provincia, SUM(ingreso_laboral) AS total FROM survey GROUP BY provincia
), top AS (
  SELECT provincia FROM totals ORDER BY total DESC NULLS LAST, provincia ASC NULLS LAST LIMIT 4
)
SELECT s.provincia, s.rama_actividad, CAST(SUM(s.ingreso_laboral) AS BIGINT) AS total_income
FROM survey s JOIN top t ON s.provincia IS NOT DISTINCT FROM t.provincia
GROUP BY s.provincia, s.rama_actividad"""
)


def income_year_province(survey: DataFrame, values: Values = PROVINCE_VALUES) -> DataFrame:
    """Total labour income, year by province."""
    return T.pivot_table(survey, ["anio"], "provincia", values, F.sum("ingreso_laboral"))


INCOME_YEAR_PROVINCE_SQL = with_survey(
    f"SELECT anio,\n  {sum_cells('provincia', 'ingreso_laboral', PROVINCE_VALUES)}\n"
    f"FROM survey GROUP BY anio"
)


def max_income_by_occupation(survey: DataFrame, province: str = S.DEFAULT_PROVINCE) -> DataFrame:
    """Highest labour income per occupation group in one province."""
    return T.rank_by(
        survey.where(C.in_province(province)), "grupo_ocupacion", F.max("ingreso_laboral"), "max_income"
    )


MAX_INCOME_BY_OCCUPATION_SQL = with_survey(
    f"SELECT grupo_ocupacion, MAX(ingreso_laboral) AS max_income FROM survey "
    f"WHERE provincia = {quote(S.DEFAULT_PROVINCE)} GROUP BY grupo_ocupacion"
)


def top_province_for_industry(survey: DataFrame, industry: str = S.AGRICULTURE) -> DataFrame:
    """The province with most respondents in ``industry``; ties go to the first name."""
    counts = T.count_by(survey.where(F.col("rama_actividad") == industry), ["provincia"])
    return T.top_one(counts, "n", ["provincia"])


TOP_PROVINCE_FOR_INDUSTRY_SQL = with_survey(
    f"SELECT provincia, COUNT(*) AS n FROM survey WHERE rama_actividad = {quote(S.AGRICULTURE)} "
    f"GROUP BY provincia ORDER BY n DESC, provincia ASC NULLS LAST LIMIT 1"
)


# ------------------------------------------------------------------ education


def literacy_by_province(survey: DataFrame) -> DataFrame:
    """Respondents whose education level is a literacy centre, per province."""
    return _rank_provinces(survey.where(C.literacy_centre()))


LITERACY_BY_PROVINCE_SQL = _rank_sql(LITERACY_SQL)


def literacy_area_share(survey: DataFrame, province: str = "Chimborazo") -> DataFrame:
    """Urban and rural counts and shares of literacy-centre respondents in one province."""
    cohort = survey.where(C.literacy_centre() & C.in_province(province))
    return T.share_of_total(cohort, "area").orderBy(
        F.col("n").desc(), F.col("area").asc_nulls_last()
    )


LITERACY_AREA_SHARE_SQL = with_survey(
    f"SELECT area, COUNT(*) AS n, 100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER () AS pct "
    f"FROM survey WHERE {LITERACY_SQL} AND provincia = 'Chimborazo' GROUP BY area"
)


def literacy_year_province(survey: DataFrame, values: Values = PROVINCE_VALUES) -> DataFrame:
    """Literacy-centre respondents, year by province."""
    return _province_wide(survey.where(C.literacy_centre()), values)


LITERACY_YEAR_PROVINCE_SQL = _province_wide_sql(LITERACY_SQL)


# ---------------------------------------------------------- employment status


def status_by_year(survey: DataFrame, values: Values = STATUS_VALUES) -> DataFrame:
    """Respondents, year by activity status."""
    return T.pivot_table(survey, ["anio"], "condicion_actividad", values)


STATUS_BY_YEAR_SQL = with_survey(
    f"SELECT anio,\n  {count_cells('condicion_actividad', STATUS_VALUES)}\n"
    f"FROM survey GROUP BY anio"
)


def status_share_by_year(survey: DataFrame) -> DataFrame:
    """Each activity status as a percentage of its year's listed statuses."""
    return T.share_within_group(survey, ["anio"], "condicion_actividad", S.STATUS_LABELS).orderBy(
        "anio", "condicion_actividad"
    )


def _share_sql(category: str, labels: Sequence[str], where: str = "TRUE") -> str:
    return with_survey(
        f"SELECT anio, {category}, COUNT(*) AS n,\n"
        f"  100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY anio) AS pct\n"
        f"FROM survey WHERE {where} AND {in_list(category, labels)} GROUP BY anio, {category}"
    )


STATUS_SHARE_BY_YEAR_SQL = _share_sql("condicion_actividad", S.STATUS_LABELS)


def unemployed_by_province(
    survey: DataFrame, years: Sequence[int] = S.DEFAULT_YEARS
) -> DataFrame:
    """Unemployed respondents per province for each chosen year, zero years kept."""
    return T.counts_for_years(survey.where(C.unemployed()), "provincia", years)


UNEMPLOYED_BY_PROVINCE_SQL = _years_sql(UNEMPLOYED_SQL, S.DEFAULT_YEARS)


def unemployed_year_province(survey: DataFrame, values: Values = PROVINCE_VALUES) -> DataFrame:
    """Unemployed respondents (open or hidden), year by province."""
    return _province_wide(survey.where(C.unemployed()), values)


UNEMPLOYED_YEAR_PROVINCE_SQL = _province_wide_sql(UNEMPLOYED_SQL)


def open_unemployment_by_province(survey: DataFrame) -> DataFrame:
    """Respondents in open unemployment per province, all years."""
    return _rank_provinces(survey.where(C.status_in(S.OPEN_UNEMPLOYMENT)))


OPEN_UNEMPLOYMENT_BY_PROVINCE_SQL = _rank_sql(
    f"condicion_actividad = {quote(S.OPEN_UNEMPLOYMENT)}"
)


def employed_by_province(
    survey: DataFrame, years: Sequence[int] = S.DEFAULT_YEARS, as_published: bool = False
) -> DataFrame:
    """Employed respondents per province for each chosen year, zero years kept.

    ``as_published=True`` reproduces the published figures, which counted
    every respondent with a known status.
    """
    return T.counts_for_years(survey.where(C.employed(as_published)), "provincia", years)


EMPLOYED_BY_PROVINCE_SQL = _years_sql(EMPLOYED_SQL, S.DEFAULT_YEARS)
EMPLOYED_BY_PROVINCE_AS_PUBLISHED_SQL = _years_sql(EMPLOYED_AS_PUBLISHED_SQL, S.DEFAULT_YEARS)


def employed_year_province(
    survey: DataFrame, as_published: bool = False, values: Values = PROVINCE_VALUES
) -> DataFrame:
    """Employed respondents, year by province (see ``employed_by_province``)."""
    return _province_wide(survey.where(C.employed(as_published)), values)


EMPLOYED_YEAR_PROVINCE_SQL = _province_wide_sql(EMPLOYED_SQL)
EMPLOYED_YEAR_PROVINCE_AS_PUBLISHED_SQL = _province_wide_sql(EMPLOYED_AS_PUBLISHED_SQL)


def adequate_by_province(survey: DataFrame, years: Sequence[int] = S.DEFAULT_YEARS) -> DataFrame:
    """Respondents in adequate employment per province for each chosen year."""
    return T.counts_for_years(survey.where(C.status_in(S.ADEQUATE)), "provincia", years)


ADEQUATE_BY_PROVINCE_SQL = _years_sql(f"condicion_actividad = {quote(S.ADEQUATE)}", S.DEFAULT_YEARS)


def adequate_year_province(survey: DataFrame, values: Values = PROVINCE_VALUES) -> DataFrame:
    """Respondents in adequate employment, year by province."""
    return _province_wide(survey.where(C.status_in(S.ADEQUATE)), values)


ADEQUATE_YEAR_PROVINCE_SQL = _province_wide_sql(f"condicion_actividad = {quote(S.ADEQUATE)}")


def adequate_total_by_province(survey: DataFrame) -> DataFrame:
    """Respondents in adequate employment per province, all years."""
    return _rank_provinces(survey.where(C.status_in(S.ADEQUATE)))


ADEQUATE_TOTAL_BY_PROVINCE_SQL = _rank_sql(f"condicion_actividad = {quote(S.ADEQUATE)}")


# --------------------------------------------------------------------- sector


def sector_by_year(survey: DataFrame, values: Values = SECTOR_VALUES) -> DataFrame:
    """Respondents, year by employment sector, with a column for missing sector."""
    return T.pivot_table(survey, ["anio"], "sectorizacion", values)


SECTOR_BY_YEAR_SQL = with_survey(
    f"SELECT anio,\n  {count_cells('sectorizacion', SECTOR_VALUES)}\nFROM survey GROUP BY anio"
)


def sector_share_by_year(survey: DataFrame) -> DataFrame:
    """Each sector as a percentage of its year, missing sector excluded."""
    return T.share_within_group(survey, ["anio"], "sectorizacion", S.SECTOR_LABELS).orderBy(
        "anio", "sectorizacion"
    )


SECTOR_SHARE_BY_YEAR_SQL = _share_sql("sectorizacion", S.SECTOR_LABELS)


def province_sector_by_year(
    survey: DataFrame, province: str = S.DEFAULT_PROVINCE, values: Values = SECTOR_VALUES
) -> DataFrame:
    """One province's respondents, year by employment sector."""
    return sector_by_year(survey.where(C.in_province(province)), values)


PROVINCE_SECTOR_BY_YEAR_SQL = with_survey(
    f"SELECT anio,\n  {count_cells('sectorizacion', SECTOR_VALUES)}\n"
    f"FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)} GROUP BY anio"
)


def province_sector_share_by_year(
    survey: DataFrame, province: str = S.DEFAULT_PROVINCE
) -> DataFrame:
    """Each sector as a percentage of its year within one province, missing sector excluded."""
    return sector_share_by_year(survey.where(C.in_province(province)))


PROVINCE_SECTOR_SHARE_BY_YEAR_SQL = _share_sql(
    "sectorizacion", S.SECTOR_LABELS, f"provincia = {quote(S.DEFAULT_PROVINCE)}"
)


def province_sector_rate(survey: DataFrame, province: str = S.DEFAULT_PROVINCE) -> DataFrame:
    """Sector percentages over all years in one province, missing sector included.

    Exactly five rows (NULL sector, then the four sectors), zeros kept; the
    denominator is every row of the province.  ``pct_label`` prints the share
    with three decimals and a '%'.
    """
    shares = T.share_of_listed(
        survey.where(C.in_province(province)), "sectorizacion", [None, *S.SECTOR_LABELS]
    )
    return T.with_percent_label(shares.select("sectorizacion", "n", "pct"))


PROVINCE_SECTOR_RATE_SQL = with_survey(
    f"""SELECT l.sectorizacion, COUNT(s.provincia) AS n,
  CASE WHEN t.total = 0 THEN NULL ELSE 100.0::DOUBLE * COUNT(s.provincia) / t.total END AS pct,
  CASE WHEN t.total = 0 THEN NULL ELSE printf('%.3f%%',
    round(100.0::DOUBLE * COUNT(s.provincia) / t.total, 3)) END AS pct_label
FROM (VALUES (NULL), {', '.join(f'({quote(v)})' for v in S.SECTOR_LABELS)}) l(sectorizacion)
CROSS JOIN (SELECT COUNT(*) AS total FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)}) t
LEFT JOIN (SELECT * FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)}) s
  ON s.sectorizacion IS NOT DISTINCT FROM l.sectorizacion
GROUP BY l.sectorizacion, t.total"""
)


# ------------------------------------------------- province profile, headlines


def _gender_wide(cohort: DataFrame) -> DataFrame:
    return T.pivot_table(cohort, ["anio"], "genero", GENDER_VALUES)


def _gender_wide_sql(where: str) -> str:
    return with_survey(
        f"SELECT anio,\n  {count_cells('genero', GENDER_VALUES)}\n"
        f"FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)} AND {where} GROUP BY anio"
    )


def province_unemployed_by_gender(
    survey: DataFrame, province: str = S.DEFAULT_PROVINCE
) -> DataFrame:
    """One province's unemployed respondents, year by gender."""
    return _gender_wide(survey.where(C.in_province(province) & C.unemployed()))


PROVINCE_UNEMPLOYED_BY_GENDER_SQL = _gender_wide_sql(UNEMPLOYED_SQL)


def province_employed_by_gender(
    survey: DataFrame, province: str = S.DEFAULT_PROVINCE, as_published: bool = False
) -> DataFrame:
    """One province's employed respondents, year by gender (see ``employed_by_province``)."""
    return _gender_wide(survey.where(C.in_province(province) & C.employed(as_published)))


PROVINCE_EMPLOYED_BY_GENDER_SQL = _gender_wide_sql(EMPLOYED_SQL)
PROVINCE_EMPLOYED_BY_GENDER_AS_PUBLISHED_SQL = _gender_wide_sql(EMPLOYED_AS_PUBLISHED_SQL)


def province_ethnicity_share(survey: DataFrame, province: str = S.DEFAULT_PROVINCE) -> DataFrame:
    """Percentage of each of the eight ethnic groups in one province, zeros kept.

    The denominator is every row of the province, NULL and unlisted ethnicity
    included, so the shares may add up to less than 100.
    """
    shares = T.share_of_listed(survey.where(C.in_province(province)), "etnia", S.ETHNIC_LABELS)
    return shares.select("etnia", "n", "pct")


def _ethnicity_sql(select: str) -> str:
    labels = ", ".join(f"({quote(v)}, {quote(s)})" for v, s in zip(S.ETHNIC_LABELS, S.ETHNIC_SHORT_NAMES))
    return with_survey(
        f"""SELECT {select}
FROM (VALUES {labels}) l(etnia, corto)
CROSS JOIN (SELECT COUNT(*) AS total FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)}) t
LEFT JOIN (SELECT * FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)}) s
  ON s.etnia = l.etnia
GROUP BY l.etnia, l.corto, t.total"""
    )


PROVINCE_ETHNICITY_SHARE_SQL = _ethnicity_sql(
    "l.etnia, COUNT(s.etnia) AS n, "
    "CASE WHEN t.total = 0 THEN NULL ELSE 100.0::DOUBLE * COUNT(s.etnia) / t.total END AS pct"
)


def province_ethnicity_table(survey: DataFrame, province: str = S.DEFAULT_PROVINCE) -> DataFrame:
    """One province's ethnic shares with short names, truncated to two decimals."""
    shares = T.share_of_listed(
        survey.where(C.in_province(province)), "etnia", S.ETHNIC_LABELS, S.ETHNIC_SHORT_NAMES
    )
    return shares.select("etnia", truncated_percent("n", "_total").alias("porcentaje"))


PROVINCE_ETHNICITY_TABLE_SQL = _ethnicity_sql(
    "l.corto AS etnia, CAST((COUNT(s.etnia) * 10000) // NULLIF(t.total, 0) AS DOUBLE) / 100 AS porcentaje"
)


def province_respondents(survey: DataFrame, province: str = S.DEFAULT_PROVINCE) -> DataFrame:
    """Number of survey rows in one province, all years."""
    return T.count_rows(survey.where(C.in_province(province)))


PROVINCE_RESPONDENTS_SQL = with_survey(
    f"SELECT COUNT(*) AS n FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)}"
)


def survey_summary(survey: DataFrame) -> DataFrame:
    """Number of survey rows and of distinct (non-NULL) years."""
    return survey.agg(T.n_rows().alias("n"), F.count_distinct("anio").alias("n_years"))


SURVEY_SUMMARY_SQL = with_survey("SELECT COUNT(*) AS n, COUNT(DISTINCT anio) AS n_years FROM survey")


def unemployment_rate_by_year(survey: DataFrame) -> DataFrame:
    """Open plus hidden unemployed as a percentage of respondents with a known status."""
    counts = survey.groupBy("anio").agg(
        F.count_if(C.unemployed()).alias("n_unemployed"),
        F.count("condicion_actividad").alias("n_known"),
    )
    return counts.withColumn("pct", percent(F.col("n_unemployed"), F.col("n_known"))).orderBy("anio")


UNEMPLOYMENT_RATE_BY_YEAR_SQL = with_survey(
    f"""SELECT anio, COUNT(*) FILTER (WHERE {UNEMPLOYED_SQL}) AS n_unemployed,
  COUNT(condicion_actividad) AS n_known,
  CASE WHEN COUNT(condicion_actividad) = 0 THEN NULL
       ELSE 100.0::DOUBLE * COUNT(*) FILTER (WHERE {UNEMPLOYED_SQL}) / COUNT(condicion_actividad) END AS pct
FROM survey GROUP BY anio"""
)
