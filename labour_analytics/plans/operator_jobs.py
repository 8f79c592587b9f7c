"""Each survey operator on its own, as a job over a folder of survey tables.

These run one operator on the prepared survey (or on the raw tables), with
the survey's standard literals, so every building block can be run, timed
and checked by itself.  Their ``*_SQL`` statements state the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.functions import cohorts as C
from labour_analytics.operators import tabulate as T
from labour_analytics.operators.joins import join_dimension
from labour_analytics.operators.prepare import decode_values
from labour_analytics.plans.analyses import PROVINCE_VALUES
from labour_analytics.plans.sql_text import count_cells, quote, sum_cells, with_survey
from labour_analytics.plans.survey_jobs import survey
from labour_analytics.sources import tables

SURVEY_VIEW = "survey"
INCOME_RANKING_SQL_TEXT = (
    "SELECT provincia, SUM(ingreso_laboral) AS total_income FROM survey "
    "GROUP BY provincia ORDER BY 2 DESC NULLS LAST, 1"
)


def sql_over_view(df: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Publish ``df`` as a temporary view and query it in SQL (named parameters allowed)."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=args)


def sql_over_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income ranking written in SQL over the survey published as a view."""
    return sql_over_view(survey(spark, tables_dir), SURVEY_VIEW, INCOME_RANKING_SQL_TEXT)


SQL_OVER_SURVEY_SQL = with_survey(
    "SELECT provincia, CAST(SUM(ingreso_laboral) AS BIGINT) AS total_income FROM survey GROUP BY provincia"
)


def decode_province_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents with province codes replaced by names from the built-in list."""
    return decode_values(tables.respondents(spark, tables_dir), "provincia", S.PROVINCE_NAMES)


DECODE_PROVINCE_CODES_SQL = (
    "SELECT id_persona, anio, mes, COALESCE(p.nombre_provincia, r.provincia) AS provincia, "
    + ", ".join(f"r.{c}" for c in S.SURVEY_COLUMNS[4:])
    + " FROM respondents r LEFT JOIN provinces p ON r.provincia = p.codigo_provincia"
)


def join_cantons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents inner-joined to cantons on differently named keys."""
    return join_dimension(
        tables.respondents(spark, tables_dir), tables.cantons(spark, tables_dir), "canton", "idCanton"
    )


JOIN_CANTONS_SQL = "SELECT r.*, c.* FROM respondents r JOIN cantons c ON r.canton = c.idCanton"


def drop_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined table without its two join keys."""
    return join_cantons(spark, tables_dir).drop("canton", "idCanton")


DROP_JOIN_KEYS_SQL = (
    f"SELECT {', '.join('r.' + c for c in S.SURVEY_COLUMNS if c != 'canton')}, c.cantones "
    "FROM respondents r JOIN cantons c ON r.canton = c.idCanton"
)


def alias_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and income total renamed to display names with spaces and accents."""
    totals = survey(spark, tables_dir).groupBy("anio").agg(F.sum("ingreso_laboral").alias("total"))
    return totals.select(F.col("anio").alias("Año"), F.col("total").alias("Total de ingresos"))


ALIAS_COLUMNS_SQL = with_survey(
    'SELECT anio AS "Año", CAST(SUM(ingreso_laboral) AS BIGINT) AS "Total de ingresos" FROM survey GROUP BY anio'
)


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows of one province."""
    return survey(spark, tables_dir).where(C.in_province(S.DEFAULT_PROVINCE))


FILTER_EQUALS_SQL = with_survey(f"SELECT * FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)}")


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows aged 15 to 17 (inclusive)."""
    return survey(spark, tables_dir).where(C.minors())


FILTER_RANGE_SQL = with_survey("SELECT * FROM survey WHERE edad BETWEEN 15 AND 17")


def filter_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conjunction: minors in adequate employment in 2019."""
    return survey(spark, tables_dir).where(
        C.minors() & (F.col("anio") == S.DEFAULT_YEAR) & C.status_in(S.ADEQUATE)
    )


FILTER_ALL_SQL = with_survey(
    f"SELECT * FROM survey WHERE edad BETWEEN 15 AND 17 AND anio = {S.DEFAULT_YEAR} "
    f"AND condicion_actividad = {quote(S.ADEQUATE)}"
)


def filter_any_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disjunction of equalities: open or hidden unemployment."""
    return survey(spark, tables_dir).where(C.unemployed())


FILTER_ANY_OF_SQL = with_survey(
    f"SELECT * FROM survey WHERE condicion_actividad IN ({quote(S.OPEN_UNEMPLOYMENT)}, {quote(S.HIDDEN_UNEMPLOYMENT)})"
)


def filter_not_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employed: a known status that is neither open nor hidden unemployment."""
    return survey(spark, tables_dir).where(C.employed())


FILTER_NOT_EQUAL_SQL = with_survey(
    f"SELECT * FROM survey WHERE condicion_actividad IS NOT NULL AND condicion_actividad NOT IN "
    f"({quote(S.OPEN_UNEMPLOYMENT)}, {quote(S.HIDDEN_UNEMPLOYMENT)})"
)


def filter_not_equal_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published always-true filter ``status != open OR status != hidden``."""
    return survey(spark, tables_dir).where(C.employed(as_published=True))


FILTER_NOT_EQUAL_AS_PUBLISHED_SQL = with_survey(
    f"SELECT * FROM survey WHERE condicion_actividad != {quote(S.OPEN_UNEMPLOYMENT)} "
    f"OR condicion_actividad != {quote(S.HIDDEN_UNEMPLOYMENT)}"
)


def filter_is_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows with no employment sector."""
    return survey(spark, tables_dir).where(F.col("sectorizacion").isNull())


FILTER_IS_NULL_SQL = with_survey("SELECT * FROM survey WHERE sectorizacion IS NULL")


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey row count as a one-row table."""
    return T.count_rows(survey(spark, tables_dir))


COUNT_ROWS_SQL = with_survey("SELECT COUNT(*) AS n FROM survey")


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows per province."""
    return T.count_by(survey(spark, tables_dir), ["provincia"])


COUNT_BY_SQL = with_survey("SELECT provincia, COUNT(*) AS n FROM survey GROUP BY provincia")


def sum_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total labour income per year."""
    return T.sum_by(survey(spark, tables_dir), ["anio"], "ingreso_laboral", "total_income")


SUM_BY_SQL = with_survey(
    "SELECT anio, CAST(SUM(ingreso_laboral) AS BIGINT) AS total_income FROM survey GROUP BY anio"
)


def max_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest labour income per occupation group."""
    return T.max_by_group(survey(spark, tables_dir), ["grupo_ocupacion"], "ingreso_laboral", "max_income")


MAX_BY_GROUP_SQL = with_survey(
    "SELECT grupo_ocupacion, MAX(ingreso_laboral) AS max_income FROM survey GROUP BY grupo_ocupacion"
)


def conditional_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployed per province counted in 2019 only, provinces with none in 2019 kept at 0."""
    return T.conditional_count(
        survey(spark, tables_dir).where(C.unemployed()),
        ["provincia"],
        {"n": F.col("anio") == S.DEFAULT_YEAR},
    )


CONDITIONAL_COUNT_SQL = with_survey(
    f"SELECT provincia, COUNT(*) FILTER (WHERE anio = {S.DEFAULT_YEAR}) AS n FROM survey "
    f"WHERE condicion_actividad IN ({quote(S.OPEN_UNEMPLOYMENT)}, {quote(S.HIDDEN_UNEMPLOYMENT)}) GROUP BY provincia"
)


def share_within_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gender's percentage of its year."""
    return T.share_within_group(survey(spark, tables_dir), ["anio"], "genero", S.GENDER_LABELS)


SHARE_WITHIN_GROUP_SQL = with_survey(
    f"SELECT anio, genero, COUNT(*) AS n, 100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY anio) AS pct "
    f"FROM survey WHERE genero IN ({quote(S.MALE)}, {quote(S.FEMALE)}) GROUP BY anio, genero"
)


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's percentage of all survey rows, NULL area as its own row."""
    return T.share_of_total(survey(spark, tables_dir), "area")


SHARE_OF_TOTAL_SQL = with_survey(
    "SELECT area, COUNT(*) AS n, 100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM survey GROUP BY area"
)


def pivot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows, year by province."""
    return T.pivot_table(survey(spark, tables_dir), ["anio"], "provincia", PROVINCE_VALUES)


PIVOT_COUNT_SQL = with_survey(
    f"SELECT anio,\n  {count_cells('provincia', PROVINCE_VALUES)}\nFROM survey GROUP BY anio"
)


def pivot_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total labour income, year by province."""
    return T.pivot_table(
        survey(spark, tables_dir), ["anio"], "provincia", PROVINCE_VALUES,
        F.sum(F.col("ingreso_laboral").cast("long")),
    )


PIVOT_SUM_SQL = with_survey(
    f"SELECT anio,\n  {sum_cells('provincia', 'ingreso_laboral', PROVINCE_VALUES)}\nFROM survey GROUP BY anio"
)


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 provinces with most literacy-centre respondents."""
    counts = T.count_by(survey(spark, tables_dir).where(C.literacy_centre()), ["provincia"])
    return T.top_k(counts, "n", ["provincia"], 20)


TOP_K_SQL = with_survey(
    f"SELECT provincia, COUNT(*) AS n FROM survey WHERE nivel_de_instruccion = {quote(S.LITERACY_CENTRE)} "
    "GROUP BY provincia ORDER BY n DESC, provincia ASC NULLS LAST LIMIT 20"
)


def top_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The province with most respondents."""
    return T.top_one(T.count_by(survey(spark, tables_dir), ["provincia"]), "n", ["provincia"])


TOP_ONE_SQL = with_survey(
    "SELECT provincia, COUNT(*) AS n FROM survey GROUP BY provincia ORDER BY n DESC, provincia ASC NULLS LAST LIMIT 1"
)


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows of one province, by year and month, then person."""
    return (
        survey(spark, tables_dir)
        .where(C.in_province(S.DEFAULT_PROVINCE))
        .orderBy("anio", "mes", "id_persona")
    )


SORT_ROWS_SQL = with_survey(f"SELECT * FROM survey WHERE provincia = {quote(S.DEFAULT_PROVINCE)}")


def format_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's share of all rows with a printed three-decimal label."""
    return T.with_percent_label(T.share_of_total(survey(spark, tables_dir), "area"))


FORMAT_PERCENT_SQL = with_survey(
    """SELECT area, n, pct, printf('%.3f%%', round(pct, 3)) AS pct_label FROM (
  SELECT area, COUNT(*) AS n, 100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM survey GROUP BY area)"""
)
