"""Labour-market indicators, income distribution and panel flows.

These extend the survey's tabulations with the rates a labour-statistics
team publishes: adequate employment, underemployment and unemployment rates,
the same by canton, youth and gender, weighted population figures, exact
income deciles, top earners and status flows between consecutive waves.

Every job is one scan of the survey with a hash aggregation (map-side partial
step first), so skewed groups cost nothing extra; the few windows run over
aggregated rows.  Statements ending in ``_SQL`` state the same results for
DuckDB and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.functions import cohorts as C
from labour_analytics.functions.numbers import percent, weight_sum
from labour_analytics.operators import tabulate as T
from labour_analytics.operators.quality import dedupe_rows
from labour_analytics.plans.analyses import ETHNIC_VALUES
from labour_analytics.plans.sql_text import count_cells, in_list, quote, with_survey

UNEMPLOYED_SQL = in_list("condicion_actividad", S.UNEMPLOYED_LABELS)
UNDEREMPLOYED_SQL = in_list("condicion_actividad", S.UNDEREMPLOYED_LABELS)
ADEQUATE_SQL = f"condicion_actividad = {quote(S.ADEQUATE)}"
REPORTED_INCOME_SQL = f"ingreso_laboral IS NOT NULL AND ingreso_laboral <> {S.INCOME_SENTINEL}"


def _pct_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} = 0 THEN NULL ELSE 100.0::DOUBLE * {part} / {whole} END"


def _indicator_counts() -> list[Column]:
    return [
        T.n_rows().alias("n"),
        F.count("condicion_actividad").alias("n_known"),
        F.count_if(C.status_in(S.ADEQUATE)).alias("n_adequate"),
        F.count_if(C.status_in(*S.UNDEREMPLOYED_LABELS)).alias("n_underemployed"),
        F.count_if(C.unemployed()).alias("n_unemployed"),
    ]


def _with_rates(counts: DataFrame) -> DataFrame:
    known = F.col("n_known")
    return counts.select(
        *counts.columns,
        percent(F.col("n_adequate"), known).alias("pct_adequate"),
        percent(F.col("n_underemployed"), known).alias("pct_underemployed"),
        percent(F.col("n_unemployed"), known).alias("pct_unemployed"),
    )


def labour_indicators_by_year(survey: DataFrame) -> DataFrame:
    """Adequate employment, underemployment and unemployment rates per year.

    Rates are over respondents with a known activity status.
    """
    return _with_rates(survey.groupBy("anio").agg(*_indicator_counts())).orderBy("anio")


def labour_indicators_by_province_year(survey: DataFrame) -> DataFrame:
    """The headline counts and rates for every (year, province), in one pass."""
    return _with_rates(survey.groupBy("anio", "provincia").agg(*_indicator_counts())).orderBy(
        "anio", "provincia"
    )


def _indicators_sql(keys: str) -> str:
    counts = (
        f"SELECT {keys}, COUNT(*) AS n, COUNT(condicion_actividad) AS n_known,\n"
        f"  COUNT(*) FILTER (WHERE {ADEQUATE_SQL}) AS n_adequate,\n"
        f"  COUNT(*) FILTER (WHERE {UNDEREMPLOYED_SQL}) AS n_underemployed,\n"
        f"  COUNT(*) FILTER (WHERE {UNEMPLOYED_SQL}) AS n_unemployed\n"
        f"FROM survey GROUP BY {keys}"
    )
    return with_survey(
        f", counts AS ({counts})\nSELECT *, {_pct_sql('n_adequate', 'n_known')} AS pct_adequate,\n"
        f"  {_pct_sql('n_underemployed', 'n_known')} AS pct_underemployed,\n"
        f"  {_pct_sql('n_unemployed', 'n_known')} AS pct_unemployed FROM counts"
    )


LABOUR_INDICATORS_BY_YEAR_SQL = _indicators_sql("anio")
LABOUR_INDICATORS_BY_PROVINCE_YEAR_SQL = _indicators_sql("anio, provincia")


def _unemployment_counts() -> list[Column]:
    return [
        F.count("condicion_actividad").alias("n_known"),
        F.count_if(C.unemployed()).alias("n_unemployed"),
    ]


def _unemployment_sql(keys: str, where: str = "TRUE") -> str:
    return with_survey(
        f"SELECT {keys}, COUNT(condicion_actividad) AS n_known,\n"
        f"  COUNT(*) FILTER (WHERE {UNEMPLOYED_SQL}) AS n_unemployed,\n"
        f"  {_pct_sql(f'COUNT(*) FILTER (WHERE {UNEMPLOYED_SQL})', 'COUNT(condicion_actividad)')} AS pct\n"
        f"FROM survey WHERE {where} GROUP BY {keys}"
    )


def canton_unemployment_ranking(survey: DataFrame) -> DataFrame:
    """Unemployment rate per canton, highest first.

    Canton names compare exactly, so two spellings of one code are two rows.
    """
    counts = survey.groupBy("provincia", "cantones").agg(*_unemployment_counts())
    rated = counts.withColumn("pct", percent(F.col("n_unemployed"), F.col("n_known")))
    return rated.orderBy(F.col("pct").desc_nulls_last(), "provincia", "cantones")


CANTON_UNEMPLOYMENT_RANKING_SQL = _unemployment_sql("provincia, cantones")


def youth_unemployment_by_province(survey: DataFrame) -> DataFrame:
    """Unemployment rate of respondents aged 15 to 24, per province, all years."""
    counts = survey.where(C.youth()).groupBy("provincia").agg(*_unemployment_counts())
    rated = counts.withColumn("pct", percent(F.col("n_unemployed"), F.col("n_known")))
    return rated.orderBy(F.col("pct").desc_nulls_last(), F.col("provincia").asc_nulls_last())


YOUTH_UNEMPLOYMENT_BY_PROVINCE_SQL = _unemployment_sql("provincia", "edad BETWEEN 15 AND 24")


def gender_income_gap_by_province(survey: DataFrame) -> DataFrame:
    """Mean labour income of men and of women per province, and the gap.

    Only answered incomes (not NULL, not 999999) of respondents recorded as
    men or women count.  ``gap_pct`` is the women's shortfall as a share of
    the men's mean.
    """
    used = survey.where(C.reported_income() & F.col("genero").isin(*S.GENDER_LABELS))
    income = F.col("ingreso_laboral").cast("long")
    genero = F.col("genero")

    def mean(label: str) -> Column:
        selected = F.when(genero == label, income)
        return F.try_divide(F.sum(selected).cast("double"), F.count(selected).cast("double"))

    means = used.groupBy("provincia").agg(
        mean(S.MALE).alias("mean_hombre"), mean(S.FEMALE).alias("mean_mujer")
    )
    gap = F.try_divide(
        F.lit(100.0) * (F.col("mean_hombre") - F.col("mean_mujer")), F.col("mean_hombre")
    )
    return means.withColumn("gap_pct", gap).orderBy(F.col("provincia").asc_nulls_last())


GENDER_INCOME_GAP_BY_PROVINCE_SQL = with_survey(
    f""", means AS (
  SELECT provincia,
    CAST(SUM(ingreso_laboral) FILTER (WHERE genero = {quote(S.MALE)}) AS DOUBLE)
      / NULLIF(COUNT(ingreso_laboral) FILTER (WHERE genero = {quote(S.MALE)}), 0) AS mean_hombre,
    CAST(SUM(ingreso_laboral) FILTER (WHERE genero = {quote(S.FEMALE)}) AS DOUBLE)
      / NULLIF(COUNT(ingreso_laboral) FILTER (WHERE genero = {quote(S.FEMALE)}), 0) AS mean_mujer
  FROM survey
  WHERE {REPORTED_INCOME_SQL} AND genero IN ({quote(S.MALE)}, {quote(S.FEMALE)})
  GROUP BY provincia
)
SELECT provincia, mean_hombre, mean_mujer,
  CASE WHEN mean_hombre = 0 THEN NULL
       ELSE 100.0::DOUBLE * (mean_hombre - mean_mujer) / mean_hombre END AS gap_pct
FROM means"""
)


def weighted_population_by_province(survey: DataFrame) -> DataFrame:
    """Population represented per (year, province): the sum of expansion factors.
    """
    return (
        survey.groupBy("anio", "provincia")
        .agg(T.n_rows().alias("n"), weight_sum(F.col("factor_expansion")).alias("weighted_n"))
        .orderBy("anio", "provincia")
    )


def _weight_sum_sql(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(28,9))) AS DOUBLE)"


WEIGHTED_POPULATION_BY_PROVINCE_SQL = with_survey(
    f"SELECT anio, provincia, COUNT(*) AS n, {_weight_sum_sql('factor_expansion')} AS weighted_n "
    f"FROM survey GROUP BY anio, provincia"
)


def weighted_unemployment_rate_by_year(survey: DataFrame) -> DataFrame:
    """Population-weighted unemployment rate per year.

    Rows count only with a known status and a known weight.
    """
    weight = F.when(C.known_status() & F.col("factor_expansion").isNotNull(), F.col("factor_expansion"))
    sums = survey.groupBy("anio").agg(
        weight_sum(weight).alias("weight_known"),
        weight_sum(F.when(C.unemployed(), weight)).alias("weight_unemployed"),
    )
    return sums.withColumn(
        "pct", F.try_divide(F.lit(100.0) * F.col("weight_unemployed"), F.col("weight_known"))
    ).orderBy("anio")


WEIGHTED_UNEMPLOYMENT_RATE_BY_YEAR_SQL = with_survey(
    f""", sums AS (
  SELECT anio,
    {_weight_sum_sql('CASE WHEN condicion_actividad IS NOT NULL THEN factor_expansion END')} AS weight_known,
    {_weight_sum_sql(f'CASE WHEN {UNEMPLOYED_SQL} THEN factor_expansion END')} AS weight_unemployed
  FROM survey GROUP BY anio
)
SELECT anio, weight_known, weight_unemployed,
  CASE WHEN weight_known = 0 THEN NULL ELSE 100.0::DOUBLE * weight_unemployed / weight_known END AS pct
FROM sums"""
)


def respondent_status_transitions(respondents: DataFrame) -> DataFrame:
    """Flows between activity statuses of panel respondents in consecutive waves.

    A pair is two distinct rows of one person whose waves are exactly three
    months apart; every combination counts when a person has several rows in
    a wave.  Pairs are never built row by row: rows are first reduced to
    counts per (person, wave, status), and the join multiplies those counts,
    so a person with many rows costs at most one row per status.
    """
    per_status = (
        dedupe_rows(respondents.where(F.col("id_persona").isNotNull()))
        .withColumn("_wave", F.col("anio") * 12 + F.col("mes"))
        .where(F.col("_wave").isNotNull())
        .groupBy("id_persona", "_wave", "condicion_actividad")
        .agg(T.n_rows().alias("_n"))
    )
    first = per_status.select(
        "id_persona",
        (F.col("_wave") + 3).alias("_next"),
        F.col("condicion_actividad").alias("estado_desde"),
        F.col("_n").alias("_n_desde"),
    )
    second = per_status.select(
        F.col("id_persona").alias("_id"),
        F.col("_wave").alias("_wave_hasta"),
        F.col("condicion_actividad").alias("estado_hasta"),
        F.col("_n").alias("_n_hasta"),
    )
    pairs = first.join(
        second, (F.col("id_persona") == F.col("_id")) & (F.col("_next") == F.col("_wave_hasta"))
    )
    return (
        pairs.groupBy("estado_desde", "estado_hasta")
        .agg(F.sum(F.col("_n_desde") * F.col("_n_hasta")).alias("n"))
        .orderBy(F.col("estado_desde").asc_nulls_last(), F.col("estado_hasta").asc_nulls_last())
    )


RESPONDENT_STATUS_TRANSITIONS_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM respondents WHERE id_persona IS NOT NULL
), waves AS (
  SELECT id_persona, anio * 12 + mes AS wave, condicion_actividad FROM rows
  WHERE anio IS NOT NULL AND mes IS NOT NULL
)
SELECT a.condicion_actividad AS estado_desde, b.condicion_actividad AS estado_hasta, COUNT(*) AS n
FROM waves a JOIN waves b ON a.id_persona = b.id_persona AND b.wave = a.wave + 3
GROUP BY 1, 2
"""


def top_earners_by_province(survey: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest answered incomes in each province, with who earned them.

    Ranked by income descending, then person, year and month; Spark keeps only
    ``k`` rows per province in each task before shuffling.
    """
    used = survey.where(C.reported_income()).select(
        "provincia", "id_persona", "anio", "mes", "ingreso_laboral"
    )
    order = [
        F.col("ingreso_laboral").desc(),
        F.col("id_persona").asc_nulls_first(),
        F.col("anio").asc_nulls_first(),
        F.col("mes").asc_nulls_first(),
    ]
    top = T.top_k_per_group(used, ["provincia"], order, k)
    return top.select(
        "provincia", "rango", "id_persona", "anio", "mes", "ingreso_laboral"
    ).orderBy(F.col("provincia").asc_nulls_last(), "rango")


TOP_EARNERS_BY_PROVINCE_SQL = with_survey(
    f""", ranked AS (
  SELECT provincia, id_persona, anio, mes, ingreso_laboral,
    CAST(ROW_NUMBER() OVER (PARTITION BY provincia ORDER BY ingreso_laboral DESC,
      id_persona ASC NULLS FIRST, anio ASC NULLS FIRST, mes ASC NULLS FIRST) AS INTEGER) AS rango
  FROM survey WHERE {REPORTED_INCOME_SQL}
)
SELECT provincia, rango, id_persona, anio, mes, ingreso_laboral FROM ranked WHERE rango <= 10"""
)


def income_deciles_by_year(survey: DataFrame) -> DataFrame:
    """Exact decile boundaries of answered incomes per year (nearest rank).

    Decile d is the income at position ceil(d * N / 10) of the year's N
    incomes in ascending order (see ``tabulate.nearest_rank_quantiles``).
    """
    deciles = T.nearest_rank_quantiles(
        survey.where(C.reported_income()), ["anio"], "ingreso_laboral", [(d, d, 10) for d in range(1, 10)], "decil"
    )
    return deciles.select(
        "anio", F.col("decil").cast("int"), F.col("ingreso_laboral").alias("ingreso")
    ).orderBy("anio", "decil")


INCOME_DECILES_BY_YEAR_SQL = with_survey(
    f""", used AS (
  SELECT anio, ingreso_laboral,
    ROW_NUMBER() OVER (PARTITION BY anio ORDER BY ingreso_laboral) AS pos,
    COUNT(*) OVER (PARTITION BY anio) AS total
  FROM survey WHERE {REPORTED_INCOME_SQL}
), d AS (SELECT UNNEST(range(1, 10)) AS decil)
SELECT u.anio, CAST(d.decil AS INTEGER) AS decil, u.ingreso_laboral AS ingreso
FROM used u JOIN d ON u.pos = (d.decil * u.total + 9) // 10"""
)


def ethnicity_by_year(survey: DataFrame) -> DataFrame:
    """Respondents, year by ethnic group."""
    return T.pivot_table(survey, ["anio"], "etnia", ETHNIC_VALUES)


ETHNICITY_BY_YEAR_SQL = with_survey(
    f"SELECT anio,\n  {count_cells('etnia', ETHNIC_VALUES)}\nFROM survey GROUP BY anio"
)


def province_profile(survey: DataFrame) -> DataFrame:
    """One row per province: size, unemployment, informality, income and literacy."""
    sector = F.col("sectorizacion")
    counts = survey.groupBy("provincia").agg(
        T.n_rows().alias("n"),
        F.count_if(C.unemployed()).alias("_unemployed"),
        F.count("condicion_actividad").alias("_known"),
        F.count_if(sector == S.INFORMAL).alias("_informal"),
        F.count_if(sector.isin(*S.SECTOR_LABELS)).alias("_sectored"),
        F.sum("ingreso_laboral").alias("total_income"),
        F.count_if(C.literacy_centre()).alias("n_literacy"),
    )
    return counts.select(
        "provincia",
        "n",
        percent(F.col("_unemployed"), F.col("_known")).alias("pct_unemployed"),
        percent(F.col("_informal"), F.col("_sectored")).alias("pct_informal"),
        "total_income",
        "n_literacy",
    ).orderBy(F.col("provincia").asc_nulls_last())


PROVINCE_PROFILE_SQL = with_survey(
    f"""SELECT provincia, COUNT(*) AS n,
  {_pct_sql(f'COUNT(*) FILTER (WHERE {UNEMPLOYED_SQL})', 'COUNT(condicion_actividad)')} AS pct_unemployed,
  {_pct_sql(f"COUNT(*) FILTER (WHERE sectorizacion = {quote(S.INFORMAL)})",
            f"COUNT(*) FILTER (WHERE {in_list('sectorizacion', S.SECTOR_LABELS)})")} AS pct_informal,
  CAST(SUM(ingreso_laboral) AS BIGINT) AS total_income,
  COUNT(*) FILTER (WHERE nivel_de_instruccion = {quote(S.LITERACY_CENTRE)}) AS n_literacy
FROM survey GROUP BY provincia"""
)


def informality_by_province_year(survey: DataFrame) -> DataFrame:
    """Informal-sector share of employed respondents with a listed sector, per (year, province)."""
    sector = F.col("sectorizacion")
    counts = survey.where(C.employed()).groupBy("anio", "provincia").agg(
        F.count_if(sector.isin(*S.SECTOR_LABELS)).alias("n_sector"),
        F.count_if(sector == S.INFORMAL).alias("n_informal"),
    )
    return counts.withColumn("pct_informal", percent(F.col("n_informal"), F.col("n_sector"))).orderBy(
        "anio", F.col("provincia").asc_nulls_last()
    )


INFORMALITY_BY_PROVINCE_YEAR_SQL = with_survey(
    f"""SELECT anio, provincia,
  COUNT(*) FILTER (WHERE {in_list('sectorizacion', S.SECTOR_LABELS)}) AS n_sector,
  COUNT(*) FILTER (WHERE sectorizacion = {quote(S.INFORMAL)}) AS n_informal,
  {_pct_sql(f"COUNT(*) FILTER (WHERE sectorizacion = {quote(S.INFORMAL)})",
            f"COUNT(*) FILTER (WHERE {in_list('sectorizacion', S.SECTOR_LABELS)})")} AS pct_informal
FROM survey WHERE condicion_actividad IS NOT NULL AND NOT {UNEMPLOYED_SQL}
GROUP BY anio, provincia"""
)


def weighted_status_share_by_year(survey: DataFrame) -> DataFrame:
    """Each activity status as a percentage of its year's population (expansion factors).

    Only rows with a listed status and a known weight count; weights are summed exactly.
    """
    status = F.col("condicion_actividad")
    weights = (
        survey.where(status.isin(*S.STATUS_LABELS) & F.col("factor_expansion").isNotNull())
        .groupBy("anio", "condicion_actividad")
        .agg(weight_sum(F.col("factor_expansion")).alias("poblacion"))
    )
    total = F.sum("poblacion").over(Window.partitionBy("anio"))
    return weights.withColumn(
        "pct", F.try_divide(F.lit(100.0) * F.col("poblacion"), total)
    ).orderBy("anio", "condicion_actividad")


WEIGHTED_STATUS_SHARE_BY_YEAR_SQL = with_survey(
    f""", w AS (
  SELECT anio, condicion_actividad, {_weight_sum_sql('factor_expansion')} AS poblacion
  FROM survey WHERE {in_list('condicion_actividad', S.STATUS_LABELS)} AND factor_expansion IS NOT NULL
  GROUP BY anio, condicion_actividad
)
SELECT anio, condicion_actividad, poblacion,
  CASE WHEN SUM(poblacion) OVER (PARTITION BY anio) = 0 THEN NULL
       ELSE 100.0::DOUBLE * poblacion / SUM(poblacion) OVER (PARTITION BY anio) END AS pct
FROM w"""
)


def income_by_education_level(survey: DataFrame) -> DataFrame:
    """Answered labour income per (year, education level): count, mean and exact median.

    The median is the nearest-rank value at position ceil(N / 2).
    """
    used = survey.where(C.reported_income())
    keys = ["anio", "nivel_de_instruccion"]
    # Everything follows from the rows per distinct income, so the survey is read once.
    counts = used.groupBy(*keys, "ingreso_laboral").agg(T.n_rows().alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {"_upto": F.sum("_n").over(group.orderBy("ingreso_laboral")), "n": F.sum("_n").over(group)}
    )
    income = F.col("ingreso_laboral")
    return (
        ranked.groupBy(*keys, "n")
        .agg(
            (F.sum(income.cast("long") * F.col("_n")).cast("double") / F.col("n")).alias("mean_income"),
            F.min(F.when(2 * F.col("_upto") >= F.col("n"), income)).alias("median_income"),
        )
        .orderBy("anio", F.col("nivel_de_instruccion").asc_nulls_last())
    )


INCOME_BY_EDUCATION_LEVEL_SQL = with_survey(
    f""", used AS (
  SELECT anio, nivel_de_instruccion, ingreso_laboral,
    ROW_NUMBER() OVER (PARTITION BY anio, nivel_de_instruccion ORDER BY ingreso_laboral) AS pos,
    COUNT(*) OVER (PARTITION BY anio, nivel_de_instruccion) AS total
  FROM survey WHERE {REPORTED_INCOME_SQL}
)
SELECT anio, nivel_de_instruccion, MAX(total) AS n,
  CAST(SUM(ingreso_laboral) AS DOUBLE) / COUNT(*) AS mean_income,
  MAX(CASE WHEN pos = (total + 1) // 2 THEN ingreso_laboral END) AS median_income
FROM used GROUP BY anio, nivel_de_instruccion"""
)
