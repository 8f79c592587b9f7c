"""Data-quality reports on the raw survey tables.

Run before publishing figures: they show what the survey join and the
analyses would silently absorb (repeated rows, unknown codes and labels,
missing statuses, income sentinels, duplicated canton codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.operators import quality as Q
from labour_analytics.operators.tabulate import n_rows
from labour_analytics.plans.sql_text import quote

RULES = [
    "provincia_desconocida",
    "canton_desconocido",
    "etiqueta_desconocida",
    "condicion_nula",
    "ingreso_centinela",
    "clave_repetida",
]


def dedupe_respondents(respondents: DataFrame) -> DataFrame:
    """Respondents without exactly repeated rows (all 17 columns compared, NULL equal to NULL)."""
    return Q.dedupe_rows(respondents)


DEDUPE_RESPONDENTS_SQL = "SELECT DISTINCT * FROM respondents"


def validate_respondents(
    respondents: DataFrame, cantons: DataFrame, provinces: DataFrame, codebook: DataFrame
) -> DataFrame:
    """Rows breaking each data-quality rule: always six rows ``(regla, n)``.

    A row may break several rules; repeated rows count each time.  Five rules
    are one scan with broadcast lookups; the repeated-key rule counts keys in
    a second aggregation.
    """
    codes = provinces.select("codigo_provincia").unionByName(
        provinces.sparkSession.createDataFrame([(S.NON_DELIMITED_ZONE,)], "codigo_provincia string")
    )
    checked = Q.with_membership_flag(respondents, "provincia", codes, "_province_ok")
    checked = Q.with_membership_flag(checked, "canton", cantons.select("idCanton"), "_canton_ok")
    checked = Q.with_label_flags(checked, codebook)
    counts = checked.agg(
        F.count_if(~F.coalesce(F.col("_province_ok"), F.lit(False))).alias("provincia_desconocida"),
        F.count_if(~F.coalesce(F.col("_canton_ok"), F.lit(False))).alias("canton_desconocido"),
        F.count_if(Q.unknown_label()).alias("etiqueta_desconocida"),
        F.count_if(F.col("condicion_actividad").isNull()).alias("condicion_nula"),
        F.count_if(F.col("ingreso_laboral") == S.INCOME_SENTINEL).alias("ingreso_centinela"),
    )
    stacked = []
    for rule in RULES[:-1]:
        stacked += [F.lit(rule), F.col(rule)]
    five = counts.select(F.stack(F.lit(len(RULES) - 1), *stacked).alias("regla", "n"))
    repeated = Q.rows_with_repeated_key(respondents, S.WAVE_KEY).select(
        F.lit("clave_repetida").alias("regla"), "n"
    )
    return five.unionByName(repeated)


def _label_ok_sql() -> str:
    parts = [
        f"({c} IS NULL OR {c} IN (SELECT etiqueta FROM codebook WHERE variable = {quote(c)}))"
        for c in S.CATEGORY_COLUMNS
    ]
    return " AND ".join(parts)


VALIDATE_RESPONDENTS_SQL = f"""
WITH keys AS (
  SELECT id_persona, anio, mes, COUNT(*) AS c FROM respondents
  WHERE id_persona IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
  GROUP BY ALL HAVING COUNT(*) > 1
), flags AS (
  SELECT
    (provincia IS NULL OR (provincia NOT IN (SELECT codigo_provincia FROM provinces)
                           AND provincia <> {quote(S.NON_DELIMITED_ZONE)})) AS p,
    (canton IS NULL OR canton NOT IN (SELECT idCanton FROM cantons WHERE idCanton IS NOT NULL)) AS c,
    NOT ({_label_ok_sql()}) AS e,
    condicion_actividad IS NULL AS s,
    COALESCE(ingreso_laboral = {S.INCOME_SENTINEL}, FALSE) AS i
  FROM respondents
)
SELECT 'provincia_desconocida' AS regla, COUNT(*) FILTER (WHERE p) AS n FROM flags
UNION ALL SELECT 'canton_desconocido', COUNT(*) FILTER (WHERE c) FROM flags
UNION ALL SELECT 'etiqueta_desconocida', COUNT(*) FILTER (WHERE e) FROM flags
UNION ALL SELECT 'condicion_nula', COUNT(*) FILTER (WHERE s) FROM flags
UNION ALL SELECT 'ingreso_centinela', COUNT(*) FILTER (WHERE i) FROM flags
UNION ALL SELECT 'clave_repetida', CAST(COALESCE(SUM(c), 0) AS BIGINT) FROM keys
"""


def unmatched_canton_rows(respondents: DataFrame, cantons: DataFrame) -> DataFrame:
    """Canton codes (NULL included) that the survey join drops, and the rows each loses."""
    lost = Q.unmatched_keys(respondents, cantons, "canton", "idCanton")
    return lost.orderBy(F.col("n").desc(), F.col("canton").asc_nulls_last())


UNMATCHED_CANTON_ROWS_SQL = """
SELECT canton, COUNT(*) AS n FROM respondents r
WHERE NOT EXISTS (SELECT 1 FROM cantons c WHERE c.idCanton = r.canton)
GROUP BY canton
"""


def duplicate_canton_codes(cantons: DataFrame, respondents: DataFrame) -> DataFrame:
    """Canton codes listed more than once, and how many respondents rows each multiplies."""
    repeated = Q.repeated_dimension_keys(cantons, "idCanton")
    per_code = (
        respondents.where(F.col("canton").isNotNull())
        .groupBy("canton")
        .agg(n_rows().alias("_n"))
    )
    joined = repeated.join(per_code, repeated["idCanton"] == per_code["canton"], "left")
    return joined.select(
        "idCanton", "n_names", F.coalesce(F.col("_n"), F.lit(0)).alias("n_respondents")
    ).orderBy("idCanton")


DUPLICATE_CANTON_CODES_SQL = """
SELECT c.idCanton, c.n_names,
  (SELECT COUNT(*) FROM respondents r WHERE r.canton = c.idCanton) AS n_respondents
FROM (SELECT idCanton, COUNT(*) AS n_names FROM cantons WHERE idCanton IS NOT NULL
      GROUP BY idCanton HAVING COUNT(*) >= 2) c
"""
