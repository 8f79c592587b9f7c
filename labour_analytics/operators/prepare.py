"""Building the analysis table ("the survey") from the raw tables.

respondents --decode provinces--> --inner join cantons--> --drop keys--> survey

* Province codes become names by a broadcast left join to ``provinces``;
  values that are not a code (the non-delimited zone ``"90"``, NULL, anything
  else) pass through unchanged.
* The inner join to ``cantons`` on ``canton = idCanton`` keeps one row per
  matching pair, so it drops rows with an unlisted or NULL canton and repeats
  rows whose code is listed twice, exactly as the survey has always been built.
* ``canton`` and ``idCanton`` are dropped and the canton name ``cantones``
  comes last.

Every analysis takes this table.  Figures are counts of sample rows: the
expansion factor is carried along but only the weighted jobs use it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.operators.joins import DIMENSION_MAX_ROWS, bounded_broadcast, join_dimension


def decode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of ``column`` found in ``mapping``; others pass through."""
    return df.na.replace(dict(mapping), subset=[column])


def decode_provinces(
    respondents: DataFrame, provinces: DataFrame, max_rows: int = DIMENSION_MAX_ROWS
) -> DataFrame:
    """Replace ``provincia`` codes by the matching ``nombre_provincia``.

    A broadcast left join, so the decode runs inside each scan task.  Only
    exact code matches are replaced (``"1"`` is not ``"01"``).
    """
    names = bounded_broadcast(
        provinces.select(
            F.col("codigo_provincia").alias("_codigo"), F.col("nombre_provincia").alias("_nombre")
        ),
        max_rows,
    )
    joined = respondents.join(names, respondents["provincia"] == names["_codigo"], "left")
    columns = [
        F.coalesce(F.col("_nombre"), respondents["provincia"]).alias("provincia")
        if c == "provincia"
        else respondents[c]
        for c in respondents.columns
    ]
    return joined.select(*columns)


def prepare_survey(
    respondents: DataFrame,
    cantons: DataFrame | None,
    provinces: DataFrame | Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The analysis table: decoded provinces, canton names joined, keys dropped.

    ``provinces`` is the provinces table, or a code-to-name mapping, or None
    for the built-in list of the 24 provinces.  ``cantons=None`` skips the
    canton join and keeps the ``canton`` code instead of the name.  ``keep``
    names further columns of ``respondents`` to keep.
    """
    if provinces is None:
        decoded = decode_values(respondents, "provincia", S.PROVINCE_NAMES)
    elif isinstance(provinces, Mapping):
        decoded = decode_values(respondents, "provincia", provinces)
    else:
        decoded = decode_provinces(respondents, provinces)
    if cantons is None:
        return decoded
    joined = join_dimension(decoded, cantons, "canton", "idCanton", "inner")
    return joined.select(*S.PREPARED_COLUMNS, *keep)


# The same table in SQL, over tables registered as views under their own
# names; the tests run it in DuckDB to check the analyses.
PREPARED_SURVEY_SQL = """
SELECT r.id_persona, r.anio, r.mes,
       COALESCE(p.nombre_provincia, r.provincia) AS provincia,
       r.area, r.genero, r.edad, r.estado_civil, r.nivel_de_instruccion, r.etnia,
       r.ingreso_laboral, r.condicion_actividad, r.sectorizacion, r.grupo_ocupacion,
       r.rama_actividad, r.factor_expansion, c.cantones
FROM respondents r
LEFT JOIN provinces p ON r.provincia = p.codigo_provincia
JOIN cantons c ON r.canton = c.idCanton
"""
