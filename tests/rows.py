"""Small hand-built survey tables for edge-case tests.

All people, ids and places here are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from labour_analytics import schema as S

DEFAULTS = {
    "id_persona": Decimal("1101000100000000000101"),
    "anio": 2019,
    "mes": 12,
    "provincia": "11",
    "canton": 1101,
    "area": S.URBAN,
    "genero": S.MALE,
    "edad": 30,
    "estado_civil": "1 - Casado(a)",
    "nivel_de_instruccion": "06 - Secundaria",
    "etnia": "6 - Mestizo",
    "ingreso_laboral": 500,
    "condicion_actividad": S.ADEQUATE,
    "sectorizacion": S.FORMAL,
    "grupo_ocupacion": "04 - Personal de apoyo administrativo",
    "rama_actividad": S.AGRICULTURE,
    "factor_expansion": 100.0,
}


def respondent(**values) -> tuple:
    row = {**DEFAULTS, **values}
    return tuple(row[c] for c in S.SURVEY_COLUMNS)


def respondents_df(spark, rows):
    return spark.createDataFrame(rows, S.RESPONDENTS_SCHEMA)


def provinces_df(spark):
    return spark.createDataFrame(sorted(S.PROVINCE_NAMES.items()), S.PROVINCES_SCHEMA)


def cantons_df(spark, extra=()):
    """One canton (code province * 100 + 1) per province, plus ``extra`` rows."""
    rows = [(int(code) * 100 + 1, f"Canton {code}") for code in S.PROVINCE_NAMES]
    rows += [(9001, "Zona no delimitada")]
    return spark.createDataFrame(rows + list(extra), S.CANTONS_SCHEMA)


RESPONDENTS_ARROW = pa.schema(
    [
        ("id_persona", pa.decimal128(26, 0)), ("anio", pa.int32()), ("mes", pa.int32()),
        ("provincia", pa.string()), ("canton", pa.int32()), ("area", pa.string()),
        ("genero", pa.string()), ("edad", pa.int32()), ("estado_civil", pa.string()),
        ("nivel_de_instruccion", pa.string()), ("etnia", pa.string()), ("ingreso_laboral", pa.int32()),
        ("condicion_actividad", pa.string()), ("sectorizacion", pa.string()),
        ("grupo_ocupacion", pa.string()), ("rama_actividad", pa.string()), ("factor_expansion", pa.float64()),
    ]
)


def write_survey_tables(folder: str, rows: list[dict]) -> None:
    """Write respondents ``rows`` and small cantons, provinces and codebook tables as Parquet."""
    pq.write_table(pa.Table.from_pylist(rows, schema=RESPONDENTS_ARROW), os.path.join(folder, "respondents.parquet"))
    cantons = [(101, "Uno"), (601, "Seis"), (1101, "Once"), (1101, "ONCE"), (1701, "Diecisiete"), (9001, "Zona")]
    pq.write_table(
        pa.table({"idCanton": pa.array([c for c, _ in cantons], pa.int32()), "cantones": [n for _, n in cantons]}),
        os.path.join(folder, "cantons.parquet"),
    )
    codes = sorted(S.PROVINCE_NAMES.items())
    pq.write_table(
        pa.table({"codigo_provincia": [c for c, _ in codes], "nombre_provincia": [n for _, n in codes]}),
        os.path.join(folder, "provinces.parquet"),
    )
    labels = [(v, l) for v, ls in [
        ("area", [S.URBAN, S.RURAL]), ("genero", S.GENDER_LABELS), ("estado_civil", ["1 - Casado(a)"]),
        ("nivel_de_instruccion", [S.LITERACY_CENTRE, "06 - Secundaria"]), ("etnia", S.ETHNIC_LABELS),
        ("condicion_actividad", S.STATUS_LABELS), ("sectorizacion", S.SECTOR_LABELS),
        ("grupo_ocupacion", ["04 - Personal de apoyo administrativo"]),
        ("rama_actividad", [S.AGRICULTURE, "06 - F. Construcción"]),
    ] for l in ls]
    pq.write_table(
        pa.table({"variable": [v for v, _ in labels], "etiqueta": [l for _, l in labels],
                  "orden": pa.array(list(range(1, len(labels) + 1)), pa.int32())}),
        os.path.join(folder, "codebook.parquet"),
    )
