"""Delivery-line parsing and quarantine against their SQL on generated lines.

Hypothesis mutates valid survey lines: numbers written oddly, labels in the
wrong case or with trailing spaces or decomposed accents, missing or extra
fields, ';' separators, carriage returns, empty and header lines.  Every line
is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labour_analytics import schema as S
from labour_analytics.plans import deliveries as D
from labour_analytics.plans import table_jobs
from tests.oracle import assert_same_rows
from tests.rows import write_survey_tables

VALID = {
    "id_persona": "1101000100000000000101", "anio": "2020", "mes": "3", "provincia": "11",
    "canton": "1101", "area": S.URBAN, "genero": S.FEMALE, "edad": "30", "estado_civil": "1 - Casado(a)",
    "nivel_de_instruccion": "06 - Secundaria", "etnia": S.ETHNIC_LABELS[0], "ingreso_laboral": "500",
    "condicion_actividad": S.ADEQUATE, "sectorizacion": S.FORMAL,
    "grupo_ocupacion": "04 - Personal de apoyo administrativo", "rama_actividad": S.AGRICULTURE,
    "factor_expansion": "100.5",
}
ODD_NUMBERS = ["", "NA", "12.5", " 340", "+7", "-3", "1e3", "2,5", "99999999999", "0", ".5", "3."]
ODD_IDS = ["", "1" * 26, "1" * 27, "12a", "0042"]


def _mutate(field: str, value: str, choice: int) -> str:
    if field == "id_persona":
        return ODD_IDS[choice % len(ODD_IDS)]
    if field in S.INTEGER_COLUMNS or field == "factor_expansion":
        return ODD_NUMBERS[choice % len(ODD_NUMBERS)]
    return [value.lower(), value + " ", unicodedata.normalize("NFD", value), "", value][choice % 5]


line = st.tuples(
    st.lists(st.tuples(st.sampled_from(S.SURVEY_COLUMNS), st.integers(0, 11)), max_size=3),
    st.sampled_from(["tab", "semicolon", "short", "extra", "empty", "cr"]),
)


def _text(mutations, shape) -> str:
    values = dict(VALID)
    for field, choice in mutations:
        values[field] = _mutate(field, values[field], choice)
    fields = [values[c] for c in S.SURVEY_COLUMNS]
    if shape == "semicolon":
        return ";".join(fields)
    if shape == "short":
        return "\t".join(fields[:12])
    if shape == "extra":
        return "\t".join(fields + ["x"])
    if shape == "empty":
        return ""
    return "\t".join(fields) + ("\r" if shape == "cr" else "")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(lines=st.lists(line, min_size=1, max_size=30))
def test_generated_lines_match_sql(spark, lines):
    folder = tempfile.mkdtemp(prefix="generated-lines-")
    write_survey_tables(folder, [])
    texts = ["id\tanio\tcualquier\tcabecera"] + [_text(m, shape) for m, shape in lines]
    when = dt.datetime(2020, 4, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "id_linea": pa.array(range(1, len(texts) + 1), pa.int64()),
            "archivo": ["entrega_2020_03_lote1_z00_00.tsv"] * len(texts),
            "num_linea": pa.array(range(1, len(texts) + 1), pa.int32()),
            "recibido": pa.array([when] * len(texts), pa.timestamp("us", tz="UTC")),
            "texto": texts,
        }
    )
    pq.write_table(table, os.path.join(folder, "survey_lines.parquet"))
    assert_same_rows(table_jobs.read_survey_lines(spark, folder), folder, D.READ_SURVEY_LINES_SQL)
    assert_same_rows(table_jobs.validate_survey_deliveries(spark, folder), folder, D.VALIDATE_SURVEY_DELIVERIES_SQL)
    assert_same_rows(table_jobs.late_delivery_report(spark, folder), folder, D.LATE_DELIVERY_REPORT_SQL)
