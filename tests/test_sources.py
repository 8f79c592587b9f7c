"""Typed readers of the original delimited files, and strict delivery-line parsing.

Every file and line here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from decimal import Decimal

from labour_analytics import schema as S
from labour_analytics.operators import deliveries as D
from labour_analytics.sources import delimited
from labour_analytics.sources.delivery_lines import parse_lines

HEADER = "\t".join(f"col{i}" for i in range(17))


def _fields(**values):
    base = {
        "id_persona": "1101000100000000000101", "anio": "2019", "mes": "12", "provincia": "11",
        "canton": "1101", "area": S.URBAN, "genero": S.FEMALE, "edad": "30",
        "estado_civil": "1 - Casado(a)", "nivel_de_instruccion": "06 - Secundaria",
        "etnia": "6 - Mestizo", "ingreso_laboral": "500", "condicion_actividad": S.ADEQUATE,
        "sectorizacion": S.FORMAL, "grupo_ocupacion": "04 - Personal de apoyo administrativo",
        "rama_actividad": S.AGRICULTURE, "factor_expansion": "100.5",
    }
    base.update(values)
    return [base[c] for c in S.SURVEY_COLUMNS]


def _write(path: str, lines: list[str], encoding: str = "utf-8") -> None:
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_survey_file_binds_by_position_and_keeps_rows(spark, scratch):
    folder = os.path.join(scratch, "survey-file")
    os.makedirs(folder, exist_ok=True)
    rows = [
        _fields(),
        _fields(id_persona="12345678901234567890123456", ingreso_laboral="12.5"),
        _fields(id_persona="123456789012345678901234567", ingreso_laboral=""),
        _fields(ingreso_laboral=" 340"),
        _fields()[:5],
    ]
    _write(os.path.join(folder, "part.tsv"), [HEADER] + ["\t".join(r) for r in rows])
    got = delimited.read_survey(spark, folder).collect()
    assert len(got) == 5
    by_income = sorted(got, key=lambda r: (r["id_persona"] is None, str(r["id_persona"]), r["edad"] or 0))
    assert any(r["id_persona"] == Decimal("12345678901234567890123456") for r in got)
    assert sum(1 for r in got if r["ingreso_laboral"] == 500) == 1
    assert sum(1 for r in got if r["ingreso_laboral"] is None) == 4
    short = [r for r in got if r["area"] is None]
    assert len(short) == 1 and short[0]["canton"] == 1101 and short[0]["factor_expansion"] is None
    assert by_income


def test_canton_file_reads_latin_1(spark, scratch):
    folder = os.path.join(scratch, "canton-file")
    os.makedirs(folder, exist_ok=True)
    _write(os.path.join(folder, "cantones.csv"), ["id;nombre", "301;Cañar", "1802;Peñas "], "latin-1")
    got = {r["idCanton"]: r["cantones"] for r in delimited.read_cantons(spark, folder).collect()}
    assert got == {301: "Cañar", 1802: "Peñas "}


def _lines(spark, texts):
    when = dt.datetime(2020, 5, 1, 12, 0, 0)
    rows = [(i + 1, "entrega_2020_04_lote1_z00_00.tsv", i + 1, when, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, S.SURVEY_LINES_SCHEMA)


def test_delivery_parsing_is_strict(spark):
    texts = [
        HEADER,
        "\t".join(_fields(ingreso_laboral="12.5", edad=" 34", mes="+12")),
        "\t".join(_fields(id_persona="1" * 27, factor_expansion="1,5")) + "\r",
        "\t".join(_fields(ingreso_laboral="NA", factor_expansion="2.5e2")),
        "",
        "\r",
        ";".join(_fields()),
        "\t".join(_fields() + ["extra"]),
    ]
    parsed = {r["id_linea"]: r for r in parse_lines(_lines(spark, texts)).collect()}
    assert sorted(parsed) == [2, 3, 4, 7, 8]
    assert parsed[2]["ingreso_laboral"] is None and parsed[2]["edad"] is None and parsed[2]["mes"] == 12
    assert parsed[3]["id_persona"] is None and parsed[3]["factor_expansion"] is None
    assert parsed[4]["ingreso_laboral"] is None and parsed[4]["factor_expansion"] == 250.0
    assert parsed[7]["anio"] is None and parsed[7]["provincia"] is None
    assert parsed[8]["factor_expansion"] == 100.5


def test_quarantine_reasons_in_rule_order(spark):
    codebook = spark.createDataFrame(
        [(v, label, i) for v, labels in [
            ("area", [S.URBAN, S.RURAL]), ("genero", S.GENDER_LABELS),
            ("estado_civil", ["1 - Casado(a)"]), ("nivel_de_instruccion", ["06 - Secundaria"]),
            ("etnia", S.ETHNIC_LABELS), ("condicion_actividad", S.STATUS_LABELS),
            ("sectorizacion", S.SECTOR_LABELS), ("grupo_ocupacion", ["04 - Personal de apoyo administrativo"]),
            ("rama_actividad", [S.AGRICULTURE]),
        ] for i, label in enumerate(labels, start=1)],
        S.CODEBOOK_SCHEMA,
    )
    texts = [
        HEADER,
        "\t".join(_fields()),
        "\t".join(_fields()[:16]),
        "\t".join(_fields(edad="x", id_persona="")),
        "\t".join(_fields(id_persona="")),
        "\t".join(_fields(area="1 - urbana")),
        "\t".join(_fields(area="1 - Urbana ")),
        # The same label spelt in decomposed Unicode (NFD) is not the codebook label.
        "\t".join(_fields(etnia=unicodedata.normalize("NFD", S.ETHNIC_LABELS[0]))),
        "\t".join(_fields(sectorizacion="")),
    ]
    bad = {r["id_linea"]: r["motivo"] for r in D.quarantined(D.assess_lines(_lines(spark, texts), codebook)).collect()}
    assert bad == {3: "field_count", 4: "bad_number", 5: "missing_key", 6: "bad_label", 7: "bad_label", 8: "bad_label"}
