"""Parsing raw survey delivery lines into typed survey rows.

Deliveries are tab-separated text files kept one physical line per row
(``survey_lines``: id_linea, archivo, num_linea, recibido, texto).  Line 1 of
every file is a header whatever its names say, and fields bind to the 17 survey
columns by position, as the fixed-schema file read does.  Parsing is strict:
strings are kept exactly (no trimming, case or Unicode change), an empty field
is NULL and a number that is not written exactly as a number is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.functions.numbers import empty_to_null, parse_double, parse_id, parse_int

FIELD_SEPARATOR = "\t"
FIELDS_PER_LINE = len(S.SURVEY_COLUMNS)


def without_trailing_cr(text: Column) -> Column:
    """``text`` with one trailing carriage return removed."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: no header (line 1 of a file) and not empty.

    Adds ``linea`` (the text without its trailing carriage return) and
    ``campos`` (its tab-separated fields).
    """
    linea = without_trailing_cr(F.col("texto"))
    return (
        lines.where((F.col("num_linea") != 1) & (linea != ""))
        .withColumn("linea", linea)
        .withColumn("campos", F.split(F.col("linea"), FIELD_SEPARATOR, -1))
    )


def _raw_field(position: int) -> Column:
    return empty_to_null(F.get(F.col("campos"), position))


def typed_fields() -> list[Column]:
    """The 17 survey columns parsed from ``campos``."""
    out = []
    for position, field in enumerate(S.RESPONDENTS_SCHEMA.fields):
        raw = _raw_field(position)
        if field.name == "id_persona":
            value = parse_id(raw)
        elif field.name in S.INTEGER_COLUMNS:
            value = parse_int(raw)
        elif field.name == "factor_expansion":
            value = parse_double(raw)
        else:
            value = raw
        out.append(value.alias(field.name))
    return out


def bad_number() -> Column:
    """True when a non-empty numeric field does not parse."""
    checks = []
    for position, field in enumerate(S.RESPONDENTS_SCHEMA.fields):
        if field.name == "id_persona":
            parser = parse_id
        elif field.name in S.INTEGER_COLUMNS:
            parser = parse_int
        elif field.name == "factor_expansion":
            parser = parse_double
        else:
            continue
        raw = _raw_field(position)
        checks.append(raw.isNotNull() & parser(raw).isNull())
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """One typed row per data line: ``id_linea`` plus the 17 survey columns.

    Repeated lines are kept; a row is kept even when its fields fail to parse.
    """
    return data_lines(lines).select("id_linea", *typed_fields())
