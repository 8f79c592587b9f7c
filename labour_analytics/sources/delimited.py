"""Readers for the survey's original delimited files.

The survey arrives as tab-separated text with a header row; the canton list
as semicolon-separated ISO-8859-1 text with a header.  Both bind fields to
columns by position with a fixed schema: header names are ignored, missing
trailing fields are NULL and malformed numbers become NULL (Spark's
PERMISSIVE mode), so a bad field never drops its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labour_analytics import schema as S

LATIN_1 = "ISO-8859-1"


def read_survey(
    spark: SparkSession,
    path: str,
    *,
    sep: str = "\t",
    encoding: str = "UTF-8",
    mode: str = "PERMISSIVE",
    enforce_schema: bool = True,
) -> DataFrame:
    """Typed scan of survey files: 17 columns bound by position."""
    return spark.read.csv(
        path,
        schema=S.RESPONDENTS_SCHEMA,
        header=True,
        sep=sep,
        encoding=encoding,
        mode=mode,
        enforceSchema=enforce_schema,
    )


def read_cantons(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ";",
    encoding: str = LATIN_1,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Typed scan of the canton list: ``idCanton int, cantones string``."""
    return spark.read.csv(
        path,
        schema=S.CANTONS_SCHEMA,
        header=True,
        sep=sep,
        encoding=encoding,
        mode=mode,
        enforceSchema=True,
    )
