"""Loading the survey tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Every table is read with its
fixed schema, never inferred, so a changed file fails loudly instead of
silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labour_analytics import schema as S

TABLE_SCHEMAS = {
    "respondents": S.RESPONDENTS_SCHEMA,
    "cantons": S.CANTONS_SCHEMA,
    "provinces": S.PROVINCES_SCHEMA,
    "codebook": S.CODEBOOK_SCHEMA,
    "survey_lines": S.SURVEY_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "respondents")


def stored_rows(spark: SparkSession, tables_dir: str, name: str, row: str) -> DataFrame:
    """Table ``name`` with a column ``row``: a hash of the file and the place where each row is stored."""
    table = read_table(spark, tables_dir, name)
    return table.select("*", F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(row))


def cantons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cantons")


def provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "provinces")


def codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "codebook")


def survey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_lines")
