"""Survey delivery ingestion: parse, quarantine, merge and report.

Deliveries are tab-separated files stored one physical line per row in
``survey_lines``.  They carry the new monthly waves and correction lots that
re-deliver earlier respondents rows.  The batch path here and the streaming
path in ``labour_analytics.streaming`` share every rule, so both produce the
same tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.checkpoints import materialised
from labour_analytics.operators import deliveries as D
from labour_analytics.sources.delivery_lines import parse_lines
from labour_analytics.plans.sql_text import quote

# Tasks sort lines by key and written rows by wave, and these take about 20 times the memory of
# their file: 600 MB for a part of this size, which is not spilled to disk.
WRITTEN_PART_BYTES = 32 * 1024 * 1024


def read_survey_lines(lines: DataFrame) -> DataFrame:
    """Data lines parsed into ``id_linea`` plus the 17 typed survey columns."""
    return parse_lines(lines)


def validate_survey_deliveries(lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """One row per data line that cannot become a survey row, with its reason."""
    return D.quarantined(D.assess_lines(lines, codebook))


def write_validation(lines: DataFrame, codebook: DataFrame, quarantine_path: str, accepted_path: str) -> None:
    """Write the bad lines with their reason, and the good ones as typed rows."""
    assessed = D.assess_lines(lines, codebook)
    D.quarantined(assessed).write.mode("overwrite").parquet(quarantine_path)
    D.accepted(assessed).write.mode("overwrite").parquet(accepted_path)


def latest_deliveries(lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """Good lines, one per (person, year, month): the latest delivery wins."""
    return D.latest_per_key(D.accepted(D.assess_lines(lines, codebook)))


def upsert_survey_deliveries(
    respondents: DataFrame, lines: DataFrame, codebook: DataFrame
) -> DataFrame:
    """Respondents with every delivered (person, year, month) replaced by its latest delivery.

    Rows whose key was not delivered stay as they are, repeats included.
    """
    changes = materialised(latest_deliveries(lines, codebook).select(*S.SURVEY_COLUMNS))
    return D.upsert(respondents.select(*S.SURVEY_COLUMNS), changes)


@contextmanager
def _small_parts(spark: SparkSession) -> Iterator[None]:
    """Files are read in parts of at most ``WRITTEN_PART_BYTES`` meanwhile."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > WRITTEN_PART_BYTES:
        spark.conf.set(name, str(WRITTEN_PART_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_upsert(
    respondents: DataFrame,
    lines: DataFrame,
    codebook: DataFrame,
    target_path: str,
    quarantine_path: str,
) -> None:
    """Write the merged respondents table and the quarantined lines.

    ``target_path`` must differ from the path ``respondents`` is read from:
    Spark cannot overwrite a table it is reading.  Write a new version and
    point readers at it; running again on that output with the same
    deliveries writes the same rows.
    """
    assessed = D.assess_lines(lines, codebook)
    # Lines are read and assessed once for both tables.  A bad line is a key of its own, without
    # its answers; of good lines the latest for each key is left.
    good = F.col("motivo").isNull()
    answers = {c: F.when(good, F.col(c)) for c in S.SURVEY_COLUMNS}
    bad_line = F.when(~good, F.monotonically_increasing_id())
    settled = D.latest_per_key(assessed.withColumns({**answers, "_bad_line": bad_line}), [*S.WAVE_KEY, "_bad_line"])
    with _small_parts(respondents.sparkSession):
        settled = materialised(settled.drop("_bad_line"))
        D.quarantined(settled).write.mode("overwrite").parquet(quarantine_path)
        merged = D.upsert(respondents.select(*S.SURVEY_COLUMNS), D.accepted(settled).select(*S.SURVEY_COLUMNS))
        merged.write.mode("overwrite").partitionBy("anio", "mes").parquet(target_path)


def late_delivery_report(lines: DataFrame, codebook: DataFrame, late_days: int = 60) -> DataFrame:
    """Per wave: how many good lines arrived, first and last arrival, and how many late.

    A line is late when it arrived after midnight UTC of the first day of the
    month after its wave, plus ``late_days`` days.  Repeated lines count each time.
    """
    good = D.accepted(D.assess_lines(lines, codebook)).where(
        F.col("anio").isNotNull() & F.col("mes").isNotNull()
    )
    following = F.col("anio").cast("long") * 12 + F.col("mes")
    # Midnight UTC of the first day of the following month, whatever the session time zone.
    due = F.try_make_timestamp(
        F.floor(following / 12).cast("int"),
        (F.pmod(following, F.lit(12)) + 1).cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    ) + F.make_dt_interval(hours=F.lit(24 * late_days))
    return (
        good.groupBy("anio", "mes")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("recibido").alias("first_recibido"),
            F.max("recibido").alias("last_recibido"),
            F.count_if(F.col("recibido") > due).alias("n_late"),
        )
        .orderBy("anio", "mes")
    )


# Delivery parsing in SQL: one row per data line with its 17 typed fields and
# the quarantine reason.
_FIELD = "NULLIF(list_extract(campos, {i}), '')"
_INT = "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END"
_ID = "CASE WHEN regexp_full_match({f}, '[0-9]{{1,26}}') THEN TRY_CAST({f} AS DECIMAL(26,0)) END"
_DBL = (
    "CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({f} AS DOUBLE) END"
)


def _typed_sql() -> tuple[list[str], list[str]]:
    typed, bad = [], []
    for i, field in enumerate(S.RESPONDENTS_SCHEMA.fields, start=1):
        raw = _FIELD.format(i=i)
        if field.name == "id_persona":
            parsed = _ID.format(f=raw)
        elif field.name in S.INTEGER_COLUMNS:
            parsed = _INT.format(f=raw)
        elif field.name == "factor_expansion":
            parsed = _DBL.format(f=raw)
        else:
            typed.append(f"{raw} AS {field.name}")
            continue
        typed.append(f"{parsed} AS {field.name}")
        bad.append(f"({raw} IS NOT NULL AND {parsed} IS NULL)")
    return typed, bad


def _assessed_sql() -> str:
    typed, bad = _typed_sql()
    labels = " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT etiqueta FROM codebook WHERE variable = {quote(c)}))"
        for c in S.CATEGORY_COLUMNS
    )
    return f"""
WITH data AS (
  SELECT id_linea, archivo, num_linea, recibido,
    CASE WHEN suffix(texto, chr(13)) THEN texto[1:length(texto) - 1] ELSE texto END AS linea
  FROM survey_lines
), split AS (
  SELECT *, string_split(linea, chr(9)) AS campos FROM data WHERE num_linea <> 1 AND linea <> ''
), typed AS (
  SELECT id_linea, archivo, num_linea, recibido, len(campos) AS n_fields,
    ({' OR '.join(bad)}) AS bad_number,
    {', '.join(typed)}
  FROM split
), assessed AS (
  SELECT *, CASE
    WHEN n_fields <> {len(S.SURVEY_COLUMNS)} THEN 'field_count'
    WHEN bad_number THEN 'bad_number'
    WHEN id_persona IS NULL OR anio IS NULL OR mes IS NULL THEN 'missing_key'
    WHEN {labels} THEN 'bad_label'
  END AS motivo FROM typed
)"""


ASSESSED_LINES_SQL = _assessed_sql()

READ_SURVEY_LINES_SQL = (
    ASSESSED_LINES_SQL + f"\nSELECT id_linea, {', '.join(S.SURVEY_COLUMNS)} FROM assessed"
)

VALIDATE_SURVEY_DELIVERIES_SQL = (
    ASSESSED_LINES_SQL
    + "\nSELECT id_linea, archivo, num_linea, motivo FROM assessed WHERE motivo IS NOT NULL"
)

_LATEST_SQL = f""", latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_persona, anio, mes
      ORDER BY recibido DESC, archivo DESC, num_linea DESC) AS rn
    FROM assessed WHERE motivo IS NULL) WHERE rn = 1
)"""

UPSERT_SURVEY_DELIVERIES_SQL = (
    ASSESSED_LINES_SQL
    + _LATEST_SQL
    + f"""
SELECT {', '.join(S.SURVEY_COLUMNS)} FROM respondents r
WHERE NOT EXISTS (SELECT 1 FROM latest l
  WHERE l.id_persona = r.id_persona AND l.anio = r.anio AND l.mes = r.mes)
UNION ALL
SELECT {', '.join(S.SURVEY_COLUMNS)} FROM latest"""
)

LATE_DELIVERY_REPORT_SQL = (
    ASSESSED_LINES_SQL
    + """
SELECT anio, mes, COUNT(*) AS n_lines, MIN(recibido) AS first_recibido, MAX(recibido) AS last_recibido,
  COUNT(*) FILTER (WHERE recibido > make_timestamp(
      CAST(floor((anio * 12 + mes) / 12) AS BIGINT), CAST((anio * 12 + mes) % 12 + 1 AS BIGINT),
      1, 0, 0, 0) + INTERVAL 60 DAY) AS n_late
FROM assessed WHERE motivo IS NULL AND anio IS NOT NULL AND mes IS NOT NULL
GROUP BY anio, mes"""
)
