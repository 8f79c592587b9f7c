"""How the survey changed as deliveries arrived: its versions, past figures and repaired lines."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labour_analytics import schema as S
from labour_analytics.checkpoints import materialised, new_run_folder
from labour_analytics.functions import cohorts as C
from labour_analytics.functions.numbers import percent
from labour_analytics.operators import deliveries as D
from labour_analytics.operators.joins import bounded_broadcast
from labour_analytics.operators.prepare import prepare_survey
from labour_analytics.plans.analyses import UNEMPLOYED_SQL
from labour_analytics.plans.deliveries import ASSESSED_LINES_SQL
from labour_analytics.sources import tables


def delivered_rows(lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """The survey rows of good lines with ``recibido``; one for each key and moment, from the last file and line."""
    good = D.accepted(D.assess_lines(lines, codebook))
    return D.latest_per_key(good, [*S.WAVE_KEY, "recibido"], ["archivo", "num_linea"]).select(*S.SURVEY_COLUMNS, "recibido")


def has_key() -> Column:
    """Rows whose person, year and month are all known."""
    return F.col("id_persona").isNotNull() & F.col("anio").isNotNull() & F.col("mes").isNotNull()


def version_history(respondents: DataFrame, lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """Every version of each person's wave, valid from ``valid_from`` until ``valid_to``.

    The first versions are the respondents rows, exact repeats once; they have no
    start.  Each delivery that changes something begins a new one.  Rows without a
    full key are never replaced.  All rows of a key meet in one shuffle and are
    sorted once: repeats then follow each other, all windows use that order, and
    rows leave by year, as they are written.
    """
    first = respondents.select(*S.SURVEY_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"))
    later = delivered_rows(lines, codebook).withColumnRenamed("recibido", "valid_from")
    # Rows without a full key meet only their repeats.
    alone = F.when(~has_key(), F.xxhash64(*S.SURVEY_COLUMNS))
    key = ["anio", "mes", "id_persona", "_alone"]
    order = [F.asc_nulls_first("valid_from"), *[c for c in S.SURVEY_COLUMNS if c not in key]]
    rows = first.unionByName(later).withColumn("_alone", alone).repartition(*key).sortWithinPartitions(*key, *order)
    in_order = Window.partitionBy(*key).orderBy(*order)
    row = F.struct(*S.SURVEY_COLUMNS)
    before = F.lag(row).over(in_order)
    # After several respondents rows, the first delivery replaces them all, whatever it says.
    several = ~before.eqNullSafe(F.first(row).over(in_order))
    replaces = F.col("valid_from").isNotNull() & F.lag("valid_from").over(in_order).isNull() & several
    versions = rows.withColumn("_new", replaces | ~row.eqNullSafe(before)).where("_new")
    whole_key = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    next_one = F.when(F.col("valid_from").isNull(), F.min("valid_from").over(whole_key)).otherwise(F.lead("valid_from").over(in_order))
    return versions.withColumn("valid_to", next_one).drop("_new", "_alone")


def respondent_version_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write every version of each respondent's wave with its period of validity.

    The table goes to ``out``, by default a new folder under the shared checkpoint
    folder, partitioned by year.
    """
    out = out or new_run_folder(spark, "version-history")
    history = version_history(tables.respondents(spark, tables_dir), tables.survey_lines(spark, tables_dir), tables.codebook(spark, tables_dir))
    history.write.partitionBy("anio").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(*history.columns)


_DELIVERED_SQL = """, delivered AS (
  SELECT * FROM assessed WHERE motivo IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id_persona, anio, mes, recibido ORDER BY archivo DESC, num_linea DESC) = 1
)"""
_COLUMNS_SQL = ", ".join(S.SURVEY_COLUMNS)
_VALUES_SQL = "{" + ", ".join(f"'{c}': {c}" for c in S.SURVEY_COLUMNS) + "}"

RESPONDENT_VERSION_HISTORY_SQL = (
    ASSESSED_LINES_SQL
    + _DELIVERED_SQL
    + f""", base AS (SELECT DISTINCT {_COLUMNS_SQL} FROM respondents
), changed AS (
  SELECT {_COLUMNS_SQL}, recibido FROM (
    SELECT *, {_VALUES_SQL} AS v, LAG(v) OVER k AS before, ROW_NUMBER() OVER k AS nth FROM delivered
    WINDOW k AS (PARTITION BY id_persona, anio, mes ORDER BY recibido)
  ) d LEFT JOIN (
    SELECT id_persona AS p, anio AS a, mes AS m, COUNT(*) AS n_base, ANY_VALUE({_VALUES_SQL}) AS base_v FROM base GROUP BY ALL
  ) b ON id_persona = p AND anio = a AND mes = m
  WHERE CASE WHEN nth > 1 THEN v IS DISTINCT FROM before WHEN n_base = 1 THEN v IS DISTINCT FROM base_v ELSE TRUE END
)
SELECT {_COLUMNS_SQL}, NULL::TIMESTAMPTZ AS valid_from,
  (SELECT MIN(recibido) FROM changed c WHERE c.id_persona = b.id_persona AND c.anio = b.anio AND c.mes = b.mes) AS valid_to
FROM base b
UNION ALL
SELECT {_COLUMNS_SQL}, recibido, LEAD(recibido) OVER (PARTITION BY id_persona, anio, mes ORDER BY recibido) FROM changed"""
)


@F.pandas_udf(StringType())
def folded(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form and lower case; accents stay."""
    return text.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")


def repaired_lines(lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """Quarantined lines assessed again after their spelling was repaired.

    ``reason`` is why they were quarantined, ``motivo`` what is still wrong.  Spaces
    around fields go, ``NA`` becomes empty, a weight may have a decimal comma, and a
    category takes the one codebook label that differs only in case or Unicode form.
    """
    bad = D.assess_lines(lines, codebook, keep=["campos"]).where(F.col("motivo").isNotNull())
    field = {name: F.trim(F.get("campos", F.lit(i))) for i, name in enumerate(S.SURVEY_COLUMNS)}
    clean = {name: F.when(value == "NA", "").otherwise(value) for name, value in field.items()}
    weight = clean["factor_expansion"]
    clean["factor_expansion"] = F.when(F.length(weight) - F.length(F.replace(weight, F.lit(","))) == 1, F.replace(weight, F.lit(","), F.lit("."))).otherwise(weight)
    whole = F.size("campos") == len(S.SURVEY_COLUMNS)
    fields = bad.select("id_linea", "archivo", "num_linea", "recibido", "campos", F.col("motivo").alias("reason"), *[v.alias(n) for n, v in clean.items()])
    labels = codebook.where(F.col("etiqueta").isNotNull()).select("variable", "etiqueta", folded("etiqueta").alias("_folded"))
    labels = labels.groupBy("variable", "_folded").agg(F.min("etiqueta").alias("_label"), F.max("etiqueta").alias("_other"))
    labels = materialised(labels.where("_label = _other").drop("_other"))
    for name in S.CATEGORY_COLUMNS:
        known = bounded_broadcast(labels.where(F.col("variable") == name).select("_folded", "_label"))
        fields = fields.withColumn("_sought", folded(name)).join(known, F.col("_sought") == F.col("_folded"), "left")
        fields = fields.withColumn(name, F.coalesce("_label", name)).drop("_sought", "_folded", "_label")
    # Assessing removes one carriage return, so each line gets its own.
    text = F.concat(F.array_join(F.when(whole, F.array(*S.SURVEY_COLUMNS)).otherwise(F.col("campos")), "\t"), F.lit("\r"))
    rebuilt = fields.select("id_linea", "archivo", "num_linea", "recibido", "reason", text.alias("texto"))
    return D.assess_lines(rebuilt, codebook, keep=["reason"])


def repair_survey_deliveries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the quarantined lines that could be repaired as typed rows, and return them.

    They go to ``repaired`` in the folder ``out``; the lines that stay bad go to
    ``quarantine`` with the reason they were given at first.
    """
    out = out or new_run_folder(spark, "repair-deliveries")
    assessed = materialised(repaired_lines(tables.survey_lines(spark, tables_dir), tables.codebook(spark, tables_dir)))
    left = assessed.where(F.col("motivo").isNotNull())
    left.select("id_linea", "archivo", "num_linea", F.col("reason").alias("motivo")).write.parquet(f"{out}/quarantine")
    repaired = D.accepted(assessed).select("id_linea", *S.SURVEY_COLUMNS)
    repaired.write.parquet(f"{out}/repaired")
    return spark.read.schema(repaired.schema).parquet(f"{out}/repaired")


def _repaired_field_sql(position: int, name: str) -> str:
    value = f"trim(campos[{position}], ' ')"
    value = f"CASE WHEN {value} = 'NA' THEN '' ELSE {value} END"
    if name == "factor_expansion":
        return f"CASE WHEN len(string_split({value}, ',')) = 2 THEN replace({value}, ',', '.') ELSE {value} END"
    if name in S.CATEGORY_COLUMNS:
        return f"COALESCE((SELECT label FROM labels WHERE variable = '{name}' AND folded = lower(nfc_normalize({value}))), {value})"
    return value


_BAD_LINES_SQL = ASSESSED_LINES_SQL + """, labels AS (
  SELECT variable, lower(nfc_normalize(etiqueta)) AS folded, MIN(etiqueta) AS label FROM codebook
  GROUP BY ALL HAVING COUNT(DISTINCT etiqueta) = 1
), survey_lines_2 AS (
  SELECT id_linea, archivo, num_linea, recibido, array_to_string([{fields}], chr(9)) || chr(13) AS texto
  FROM split JOIN (SELECT id_linea FROM assessed WHERE motivo IS NOT NULL) USING (id_linea)
  WHERE len(campos) = {size}
)""".format(fields=", ".join(_repaired_field_sql(i + 1, c) for i, c in enumerate(S.SURVEY_COLUMNS)), size=len(S.SURVEY_COLUMNS))

REPAIR_SURVEY_DELIVERIES_SQL = f"""
WITH repaired AS ({_BAD_LINES_SQL} SELECT * FROM survey_lines_2)
SELECT id_linea, {_COLUMNS_SQL} FROM ({ASSESSED_LINES_SQL.replace("FROM survey_lines", "FROM repaired")}
SELECT * FROM assessed WHERE motivo IS NULL)"""


def _month(moment: str) -> Column:
    """The first day of the month of a moment in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")), "month")


def survey_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, income and unemployment per year and province as they stood on the first of each month.

    Each row counts from the first date after it arrived until the first date after
    the next delivery of its key.  Rows are added up by these two dates before they
    are spread over the dates between, so the survey is read once for all dates.
    """
    lines = tables.survey_lines(spark, tables_dir)
    span = lines.agg(_month(F.min("recibido")).alias("first"), F.add_months(_month(F.max("recibido")), 1).alias("last")).first()
    delivered = materialised(delivered_rows(lines, tables.codebook(spark, tables_dir)))
    following = F.lead("recibido").over(Window.partitionBy(*S.WAVE_KEY).orderBy("recibido"))
    later = delivered.withColumn("_until", following)
    key = [F.col(c).alias(f"_{c}") for c in S.WAVE_KEY]
    replaced = bounded_broadcast(delivered.groupBy(*key).agg(F.min("recibido").alias("_until")))
    same_key = (F.col("id_persona") == F.col("_id_persona")) & (F.col("anio") == F.col("_anio")) & (F.col("mes") == F.col("_mes"))
    people = tables.respondents(spark, tables_dir)
    first = people.where(has_key()).join(replaced, same_key, "left").select(*S.SURVEY_COLUMNS, "_until")
    first = first.unionByName(people.where(~has_key()).withColumn("_until", F.lit(None).cast("timestamp")))
    rows = first.withColumn("recibido", F.lit(None).cast("timestamp")).unionByName(later)
    dated = rows.withColumn("_from", F.coalesce(F.add_months(_month("recibido"), 1), F.lit(span["first"]))).withColumn(
        "_to", F.coalesce(_month("_until"), F.lit(span["last"]))
    )
    survey = prepare_survey(
        dated.where("_from <= _to").drop("recibido", "_until"), tables.cantons(spark, tables_dir), tables.provinces(spark, tables_dir), keep=["_from", "_to"]
    )
    added = survey.groupBy("_from", "_to", "anio", "provincia").agg(
        F.count("*").alias("n"), F.sum("ingreso_laboral").alias("income"), F.count_if(C.unemployed()).alias("unemployed"), F.count_if(C.known_status()).alias("known")
    )
    dates = F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))).alias("fecha")
    figures = added.select(dates, "anio", "provincia", "n", "income", "unemployed", "known").groupBy("fecha", "anio", "provincia")
    return figures.agg(
        F.sum("n").alias("n"), F.sum("income").alias("total_income"), percent(F.sum("unemployed"), F.sum("known")).alias("pct_unemployed")
    )


SURVEY_AS_OF_SQL = (
    ASSESSED_LINES_SQL
    + f""", dates AS (
  SELECT UNNEST(generate_series(date_trunc('month', MIN(recibido)), date_trunc('month', MAX(recibido)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS fecha
  FROM survey_lines
), latest AS (
  SELECT fecha, a.* FROM dates JOIN assessed a ON a.motivo IS NULL AND recibido < fecha
  QUALIFY ROW_NUMBER() OVER (PARTITION BY fecha, id_persona, anio, mes ORDER BY recibido DESC, archivo DESC, num_linea DESC) = 1
), merged AS (
  SELECT fecha, anio, provincia, canton, ingreso_laboral, condicion_actividad FROM dates, respondents r
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.fecha = dates.fecha AND l.id_persona = r.id_persona AND l.anio = r.anio AND l.mes = r.mes)
  UNION ALL
  SELECT fecha, anio, provincia, canton, ingreso_laboral, condicion_actividad FROM latest
)
SELECT CAST(fecha AS DATE) AS fecha, anio, COALESCE(nombre_provincia, provincia) AS provincia, COUNT(*) AS n,
  CAST(SUM(ingreso_laboral) AS BIGINT) AS total_income,
  100.0::DOUBLE * COUNT(*) FILTER (WHERE {UNEMPLOYED_SQL}) / NULLIF(COUNT(condicion_actividad), 0) AS pct_unemployed
FROM merged LEFT JOIN provinces ON provincia = codigo_provincia JOIN cantons ON canton = idCanton
GROUP BY ALL"""
)
