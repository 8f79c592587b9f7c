"""Continuous ingestion of survey deliveries with Structured Streaming.

Delivery lines (``survey_lines`` rows) arrive as Parquet files in a landing
folder.  Two streaming jobs read them:

* ``start_delivery_ingest`` parses and assesses every line with the batch rules
  and writes quarantined lines to a side table (an exactly-once file sink).
  Good lines feed a streaming aggregation that keeps, per (person, year,
  month), the latest delivery: the greatest (arrival time, file, line).  That
  running maximum lives in the streaming state store inside the checkpoint,
  and each micro-batch emits only the keys it changed.  Every batch then
    - upserts: appends the changed keys' new rows to the deliveries table
      under (year, month, batch id), and
    - recounts the waves it touched: delivered keys per (year, month,
      province) from the current rows of those waves only, replacing those
      waves in the wave-count table.
  Both writes replace exactly what the same batch wrote before, so a batch
  replayed after a failure or restart neither loses nor doubles anything.
  The deliveries table is merge-on-read: readers keep each key's latest
  version (``current_deliveries``) and ``compact_deliveries`` writes a
  snapshot with one row per key.
* ``start_line_dedup`` keeps, per file and exact line text, the copy with the
  smallest line number, again as a running aggregation in the state store.

All state is kept by Spark's own aggregation operators (no Python runs per
key), results do not depend on how files are cut into micro-batches, and
late files are applied whatever their delay: no watermark drops anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from labour_analytics import schema as S
from labour_analytics.operators import deliveries as D
from labour_analytics.operators.joins import DIMENSION_MAX_ROWS

DELIVERY_COLUMNS = ["id_linea", *S.SURVEY_COLUMNS, *D.DELIVERY_ORDER]
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("id_linea", T.LongType())]
    + list(S.RESPONDENTS_SCHEMA.fields)
    + [
        T.StructField("recibido", T.TimestampType()),
        T.StructField("archivo", T.StringType()),
        T.StructField("num_linea", T.IntegerType()),
    ]
)
WAVE = ["anio", "mes"]
DEDUP_COLUMNS = ["id_linea", "archivo", "num_linea", "texto"]
_KEPT_LINES = "id_linea long, archivo string, num_linea int, texto string, batch_id long"


def read_delivery_stream(
    spark: SparkSession,
    landing_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivery lines as a stream: Parquet files with the ``survey_lines`` schema.

    Reads the files of ``landing_dir`` whose names match ``file_pattern``,
    oldest first: all that wait, or ``max_files_per_trigger`` per micro-batch.
    """
    stream = spark.readStream.schema(S.SURVEY_LINES_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing_dir)


def latest_delivery_changes(lines: DataFrame, codebook: DataFrame) -> DataFrame:
    """Running latest good delivery per (person, year, month).

    In update mode each micro-batch emits the keys that received lines, with
    their latest delivery over everything seen so far.
    """
    good = D.accepted(D.assess_lines(lines, codebook)).select(*DELIVERY_COLUMNS)
    return D.latest_per_key(good)


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "1 minute"}


def _replace_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def read_deliveries(spark: SparkSession, deliveries_path: str) -> DataFrame:
    """Every stored version of every delivered key."""
    stored = T.StructType([*DELIVERY_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(stored).parquet(deliveries_path).select(*DELIVERY_COLUMNS)


def wave_counts(current: DataFrame) -> DataFrame:
    """Delivered keys per (year, month, province code) of current delivery rows."""
    return current.groupBy("anio", "mes", "provincia").agg(F.count(F.lit(1)).alias("n"))


def start_delivery_ingest(
    lines: DataFrame,
    codebook: DataFrame,
    deliveries_path: str,
    counts_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the ingest: quarantine side output, upserted deliveries and wave counts.

    Returns the two running queries (quarantine, deliveries).  With
    ``available_now`` they process every file present and stop; otherwise
    they keep running and pick up new files as they land.
    """
    spark = lines.sparkSession
    quarantine = (
        D.quarantined(D.assess_lines(lines, codebook))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
        .trigger(**_trigger(available_now))
        .start(quarantine_path)
    )

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        changes.persist()
        try:
            _replace_partitions(
                changes.withColumn("batch_id", F.lit(batch_id).cast("long")),
                deliveries_path,
                [*WAVE, "batch_id"],
            )
            # The waves this batch touched: counted per batch (their rows change
            # from batch to batch), broadcast when few, so the recount reads only
            # those waves' partitions.
            touched = changes.select(*WAVE).distinct().persist()
            if touched.count() <= DIMENSION_MAX_ROWS:
                touched_side = F.broadcast(touched)
            else:
                touched_side = touched
            # Only what the recount needs is read: keys, delivery order and province.
            versions = (
                read_deliveries(spark, deliveries_path)
                .select(*S.WAVE_KEY, *D.DELIVERY_ORDER, "id_linea", "provincia")
                .join(touched_side, WAVE, "left_semi")
            )
            _replace_partitions(wave_counts(D.latest_per_key(versions)), counts_path, WAVE)
            touched.unpersist()
        finally:
            changes.unpersist()

    merged = (
        latest_delivery_changes(lines, codebook)
        .writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", f"{checkpoint_path}/deliveries")
        .trigger(**_trigger(available_now))
        .start()
    )
    return [quarantine, merged]


def current_deliveries(spark: SparkSession, deliveries_path: str) -> DataFrame:
    """One row per (person, year, month): its latest delivery over all batches."""
    return D.latest_per_key(read_deliveries(spark, deliveries_path)).select(
        "id_linea", *S.SURVEY_COLUMNS
    )


def compact_deliveries(spark: SparkSession, deliveries_path: str, snapshot_path: str) -> None:
    """Write the current deliveries, one row per key, partitioned by wave."""
    current_deliveries(spark, deliveries_path).write.mode("overwrite").partitionBy(*WAVE).parquet(
        snapshot_path
    )


def current_wave_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The wave-count table: delivered keys per (year, month, province code)."""
    counts = spark.read.schema("provincia string, n long, anio int, mes int").parquet(counts_path)
    return counts.select("anio", "mes", "provincia", "n").orderBy(
        "anio", "mes", F.col("provincia").asc_nulls_last()
    )


def first_copy_changes(lines: DataFrame) -> DataFrame:
    """Running first copy (smallest line number) of each line text within its file."""
    first = lines.groupBy("archivo", "texto").agg(F.min(F.struct("num_linea", "id_linea")).alias("_first"))
    return first.select(
        F.col("_first.id_linea").alias("id_linea"),
        "archivo",
        F.col("_first.num_linea").alias("num_linea"),
        "texto",
    )


def start_line_dedup(
    lines: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the first copy of every line text within a file, as lines stream in.

    Each batch writes the first copies that no earlier batch wrote: of new
    lines, and of lines whose copy with a smaller number arrived late.
    ``first_copies`` reads the earliest copy per line.  What the same batch wrote
    before a failure is ignored and replaced.
    """
    spark = lines.sparkSession
    # Writing no rows makes the folder readable before the first batch, and changes nothing later.
    _replace_partitions(spark.createDataFrame([], _KEPT_LINES), output_path, ["batch_id"])

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        written = spark.read.schema(_KEPT_LINES).parquet(output_path).where(F.col("batch_id") != batch_id)
        known = written.groupBy("archivo", "texto").agg(F.min("num_linea").alias("_known"))
        new = (
            changes.join(known, ["archivo", "texto"], "left")
            .where(F.col("_known").isNull() | (F.col("num_linea") < F.col("_known")))
            .select(*DEDUP_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
        )
        _replace_partitions(new, output_path, ["batch_id"])

    return (
        first_copy_changes(lines)
        .writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**_trigger(available_now))
        .start()
    )


def first_copies(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per (file, line text): the copy with the smallest line number."""
    emitted = spark.read.schema(_KEPT_LINES).parquet(output_path)
    return first_copy_changes(emitted.select(*DEDUP_COLUMNS))
