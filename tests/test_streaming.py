"""Streaming delivery ingestion against the batch rules, across batches and restarts.

The test stages each delivery file of ``survey_lines`` as its own Parquet
file in a landing folder, in arrival order, so the stream sees many
micro-batches; it stops half-way and restarts from its checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.checkpoints import new_run_folder
from labour_analytics.operators import deliveries as D
from labour_analytics.sources import tables
from labour_analytics.streaming import deliveries as SD


def _stage(tables_dir: str, landing: str, files: list[str]) -> None:
    table = pq.read_table(os.path.join(tables_dir, "survey_lines.parquet"))
    frame = table.to_pandas()
    for i, name in enumerate(files):
        part = frame[frame["archivo"] == name]
        path = os.path.join(landing, f"{i:04d}-{name}.parquet")
        pq.write_table(
            pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), path
        )
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _arrival_order(tables_dir: str) -> list[str]:
    frame = pq.read_table(os.path.join(tables_dir, "survey_lines.parquet")).to_pandas()
    first = frame.groupby("archivo")["recibido"].min().sort_values(kind="stable")
    return list(first.index)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def staged(spark, sf001):
    files = _arrival_order(sf001)
    landing = tempfile.mkdtemp(prefix="landing-")
    return files, landing


def _ingest(spark, landing, run, codebook):
    lines = SD.read_delivery_stream(spark, landing, max_files_per_trigger=4)
    for query in SD.start_delivery_ingest(
        lines, codebook, f"{run}/deliveries", f"{run}/counts", f"{run}/quarantine", f"{run}/cp"
    ):
        query.awaitTermination()


def test_ingest_matches_batch_across_restart(spark, sf001, staged):
    files, landing = staged
    codebook = tables.codebook(spark, sf001)
    run = new_run_folder(spark, "test-ingest")
    half = len(files) // 2
    _stage(sf001, landing, files[:half])
    _ingest(spark, landing, run, codebook)
    _stage(sf001, landing, files[half:])
    _ingest(spark, landing, run, codebook)

    lines = tables.survey_lines(spark, sf001)
    batch_latest = D.latest_per_key(D.accepted(D.assess_lines(lines, codebook)))
    streamed = SD.current_deliveries(spark, f"{run}/deliveries")
    assert _rows(streamed) == _rows(batch_latest.select("id_linea", *S.SURVEY_COLUMNS))

    counts = SD.current_wave_counts(spark, f"{run}/counts")
    expected = SD.wave_counts(batch_latest).select("anio", "mes", "provincia", "n")
    assert _rows(counts) == _rows(expected)

    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert _rows(quarantine) == _rows(D.quarantined(D.assess_lines(lines, codebook)))
    batches = spark.read.parquet(f"{run}/deliveries").select("batch_id").distinct().count()
    assert batches > 2


def test_replaying_a_batch_does_not_double(spark, sf001, staged):
    files, landing = staged
    codebook = tables.codebook(spark, sf001)
    run = new_run_folder(spark, "test-replay")
    if not os.listdir(landing):
        _stage(sf001, landing, files)
    _ingest(spark, landing, run, codebook)
    before = _rows(SD.current_wave_counts(spark, f"{run}/counts"))
    # Re-running on the same checkpoint finds nothing new and changes nothing.
    _ingest(spark, landing, run, codebook)
    assert _rows(SD.current_wave_counts(spark, f"{run}/counts")) == before


def test_line_dedup_keeps_first_copy(spark, sf001, staged):
    files, landing = staged
    if len(os.listdir(landing)) < len(files):
        _stage(sf001, landing, files)
    run = new_run_folder(spark, "test-dedup")
    lines = SD.read_delivery_stream(spark, landing, max_files_per_trigger=6)
    SD.start_line_dedup(lines, f"{run}/lines", f"{run}/cp").awaitTermination()
    got = SD.first_copies(spark, f"{run}/lines")
    all_lines = tables.survey_lines(spark, sf001)
    expected = all_lines.groupBy("archivo", "texto").agg(
        F.min(F.struct("num_linea", "id_linea")).alias("f")
    ).select(F.col("f.id_linea"), "archivo", F.col("f.num_linea"), "texto")
    assert _rows(got) == _rows(expected)
    assert got.count() < all_lines.count()


def test_files_out_of_arrival_order_give_the_same_result(spark, sf001):
    files = list(reversed(_arrival_order(sf001)))
    landing = tempfile.mkdtemp(prefix="landing-reversed-")
    _stage(sf001, landing, files)
    codebook = tables.codebook(spark, sf001)
    run = new_run_folder(spark, "test-reversed")
    lines = SD.read_delivery_stream(spark, landing, max_files_per_trigger=8)
    for query in SD.start_delivery_ingest(
        lines, codebook, f"{run}/deliveries", f"{run}/counts", f"{run}/quarantine", f"{run}/cp"
    ):
        query.awaitTermination()
    batch_latest = D.latest_per_key(D.accepted(D.assess_lines(tables.survey_lines(spark, sf001), codebook)))
    assert _rows(SD.current_deliveries(spark, f"{run}/deliveries")) == _rows(
        batch_latest.select("id_linea", *S.SURVEY_COLUMNS)
    )
    assert _rows(SD.current_wave_counts(spark, f"{run}/counts")) == _rows(
        SD.wave_counts(batch_latest).select("anio", "mes", "provincia", "n")
    )
    SD.compact_deliveries(spark, f"{run}/deliveries", f"{run}/snapshot")
    snapshot = spark.read.parquet(f"{run}/snapshot").select("id_linea", *S.SURVEY_COLUMNS)
    assert _rows(snapshot) == _rows(SD.current_deliveries(spark, f"{run}/deliveries"))


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, sf001):
    from labour_analytics.plans import stream_jobs

    folder = tempfile.mkdtemp(prefix="tables-as-folders-")
    table = pq.read_table(os.path.join(sf001, "survey_lines.parquet"))
    os.makedirs(os.path.join(folder, "survey_lines.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "survey_lines.parquet", "part-0.parquet"))
    pq.write_table(table.slice(half), os.path.join(folder, "survey_lines.parquet", "part-1.parquet"))
    got = stream_jobs.stream_dedup_lines(spark, folder)
    expected = tables.survey_lines(spark, sf001).groupBy("archivo", "texto").agg(
        F.min(F.struct("num_linea", "id_linea")).alias("f")
    ).select(F.col("f.id_linea"), "archivo", F.col("f.num_linea"), "texto")
    assert _rows(got) == _rows(expected)


def test_stream_jobs_match_batch_on_odd_tables(spark, odd):
    from labour_analytics.plans import stream_jobs

    codebook = tables.codebook(spark, odd)
    batch_latest = D.latest_per_key(D.accepted(D.assess_lines(tables.survey_lines(spark, odd), codebook)))
    assert _rows(stream_jobs.stream_survey_deliveries(spark, odd)) == _rows(
        batch_latest.select("id_linea", *S.SURVEY_COLUMNS)
    )
    assert _rows(stream_jobs.stream_wave_counts(spark, odd)) == _rows(
        SD.wave_counts(batch_latest).select("anio", "mes", "provincia", "n")
    )


def test_dedup_job_resumes_without_writing_kept_lines_again(spark, sf0001):
    """The lines are made up; the second file repeats one and brings an earlier copy of another."""
    from labour_analytics.plans import stream_jobs

    folder, run = tempfile.mkdtemp(prefix="resumed-"), new_run_folder(spark, "test-resumed")
    os.makedirs(os.path.join(folder, "survey_lines.parquet"))
    schema = pq.read_schema(os.path.join(sf0001, "survey_lines.parquet"))

    def deliver(name, rows):
        table = pa.Table.from_pylist([{"id_linea": i, "archivo": "a", "num_linea": n, "texto": t} for i, n, t in rows], schema=schema)
        pq.write_table(table, os.path.join(folder, "survey_lines.parquet", name))

    deliver("1.parquet", [(1, 5, "x"), (2, 6, "y"), (3, 7, "x")])
    stream_jobs.stream_dedup_lines(spark, folder, run).collect()
    deliver("2.parquet", [(4, 8, "x"), (5, 2, "y"), (6, 9, "z")])
    got = stream_jobs.stream_dedup_lines(spark, folder, run)
    assert sorted(r["id_linea"] for r in got.collect()) == [1, 5, 6]
    written = spark.read.parquet(f"{run}/lines")
    assert sorted((r["batch_id"], r["id_linea"]) for r in written.collect()) == [(0, 1), (0, 2), (1, 5), (1, 6)]
