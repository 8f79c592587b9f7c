"""Assessing, de-duplicating and merging survey deliveries.

A delivery line is assessed once, in a fixed rule order; the first rule that
holds is its reason for quarantine:

1. ``field_count``: not exactly 17 tab-separated fields (after removing one
   trailing carriage return);
2. ``bad_number``: a non-empty numeric field does not parse;
3. ``missing_key``: person id, year or month is missing;
4. ``bad_label``: a non-empty category value is not exactly a codebook label
   of its variable (case, spacing and Unicode form count).

Good lines become typed survey rows.  Per person and wave the latest delivery
wins: greatest arrival time, then file name, then line number.  That choice
is a max over a struct, an associative aggregate, so it is computed with a
map-side partial step, is the same however the lines are split into batches,
and never gathers one key's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.operators.joins import fits_broadcast
from labour_analytics.operators.quality import drop_label_flags, unknown_label, with_label_flags
from labour_analytics.sources.delivery_lines import (
    FIELDS_PER_LINE,
    bad_number,
    data_lines,
    typed_fields,
)

DELIVERY_ORDER = ["recibido", "archivo", "num_linea"]

# Hash marks of changed keys, two bytes each, are broadcast in buckets of about so
# many keys; a key without a change meets its mark there once in 1,000 times.
KEYS_PER_BUCKET = 64
# Marks of more keys, about 150 MB, are not broadcast.
MOST_MARKED_KEYS = 50_000_000


def assess_lines(lines: DataFrame, codebook: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed data lines with ``motivo``: the quarantine reason, NULL for a good line.

    Keeps ``id_linea, archivo, num_linea, recibido``, the 17 survey columns and
    those of ``keep``, which may name ``campos``, the line's fields as text.
    Header and empty lines are not assessed and do not appear.
    """
    parsed = data_lines(lines).select(
        "id_linea",
        "archivo",
        "num_linea",
        "recibido",
        *keep,
        (F.size("campos") != FIELDS_PER_LINE).alias("_field_count"),
        bad_number().alias("_bad_number"),
        *typed_fields(),
    )
    flagged = with_label_flags(parsed, codebook)
    missing_key = F.lit(False)
    for k in S.WAVE_KEY:
        missing_key = missing_key | F.col(k).isNull()
    motivo = (
        F.when(F.col("_field_count"), F.lit("field_count"))
        .when(F.col("_bad_number"), F.lit("bad_number"))
        .when(missing_key, F.lit("missing_key"))
        .when(unknown_label(), F.lit("bad_label"))
    )
    assessed = flagged.withColumn("motivo", motivo)
    return drop_label_flags(assessed).drop("_field_count", "_bad_number")


def quarantined(assessed: DataFrame) -> DataFrame:
    """Bad lines with their reason."""
    return assessed.where(F.col("motivo").isNotNull()).select("id_linea", "archivo", "num_linea", "motivo")


def accepted(assessed: DataFrame) -> DataFrame:
    """Good lines as typed rows, with their line id and delivery order columns."""
    return assessed.where(F.col("motivo").isNull()).drop("motivo")


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str] = S.WAVE_KEY,
    order: Sequence[str] = DELIVERY_ORDER,
) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (then in the remaining columns)."""
    rest = [c for c in rows.columns if c not in key and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_latest")
    reduced = rows.groupBy(*key).agg(latest)
    return reduced.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]]).select(
        *rows.columns
    )


def _split_by_marks(target: DataFrame, keys: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """``target`` rows whose key may be among ``keys``, and those whose key certainly is not."""

    def place(df: DataFrame) -> tuple[Column, Column]:
        hashed = F.xxhash64(*[df[k] for k in keys.columns])
        return F.pmod(F.shiftright(hashed, 16), F.lit(buckets)), (hashed.bitwiseAND(65535) - 32768).cast("smallint")

    bucket, mark = place(keys)
    marks = F.broadcast(keys.groupBy(bucket.alias("_bucket")).agg(F.collect_set(mark).alias("_marks")))
    bucket, mark = place(target)
    marked = (bucket == marks["_bucket"]) & F.array_contains(marks["_marks"], mark)
    for k in keys.columns:
        marked = marked & target[k].isNotNull()
    return target.join(marks, marked, "left_semi"), target.join(marks, marked, "left_anti")


def upsert(
    target: DataFrame, changes: DataFrame, key: Sequence[str] = S.WAVE_KEY
) -> DataFrame:
    """Replace every ``target`` row whose key appears in ``changes`` by the change row.

    ``changes`` must hold one row per key.  Target rows are anti-joined against
    the changed keys; those with a NULL key part never match.  When the changed
    keys are few (their count is checked) they are broadcast, and the target is
    read once and never shuffled.  Of more keys only short hash marks are
    broadcast, and just the target rows that meet one are shuffled on the key and
    compared exactly, with adaptive execution splitting any skewed partition.
    Rows with a NULL key part are not shuffled, so they cannot pile up in one
    task.  Running it again with the same changes gives the same rows.  Pass
    ``changes`` materialised (see ``labour_analytics.checkpoints.materialised``)
    so the checks do not compute it again.
    """
    columns = target.columns
    keys = changes.select(*key)
    changed_keys = keys.select(*[F.col(k).alias(f"_c_{k}") for k in key])
    complete, cond = F.lit(True), F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
        cond = cond & (F.col(k) == F.col(f"_c_{k}"))
    if fits_broadcast(changed_keys):
        return target.join(F.broadcast(changed_keys), cond, "left_anti").unionByName(changes.select(*columns))
    compared, kept = target.where(complete), target.where(~complete)
    if [target.schema[k].dataType for k in key] == [f.dataType for f in keys.schema]:  # else equal keys may hash apart
        n = keys.count()
        if n <= MOST_MARKED_KEYS:
            compared, kept = _split_by_marks(target, keys, n // KEYS_PER_BUCKET + 1)
    return compared.join(changed_keys, cond, "left_anti").unionByName(kept).unionByName(changes.select(*columns))
