"""Groups of linked rows: compare the rows of many buckets in tasks, then follow the links.

Rows that may be alike share a ``bucket``.  Tasks compare the rows of their
buckets and emit only links that join what wasn't joined before.  A large bucket
is dealt into blocks, and every two of its blocks meet in a bucket of their own,
so no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from labour_analytics.llm.frames import fields, saved

LINKS = fields(long="a b")


class Groups:
    """Joins numbers into groups; the least number of a group stands for it."""

    def __init__(self, size: int) -> None:
        self.of = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join each of ``a`` with its partner in ``b``."""
        while len(a):
            a, b = self.of[a], self.of[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.of, np.maximum(a, b), np.minimum(a, b))
            while (self.of != (up := self.of[self.of])).any():
                self.of = up

    def join_equal(self, *keys: np.ndarray) -> None:
        """Join all rows that agree in every key."""
        order = np.lexsort(keys)
        same = np.logical_and.reduce([k[order[1:]] == k[order[:-1]] for k in keys])
        self.join(order[1:][same], order[:-1][same])


def links_between(ids: np.ndarray, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    """A link for every group of ``before`` that is part of a larger one ``after``."""
    moved = np.flatnonzero((before == np.arange(len(ids))) & (after != before))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[after[moved]])], schema=to_arrow_schema(LINKS))


def grouped(batches: Iterator[pa.RecordBatch], group: int, least: int = 20_000) -> Iterator[pa.Table]:
    """Rows that are sorted by column ``group``, in tables that hold whole groups."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < least:
            continue
        table = pa.Table.from_batches(held)
        key = table.column(group).to_numpy()
        cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            size -= cut
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(rows: DataFrame, key: str, size: str, together: int, *columns: str) -> DataFrame:
    """``rows`` once for each pair of blocks that they take part in, with the pair's ``bucket``.

    Groups of up to ``together`` rows are one block.  A larger one is dealt into
    blocks by ``id``, and every two of its blocks meet in one bucket, where
    ``crossing`` is true.
    """
    blocks = F.ceil(F.col(size) / (together // 2))
    block = F.when(F.col(size) <= together, F.lit(0)).otherwise(F.pmod(F.xxhash64("id", F.lit("block")), blocks)).cast("int")
    partners = F.when(F.col(size) <= together, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), (blocks - 1).cast("int")))
    dealt = rows.withColumn("block", block).withColumn("partner", F.explode(partners))
    pair = (F.least("block", "partner"), F.greatest("block", "partner"))
    return dealt.select(F.xxhash64(F.col(key), *pair).alias("bucket"), "id", *columns, "block", (pair[0] != pair[1]).alias("crossing"))


def sorted_buckets(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def components(links: DataFrame) -> DataFrame:
    """The connected group of every ``id`` in ``links``, as its least id."""
    both = saved(links.union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("group")), "groups")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("group").alias("near"))
        least = labels.join(near, labels["id"] == near["a"]).select("id", F.col("group").alias("before"), F.least("group", "near").alias("group"))
        # The group's own group is closer to the end of a long chain.
        up = labels.select(F.col("id").alias("up"), F.col("group").alias("above"))
        moved = saved(least.join(up, least["group"] == up["up"]).select("id", "before", F.least("group", "above").alias("group")), "groups")
        labels = moved.select("id", "group")
        if moved.where(F.col("group") != F.col("before")).isEmpty():
            return labels
