"""Ranked word search over documents with K2-treaps.

Each shard of the index is a grid of terms by documents, kept as a quadtree: a
cell's four-bit mask says which quarters hold anything, and every cell has the
greatest impact below it, stored as the drop from its parent's.  A search follows
the rows of all terms of an item down the tree together.  The sum of their maxima
bounds the score of a range of documents, so the ranges with the highest bounds
are opened first, and those below the tenth best score are never opened.

Impacts and weights are integers, so scores are exact and equal on every cluster.

Defined cases: null texts and texts without terms match nothing; copies are
ranked one by one, equal scores by ascending key, and a row given twice takes two
ranks; an item given twice under one id is one item with the terms of both; keys
may have any type that can be ordered, null ones come first among equal scores;
a text longer than a shard gets one of its own; other columns are ignored; an
empty table on either side gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from labour_analytics.llm.frames import fields, saved, with_measures
from labour_analytics.llm.text_arrays import pieces, words_of

#: Words of one shard.
SHARD_WORDS = 1_000_000
#: Document ranges that are opened together.
WIDTH = 256
#: Terms of the items that are searched for in one pass over the index.
TERMS_AT_ONCE = 200_000

_ONES = np.array([i.bit_count() for i in range(16)], np.int8)


def _spread(x: np.ndarray) -> np.ndarray:
    """The 32 low bits of ``x`` with a zero before each."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


@dataclass(frozen=True)
class Treap:
    """A quadtree over a grid of ``2 ** height`` rows and columns; cells are numbered from the root, level by level."""

    height: int
    mask: np.ndarray
    first: np.ndarray
    top: np.ndarray

    @staticmethod
    def pack(row: np.ndarray, column: np.ndarray, impact: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
        """A grid with these points, each given once: its height, masks, which cells drop, and how far those do."""
        code = (_spread(row) << np.uint64(1)) | _spread(column)
        order = np.argsort(code)
        code, top = code[order], impact[order].astype(np.int32)
        height = int(max(row.max(), column.max())).bit_length()
        masks, drops = [], []
        for _ in range(height):
            up = code >> np.uint64(2)
            start = np.flatnonzero(np.append(True, up[1:] != up[:-1]))
            masks.append(np.bitwise_or.reduceat(np.left_shift(1, (code & np.uint64(3)).astype(np.uint8), dtype=np.uint8), start))
            above = np.maximum.reduceat(top, start)
            drops.append(np.repeat(above, np.diff(np.append(start, len(top)))) - top)
            code, top = up[start], above
        drops.append(top)
        drop = np.concatenate(drops[::-1])
        mask = np.concatenate([*masks[::-1], np.zeros(0, np.uint8)])
        return height, mask.tobytes(), np.packbits(drop > 0).tobytes(), drop[drop > 0].astype("<i4").tobytes()

    @classmethod
    def unpack(cls, height: int, masks: bytes, uneven: bytes, drops: bytes) -> "Treap":
        mask = np.frombuffer(masks, np.uint8)
        ones = _ONES[mask]
        first = (1 + np.cumsum(ones, dtype=np.int32) - ones).astype(np.int32)
        top = np.zeros(1 + int(ones.sum(dtype=np.int64)), np.int32)
        top[np.unpackbits(np.frombuffer(uneven, np.uint8), count=len(top)).view(bool)] = np.frombuffer(drops, "<i4")
        start, end = 0, 1
        for _ in range(height):
            below = int(ones[start:end].sum(dtype=np.int64))
            top[end : end + below] = np.repeat(top[start:end], ones[start:end]) - top[end : end + below]
            start, end = end, end + below
        return cls(height, mask, first, top)

    def best(self, rows: np.ndarray, weights: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The columns with the highest weighted sums of ``rows``, and these sums, if at least ``least``.

        There are at most ``most``; among equal sums the least columns stay.
        """
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        root = np.zeros((1, len(rows)), np.int64)
        queue = [(-int(weights.sum() * int(self.top[0])), 0, self.height, np.zeros(1, np.int64), root, np.array([weights.sum() * int(self.top[0])]))]
        opened = 0
        while queue and -queue[0][0] >= least:
            _, _, level, column, cell, bound = heappop(queue)
            if level == 0:
                found, scores = np.append(found, column), np.append(scores, bound)
                order = np.lexsort((found, -scores))[:most]
                found, scores = found[order], scores[order]
                if len(scores) == most:
                    least = max(least, int(scores[-1]))
                continue
            open_ = bound >= least
            column, cell = column[open_], cell[open_]
            mask, first = np.where(cell < 0, 0, self.mask[cell]), self.first[cell]
            quarter = ((rows >> (level - 1)) & 1) * 2
            halves = []
            for half in (0, 1):
                there = (mask >> (quarter + half)) & 1 > 0
                halves.append(np.where(there, first + _ONES[mask & ((1 << (quarter + half)) - 1)], -1))
            cell = np.concatenate(halves)
            column = np.concatenate([column * 2, column * 2 + 1])
            bound = np.where(cell < 0, 0, self.top[cell]) @ weights
            order = np.argsort(-bound, kind="stable")
            order = order[: np.searchsorted(-bound[order], -max(least, 1), "right")]
            for i in range(0, len(order), WIDTH):
                some = order[i : i + WIDTH]
                opened += 1
                heappush(queue, (-int(bound[some[0]]), opened, level - 1, column[some], cell[some], bound[some]))
        return found, scores


def _counts(column: pa.Array) -> dict[str, np.ndarray]:
    return {"n": words_of(column).counts}


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """An index with a row for each shard; it can be saved and searched again."""
    lengths = with_measures(docs, "w", fields(long="n"), lambda: _counts, text, carry=[]).where("w.n > 0")
    documents, total = lengths.agg(F.count("*"), F.coalesce(F.sum("w.n"), F.lit(0))).first()
    kind = docs.schema[key].dataType
    schema = StructType().add("keys", ArrayType(kind))
    for field in fields(int="height", binary="terms counts masks uneven drops"):
        schema = schema.add(field)
    arrow = to_arrow_schema(schema)

    def shard(parts: list[tuple]) -> pa.RecordBatch:
        keys = pa.concat_arrays([p[0] for p in parts])
        order = pc.sort_indices(keys, null_placement="at_start").to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        before = np.cumsum([0] + [len(p[0]) for p in parts])
        column = place[np.concatenate([p[1] + b for p, b in zip(parts, before)])]
        term, tf, length = (np.concatenate([p[i] for p in parts]) for i in (2, 3, 4))
        terms, row, held = np.unique(term, return_inverse=True, return_counts=True)
        # Frequent terms stand together, where the grid is dense.
        by_count = np.argsort(-held, kind="stable")
        rank = np.empty(len(terms), np.int64)
        rank[by_count] = np.arange(len(terms))
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * length * documents // total))
        height, *packed = Treap.pack(rank[row], column, impact)
        sorted_keys = pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), keys.take(pa.array(order)))
        values = [height, terms[by_count].tobytes(), held[by_count].astype("<u4").tobytes(), *packed]
        return pa.RecordBatch.from_arrays([sorted_keys.cast(arrow.field(0).type), *(pa.array([v], f.type) for v, f in zip(values, list(arrow)[1:]))], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in pieces(batches, "text"):
            words = words_of(batch.column(1))
            some = np.flatnonzero(words.counts)
            if not len(some):
                continue
            order = np.lexsort((words.hashes, words.row))
            row, term = words.row[order], words.hashes[order]
            start = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])))
            row = row[start]
            parts.append((batch.column(0).take(pa.array(some)), np.searchsorted(some, row), term[start], np.diff(np.append(start, len(term))), words.counts[row]))
            held += len(order)
            if held >= SHARD_WORDS:
                yield shard(parts)
                parts, held = [], 0
        if parts:
            yield shard(parts)

    return saved(docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema), "lexical-index")


def _terms(column: pa.Array) -> dict[str, pa.Array]:
    words = words_of(column)
    return {"terms": pa.ListArray.from_arrays(words.first.astype(np.int32), words.hashes.view(np.int64))}


def _distinct(terms: Iterable[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))


def _held_terms(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How many documents of the index hold each of the ``wanted`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, counts in zip(*(c.to_pylist() for c in batch.columns)):
                terms = np.frombuffer(terms, np.uint64)
                at = np.flatnonzero(np.isin(terms, wanted))
                held[np.searchsorted(wanted, terms[at])] += np.frombuffer(counts, "<u4")[at]
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[some].view(np.int64)), pa.array(held[some])], ["term", "held"])

    found = index.select("terms", "counts").mapInArrow(count, fields(long="term held"))
    return {r["term"]: r["held"] for r in found.groupBy("term").agg(F.sum("held").alias("held")).collect()}


def _search(index: DataFrame, asked: list[tuple[int, np.ndarray, np.ndarray]], most: int) -> DataFrame:
    """The best documents of every shard for each item, given as its number, terms and weights."""
    kind = index.schema["keys"].dataType.elementType
    schema = StructType().add("number", "long").add("key", kind).add("score", "long")
    arrow = to_arrow_schema(schema)
    every = _distinct(terms for _, terms, _ in asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What earlier shards of the task hold sets a bar for the later ones.
        best = {number: np.zeros(0, np.int64) for number, _, _ in asked}
        for batch in batches:
            for i in range(batch.num_rows):
                keys = batch.column(0)[i].values
                terms, height, *packed = (batch.column(c)[i].as_py() for c in range(1, 6))
                treap, terms = Treap.unpack(height, *packed), np.frombuffer(terms, np.uint64)
                rows = np.flatnonzero(np.isin(terms, every))
                rows = rows[np.argsort(terms[rows])]
                known = terms[rows]
                numbers, columns, scores = [], [], []
                for number, wanted, weights in asked:
                    at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
                    there = known[at] == wanted if len(known) else np.zeros(len(wanted), bool)
                    if not there.any():
                        continue
                    bar = int(best[number][-1]) if len(best[number]) == most else 1
                    column, score = treap.best(rows[at[there]], weights[there], most, bar)
                    best[number] = -np.sort(-np.append(best[number], score))[:most]
                    numbers.append(np.full(len(column), number))
                    columns.append(column)
                    scores.append(score)
                if numbers:
                    key = keys.take(pa.array(np.concatenate(columns)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(numbers)), key, pa.array(np.concatenate(scores))], schema=arrow)

    return index.select("keys", "terms", "height", "masks", "uneven", "drops").mapInArrow(run, schema)


def search(index: DataFrame, items: DataFrame, most: int = 10, item: str = "item_id", text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents for each item: the item's id, ``rank``, ``key`` and ``score``."""
    words = with_measures(items, "w", fields(longs="terms"), lambda: _terms, text, carry=[item])
    terms = words.select(F.col(item).alias("item"), F.explode("w.terms").alias("term")).groupBy("item").agg(F.collect_set("term").alias("terms"))
    numbered = saved(terms.withColumn("number", F.monotonically_increasing_id()), "search-items")
    # Passes over the index take items of about as many terms each.
    passes = 1 + (numbered.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE
    numbered = numbered.withColumn("pass", F.pmod(F.xxhash64("number"), F.lit(passes)))
    documents = index.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    found = None
    for step in range(passes):
        asked = [(r["number"], np.array(r["terms"], np.int64).view(np.uint64)) for r in numbered.where(F.col("pass") == step).collect()]
        held = _held_terms(index, _distinct(t for _, t in asked))
        weigh = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1)))
        weighed = [(n, t, np.array([weigh(x) for x in t.view(np.int64).tolist()], np.int64)) for n, t in asked]
        found = _search(index, weighed, most) if step == 0 else found.union(_search(index, weighed, most))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc("key"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(numbered.select("number", "item"), "number").select(F.col("item").alias(item), "rank", "key", "score")
