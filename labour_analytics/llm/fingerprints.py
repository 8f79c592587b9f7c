"""Find near-duplicate texts by SimHash fingerprints that BK-trees search.

A text's fingerprint has 64 bits, each the majority of that bit in the hashes of
its three-word runs.  Texts are linked if their fingerprints differ in at most
``RADIUS`` bits, and groups are what links connect.

Two such fingerprints agree in at least one quarter of their bits.  So each
fingerprint goes to four buckets, one for every quarter, and the fingerprints of
a bucket form a BK-tree: a node's children are keyed by their distance to it.  A
search follows only the edges that can lead to a fingerprint within the radius.
Buckets beyond ``TOGETHER`` fingerprints are split again by quarters of the other
bits; what stays large is dealt into blocks that meet two by two.

Defined cases: null, empty and blank texts have the fingerprint zero, which links
like any other; a text of one or two words is one run; repeated rows and copies
share a fingerprint and are searched for once; rows with a null key get the group
of their fingerprint; long texts are hashed in parts of ``PART`` runs; other
columns of the input are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labour_analytics.llm.frames import fields, saved, with_measures
from labour_analytics.llm.groups import LINKS, Groups, components, grouped, in_blocks, links_between, sorted_buckets
from labour_analytics.llm.text_arrays import INK, as_texts

SHINGLE = 3
SEED = 42
RADIUS = 3
#: Fingerprints of one tree at most.
TOGETHER = 4000
#: Word runs that are held as bits at once.
PART = 100_000
#: Pairs of a query and a node that a search may hold at once.
FRONTIER = 4_000_000


def fingerprints(column: pa.Array) -> np.ndarray:
    """The fingerprint of every text."""
    texts = as_texts(column, lower=True)
    words = texts.runs(INK[texts.data])
    # Keep the words and one byte after each, as a space; word runs are then stretches of bytes.
    kept = INK[texts.data]
    spaces = words.end[words.end < len(kept)]
    spaces = spaces[~kept[spaces]]
    kept[spaces] = True
    place = np.concatenate(([0], np.cumsum(kept)))
    data = np.where(INK[texts.data], texts.data, 32).astype(np.uint8)[kept].tobytes()
    start, end = place[words.start], place[words.end]

    last = np.minimum(np.arange(len(start)) + SHINGLE - 1, np.repeat(words.first[1:] - 1, words.counts))
    at = np.flatnonzero((np.arange(len(start)) + SHINGLE - 1 == last) | (np.arange(len(start)) == np.repeat(words.first[:-1], words.counts)))
    row, size = words.row[at], np.zeros(len(column), np.int64)
    ones = np.zeros((len(column), 64), np.int64)
    for i in range(0, len(at), PART):
        some = at[i : i + PART]
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(start[some].tolist(), end[last[some]].tolist())], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        rows, first = np.unique(row[i : i + PART], return_index=True)
        ones[rows] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        size[rows] += np.diff([*first, len(some)])
    major = (2 * ones > size[:, None]).astype(np.uint8)
    return np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()


class Trees:
    """BK-trees over the fingerprints ``value``, one for each number in ``tree``.

    Every fingerprint is a node.  ``slot`` holds each node's parent and distance to
    it in one number, so a node's children stand next to each other.
    """

    def __init__(self, value: np.ndarray, tree: np.ndarray) -> None:
        self.value = value
        _, self.root, self.number = np.unique(tree, return_index=True, return_inverse=True)
        slot = np.full(len(value), -1, np.int64)
        left, parent = np.delete(np.arange(len(value)), self.root), np.delete(self.root[self.number], self.root)
        while len(left):
            wanted = parent * 65 + self.distance(left, parent)
            _, first, place = np.unique(wanted, return_index=True, return_inverse=True)
            slot[left[first]] = wanted[first]
            parent = np.delete(left[first][place], first)
            left = np.delete(left, first)
        self.order = np.argsort(slot, kind="stable")
        self.slot = slot[self.order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.value[a] ^ self.value[b]).astype(np.int64)

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints of one tree that differ in at most ``radius`` bits."""
        load = np.cumsum(np.bincount(self.number)[self.number]) // FRONTIER
        for query in np.split(np.arange(len(self.value)), np.flatnonzero(np.diff(load)) + 1):
            node = self.root[self.number[query]]
            while len(query):
                apart = self.distance(query, node)
                near = (apart <= radius) & (query != node)
                yield query[near], node[near]
                first = np.searchsorted(self.slot, node * 65 + np.maximum(apart - radius, 0))
                count = np.searchsorted(self.slot, node * 65 + np.minimum(apart + radius, 64), "right") - first
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                query, node = np.repeat(query, count), self.order[np.repeat(first, count) + step]


def _near_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all fingerprints of a bucket that are near each other."""
    for table in grouped(batches, 0):
        bucket, id_, block = (table.column(i).to_numpy() for i in range(3))
        crossing = table.column(3).to_numpy()
        if len(id_) < 2:
            continue
        groups, value = Groups(len(id_)), id_.view(np.uint64)
        # Links within a block are found in its own bucket too; a crossing bucket adds what joins two blocks.
        if crossing.any():
            part = np.unique(np.stack([bucket, np.where(crossing, block, -1)], axis=1), axis=0, return_inverse=True)[1].ravel()
            for a, b in Trees(value, part).within(RADIUS):
                inside = crossing[a]
                groups.join(a[inside], b[inside])
        before = groups.of.copy()
        for a, b in Trees(value, bucket).within(RADIUS):
            groups.join(a, b)
        yield links_between(id_, before, groups.of)


def _bits(first: int, size: int) -> Column:
    """Some bits of the fingerprint ``id``."""
    return F.shiftrightunsigned("id", first).bitwiseAND(F.lit((1 << size) - 1))


def near_links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints ``id`` within the radius; each is given once."""
    quarters = F.explode(F.array([F.struct(F.lit(q).alias("part"), _bits(16 * q, 16).alias("bits")) for q in range(4)]))
    rows = prints.select("id", quarters.alias("q")).select("id", "q.part", F.xxhash64("q.part", "q.bits").alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    rows = saved(rows.join(sizes, "key"), "fingerprint-buckets")
    buckets = [in_blocks(rows.where(F.col("size") <= TOGETHER), "key", "size", TOGETHER)]
    large = rows.where(F.col("size") > TOGETHER)
    if not large.isEmpty():
        # The other 48 bits hold all differences, so one of their quarters agrees as well.
        other = F.when(F.col("part") == 0, F.shiftrightunsigned("id", 16))
        for part in (1, 2, 3):
            low = F.col("id").bitwiseAND(F.lit((1 << 16 * part) - 1))
            high = F.shiftleft(F.shiftrightunsigned("id", 16 * part + 16), 16 * part) if part < 3 else F.lit(0)
            other = other.when(F.col("part") == part, low.bitwiseOR(high))
        finer = [F.xxhash64("key", F.lit(q), F.shiftrightunsigned(other, 12 * q).bitwiseAND(F.lit(4095))) for q in range(4)]
        fine = large.select("id", F.explode(F.array(finer)).alias("key"))
        sizes = fine.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        buckets.append(in_blocks(fine.join(sizes, "key"), "key", "size", TOGETHER))
    return sorted_buckets(reduce(DataFrame.unionByName, buckets)).mapInArrow(_near_links, LINKS).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``fingerprint`` of every document as a long, and its ``group`` as the least key in it."""
    found = fields(long="fingerprint")
    measured = with_measures(docs, "f", found, lambda: lambda c: {"fingerprint": fingerprints(c).view(np.int64)}, text, carry=[key])
    rows = saved(measured.select(F.col(key).alias("key"), "f.fingerprint"), "fingerprints")
    prints = saved(rows.groupBy(F.col("fingerprint").alias("id")).agg(F.min("key").alias("least")), "distinct-fingerprints")
    joined = prints.join(components(near_links(prints.select("id"))), "id", "left").select("id", "least", F.coalesce("group", "id").alias("group"))
    joined = saved(joined, "fingerprint-groups")
    groups = joined.join(joined.groupBy("group").agg(F.min("least").alias("first")), "group").select("id", "first")
    return rows.join(groups, rows["fingerprint"] == groups["id"]).select(F.col("key").alias(key), "fingerprint", F.col("first").alias("group"))
