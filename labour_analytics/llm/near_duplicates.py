"""Link documents whose sets of five-word runs are alike: a similarity join by chosen paths.

Each run of the join splits the documents by a shared token that a hash picks
from every set, then by a second one, and goes on splitting only where a bucket
is still large.  Two similar sets pick the same tokens with a good chance, and
there are as many runs as the wanted ``RECALL`` takes.  Small buckets are compared
in full on sketches.  What the first run links becomes one class, and later runs
only look at buckets where different classes meet.  The final classes are small
or truly alike; in these all sets are compared exactly.  Large buckets and classes
are compared block by block, so no task holds one whole.

Defined cases: null and empty texts have no words and are linked to nothing; a
text of fewer than five words is one run; documents with the same runs are one
set and are compared once, but all count as links, and so does a row given twice;
keys may have any type that can be ordered, and rows without one are left out;
long texts are compared whole; other columns of the input are ignored; an empty
table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from labour_analytics.llm.frames import fields, saved, with_measures
from labour_analytics.llm.groups import LINKS, Groups, components, grouped, in_blocks, links_between, sorted_buckets
from labour_analytics.llm.text_arrays import Runs, mixed, words_of

SHINGLE = 5
SIMILARITY = 0.8
#: Tokens that a run can split by, and how many it starts with.
DEPTH = 4
FIRST_DEPTH = 2
#: The share of pairs at the threshold to find even where every bucket is split to the end; small buckets miss fewer.
RECALL = 0.9997
#: A run keeps a pair together with the chance that both sets pick the same token at every split.
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))
#: Sketches that agree in so many of their places may belong to similar sets (four deviations below the threshold).
SKETCH_SIMILARITY = 0.6
#: Documents that are compared with each other at once.
TOGETHER = 1000

_FACTORS = mixed(np.arange(1, RUNS * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(words: Runs, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of every run of ``length`` words, in the order of the texts."""
    found = [words.windows(length)]
    for n in range(1, length):
        at, window = words.windows(n)
        whole = words.counts[words.row[at]] == n
        found.append((at[whole], window[whole]))
    at, window = map(np.concatenate, zip(*found))
    order = np.argsort(at, kind="stable")
    return words.row[at[order]], window[order]


def _set_numbers(row: np.ndarray, token: np.ndarray, size: int) -> pa.Array:
    """A number for the set of each text, null without words; ``row`` is sorted."""
    rows, start = np.unique(row, return_index=True)
    sets, none = np.zeros(size, np.int64), np.ones(size, bool)
    if len(rows):
        sets[rows] = mixed(np.add.reduceat(mixed(token), start)).view(np.int64)
        none[rows] = False
    return pa.array(sets, mask=none)


def sketch(column: pa.Array) -> dict[str, object]:
    """A number for each text's set, the path it takes in each run, and one byte for each sampled token."""
    row, token = shingles(words_of(column))
    rows, start = np.unique(row, return_index=True)
    keys, places = np.zeros((len(column), RUNS * (DEPTH - FIRST_DEPTH + 1)), np.int64), np.zeros((len(column), RUNS * DEPTH), np.uint8)
    if len(rows):
        chosen = np.stack([np.minimum.reduceat(token * f, start) for f in _FACTORS], axis=1)
        places[rows] = (mixed(chosen) & np.uint64(255)).astype(np.uint8)
        for run in range(RUNS):
            path = np.full(len(rows), run, np.uint64)
            for depth in range(DEPTH):
                path = mixed(path * np.uint64(31) + chosen[:, run * DEPTH + depth])
                if depth + 1 >= FIRST_DEPTH:
                    keys[rows, run * (DEPTH - FIRST_DEPTH + 1) + depth + 1 - FIRST_DEPTH] = path.view(np.int64)
    return {
        "set": _set_numbers(row, token, len(column)),
        "paths": pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()),
        "places": [p.tobytes() for p in places],
    }


def neighbours(key: np.ndarray, side: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with one key, by their distance; ``key`` is sorted.

    With ``side``, rows of one side only meet those of the other.
    """
    left, distance = np.arange(len(key)), 1
    while len(left := left[left + distance < len(key)]):
        left = left[key[left] == key[left + distance]]
        pairs = left if side is None else left[side[left] != side[left + distance]]
        yield pairs, pairs + distance
        distance += 1


def _sketch_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every bucket, links that join all classes with sets whose sketches are alike."""
    for table in grouped(batches, 0):
        bucket, id_, class_, block = (table.column(i).to_numpy() for i in range(4))
        crossing = table.column(4).to_numpy()
        place = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint8).reshape(len(bucket), -1)
        groups = Groups(len(bucket))
        groups.join_equal(bucket, class_)

        def join(blocks: bool) -> np.ndarray:
            for a, b in neighbours(bucket):
                apart = groups.of[a] != groups.of[b]
                if blocks:
                    apart &= crossing[a] & (block[a] == block[b])
                a, b = a[apart], b[apart]
                alike = (place[a] == place[b]).mean(axis=1) >= SKETCH_SIMILARITY
                groups.join(a[alike], b[alike])
            return groups.of.copy()

        # Links within a block are found in its own bucket too; a crossing bucket adds what joins two blocks.
        before = join(blocks=True) if crossing.any() else groups.of.copy()
        yield links_between(class_, before, join(blocks=False))


def candidates(sets: DataFrame, runs: range) -> DataFrame:
    """Links between the classes of sets with alike sketches, by the paths of some ``runs``.

    ``sets`` has an id, its class, its paths and its sketch.  Buckets that hold a
    single class have nothing left to join.
    """
    steps = DEPTH - FIRST_DEPTH + 1
    paths = F.transform(F.array([F.lit(r) for r in runs]), lambda r: F.slice("paths", r * steps + 1, steps))
    left = sets.select("id", "class", F.explode(paths).alias("path"))
    buckets = []
    for depth in range(steps):
        left = left.withColumn("key", F.col("path")[depth])
        sizes = left.groupBy("key").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
        shared = saved(left.join(sizes.where("low < high").select("key", "size"), "key").select("id", "class", "path", "key", "size"), "shared-paths")
        last = depth == steps - 1
        buckets.append(in_blocks(shared if last else shared.where(F.col("size") <= TOGETHER), "key", "size", TOGETHER, "class"))
        left = shared.where(F.col("size") > TOGETHER).select("id", "class", "path")
        if last or left.isEmpty():
            break
    meeting = reduce(DataFrame.unionByName, buckets).join(sets.select("id", "places"), "id")
    return sorted_buckets(meeting.select("bucket", "id", "class", "block", "crossing", "places")).mapInArrow(_sketch_links, LINKS).distinct()


def merged(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the classes that ``links`` join made one."""
    groups = components(links).select(F.col("id").alias("class"), "group")
    joined = sets.join(groups, "class", "left").withColumn("class", F.coalesce("group", "class"))
    return saved(joined.select(*sets.columns), "merged-classes")


_COUNTED = fields(long="id other links")


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all sets of a bucket; for each, a set that it must be joined with or itself, and the documents it is linked to."""
    for table in grouped(batches, 0, least=200):
        key = table.column(0).to_numpy()
        for start, end in zip(cuts := np.flatnonzero(np.append(True, key[1:] != key[:-1])), [*cuts[1:], len(key)]):
            part = table.slice(start, end - start)
            # A row given twice brings its set twice.
            id_, once = np.unique(part.column(1).to_numpy(), return_index=True)
            part = part.take(once)
            copies, block = part.column(2).to_numpy(), part.column(4).to_numpy()
            shared, size = overlaps([np.frombuffer(t, np.uint64) for t in part.column(3).to_pylist()])
            alike = shared >= SIMILARITY * (size[:, None] + size[None, :] - shared) - 1e-6
            np.fill_diagonal(alike, False)
            groups = Groups(len(id_))
            before = groups.of.copy()
            if part.column(5)[0].as_py():
                across = block[:, None] != block[None, :]
                groups.join(*np.nonzero(np.triu(alike & ~across)))
                before = groups.of.copy()
                alike &= across
            groups.join(*np.nonzero(np.triu(alike)))
            other = np.where(before == np.arange(len(id_)), id_[groups.of], id_)
            columns = [id_, other, alike @ copies]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], schema=to_arrow_schema(_COUNTED))


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens every two sets share, and the size of each set."""
    size = np.array([len(s) for s in sets])
    kinds, column = np.unique(np.concatenate(sets), return_inverse=True)
    row, order = np.repeat(np.arange(len(sets)), size), np.argsort(column, kind="stable")
    shared = np.zeros((len(sets), len(sets)), np.float32)
    row, column = row[order], column[order]
    for first in range(0, len(kinds), columns):
        a, b = np.searchsorted(column, (first, first + columns))
        table = np.zeros((len(sets), columns), np.float32)
        table[row[a:b], column[a:b] - first] = 1
        shared += table @ table.T
    return shared.astype(np.float64), size


def _token_sets(column: pa.Array) -> dict[str, object]:
    row, token = shingles(words_of(column))
    cuts = np.searchsorted(row, np.arange(1, len(column)))
    parts = np.split(token, cuts)
    return {"set": _set_numbers(row, token, len(column)), "tokens": [np.unique(part).tobytes() for part in parts]}


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``group`` of every document, as its least key, and its number of ``links``.

    A link is another document of similarity ``SIMILARITY`` or more, a copy too.
    """
    source = docs.where(docs[key].isNotNull()).select(docs[key].alias("key"), docs[text].alias("text"))
    found = fields(long="set", longs="paths", binary="places")
    rows = saved(with_measures(source, "s", found, lambda: sketch, carry=["key"]).select("key", "s.*"), "sketches")
    copies = saved(rows.where("set is not null").groupBy("set").agg(F.min("key").alias("least"), F.count("*").alias("copies")), "copies")
    sets = rows.where("set is not null").dropDuplicates(["set"]).select(F.col("set").alias("id"), F.col("set").alias("class"), "paths", "places")
    sets = saved(sets, "sets")
    for runs in (range(1), range(1, RUNS)):
        sets = merged(sets, candidates(sets, runs))
    sizes = sets.groupBy("class").agg(F.count("*").alias("size")).where("size > 1")
    members = sets.select("id", "class").join(sizes, "class").join(copies, F.col("id") == copies["set"]).select("id", "class", "size", "copies", "least")
    texts = source.join(members, source["key"] == members["least"])
    carried = ["id", "class", "size", "copies"]
    tokens = with_measures(texts, "t", fields(long="set", binary="tokens"), lambda: _token_sets, carry=carried)
    # Another text may have come under the same key.
    tokens = tokens.where(F.col("t.set") == F.col("id")).select(*carried, "t.tokens")
    dealt = in_blocks(tokens, "class", "size", TOGETHER, "copies", "tokens")
    compared = saved(sorted_buckets(dealt).mapInArrow(_exact_links, _COUNTED), "exact-links")
    others = compared.groupBy(F.col("id").alias("set")).agg(F.sum("links").alias("others"))
    joined = components(compared.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = copies.join(others, "set", "left").join(joined, copies["set"] == joined["id"], "left")
    known = known.select("set", "least", "copies", "others", F.coalesce("group", "set").alias("group"))
    firsts = known.groupBy("group").agg(F.min("least").alias("first"))
    known = known.join(firsts, "group").select("set", "first", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    return rows.select("key", "set").join(known, "set", "left").select(
        F.col("key").alias(key), F.coalesce("first", "key").alias("group"), F.coalesce("links", F.lit(0)).alias("links")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the least id of their group, with the columns they came with."""
    found = near_duplicates(docs, key, text)
    return docs.join(found.where(F.col("group") != F.col(key)).select(key), key, "left_anti").select(*docs.columns)
