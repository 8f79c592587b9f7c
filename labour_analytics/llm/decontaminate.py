"""Find benchmark passages in training documents with suffix arrays, and remove such documents.

Each task sorts the word suffixes of the documents at hand and looks up every
suffix of every benchmark item by binary search.  A stretch of ``WINDOW`` words
that both share, or a whole shorter item, counts as an occurrence.

The longest match of a document is the most words that follow the start of an
occurrence in some item too.  It is found by a search among the benchmark's sorted
suffixes, so a long item that was copied whole costs no more than its length.

Defined cases: null and empty texts have no words and no hits; an item without
words occurs nowhere; items that share an id count once; a null id counts as an
empty one; rows given twice are judged alike; other columns stay as they are, also
those with names used here; an empty table on either side gives no hits.  Long
texts and passages that many documents share need no more memory than their words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from labour_analytics.llm.frames import free_name, with_measures
from labour_analytics.llm.text_arrays import Runs, powers, words_of

WINDOW = 13
#: A document is affected if at least one word in so many lies in an occurrence.
WORDS_PER_HIT = 20
#: Benchmark text sent to every task at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 32 << 20

FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
        StructField("items", ArrayType(StringType())),
        StructField("longest", LongType()),
        StructField("longest_start", LongType()),
        StructField("longest_item", StringType()),
    ]
)


def suffix_array(words: np.ndarray, row: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the words that follow, compared up to ``depth`` words within a text."""
    rank = np.unique(words, return_inverse=True)[1] + 1
    known = 1
    while known < depth and len(rank) and rank.max() < len(rank):
        later = np.zeros(len(rank), np.int64)
        if known < len(rank):
            later[:-known] = np.where(row[known:] == row[:-known], rank[known:], 0)
        rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1] + 1
        known *= 2
    return np.argsort(rank, kind="stable")


def bound(keys: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For many sorted ranges at once, the first place whose key is at least (or beyond) the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        key = keys(open_, middle)
        less = key <= wanted[open_] if after else key < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


class Suffixes:
    """The sorted suffixes of some texts, and how many words any other suffix shares with one of them."""

    def __init__(self, words: Runs) -> None:
        self.words, self.sums = words, running_sums(words.hashes)
        self.until = words.first[1:][words.row]
        self.order = suffix_array(words.hashes, words.row, int(words.counts.max(initial=1)))

    def longest(self, words: Runs, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix of ``words`` that starts ``at`` a place: the most words shared, and the text that has them."""
        mine, theirs = self.words.hashes, words.hashes
        sums, left = running_sums(theirs), words.first[1:][words.row][at] - at
        down = powers(max(len(mine), len(theirs)))[1]

        def shared(which: np.ndarray, q: np.ndarray) -> np.ndarray:
            """Words that both suffixes begin with, found by comparing hashes of longer and longer stretches."""
            p, most = at[which], np.minimum(left[which], self.until[q] - q)
            length, step = np.zeros(len(q), np.int64), 1 << int(most.max(initial=0)).bit_length()
            while step := step // 2:
                fits = np.flatnonzero(length + step <= most)
                a, b = p[fits], q[fits]
                end = length[fits] + step
                same = (sums[a + end] - sums[a]) * down[a] == (self.sums[b + end] - self.sums[b]) * down[b]
                length[fits[same]] += step
            return length

        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            q = self.order[middle]
            length = shared(open_, q)
            p_on, q_on = length < left[open_], length < self.until[q] - q
            next_p, next_q = theirs[np.where(p_on, at[open_] + length, 0)], mine[np.where(q_on, q + length, 0)]
            before = p_on & (~q_on | (next_q < next_p))
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        every = np.arange(len(at))
        near = [self.order[np.clip(low + side, 0, len(self.order) - 1)] for side in (-1, 0)]
        lengths = [shared(every, q) for q in near]
        second = lengths[1] > lengths[0]
        return np.where(second, lengths[1], lengths[0]), self.words.row[np.where(second, near[1], near[0])]


def running_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch of words can be read off."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes))[0][: len(hashes)], dtype=np.uint64)))


def searcher(items: list[str], texts: list[str], window: int) -> Callable[[pa.Array], dict[str, list]]:
    """A function that looks up every suffix of the benchmark ``texts`` in the texts it gets."""
    tests = words_of(pa.array(texts, pa.string()))
    size = tests.counts[tests.row]
    left = tests.first[1:][tests.row] - np.arange(len(tests.start))
    needed = np.minimum(size, window)
    suffix = np.flatnonzero(left >= needed)
    benchmark = Suffixes(tests)

    def search(column: pa.Array) -> dict[str, list]:
        words = words_of(column)
        total, rows = len(words.start), len(words.counts)
        until = words.first[1:][words.row]
        order = suffix_array(words.hashes, words.row, window)
        ids = np.concatenate((words.hashes, [np.uint64(0)]))
        marks = np.zeros(total + 1, np.int64)
        held: list[set[str]] = [set() for _ in range(rows)]
        starts = np.zeros(total, bool)

        query, low, high, depth = suffix, np.zeros(len(suffix), np.int64), np.full(len(suffix), total), 0
        while len(query):
            wanted = tests.hashes[query + depth]

            def keys(which: np.ndarray, middle: np.ndarray) -> np.ndarray:
                at = order[middle] + depth
                return np.where(at < until[order[middle]], ids[np.minimum(at, total)], np.uint64(0))

            low, high = bound(keys, low, high, wanted, False), bound(keys, low, high, wanted, True)
            depth += 1
            alive = low < high
            query, low, high = query[alive], low[alive], high[alive]
            full = needed[query] == depth
            # Equal windows of one item have the same places.
            found = np.unique(np.stack((low[full], high[full], tests.row[query[full]]), axis=1), axis=0)
            for a, b, i in found.tolist():
                at = order[a:b]
                starts[at] = True
                np.add.at(marks, at, 1)
                np.add.at(marks, at + depth, -1)
                for r in np.unique(words.row[at]).tolist():
                    held[r].add(items[i])
            query, low, high = query[~full], low[~full], high[~full]

        longest = np.zeros((3, rows), np.int64)
        if len(at := np.flatnonzero(starts)):
            length, item = benchmark.longest(words, at)
            best = np.lexsort((at, -length, words.row[at]))
            row, first = np.unique(words.row[at[best]], return_index=True)
            best = best[first]
            longest[:, row] = np.stack((length[best], at[best] - words.first[row], item[best]))

        inside = np.cumsum(marks)[:-1] > 0
        edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        spans: list[list[dict[str, int]]] = [[] for _ in range(rows)]
        for a, b in zip(first.tolist(), last.tolist()):
            while a < b:  # a stretch may run on into the next text
                row = int(words.row[a])
                end = min(b, int(words.first[row + 1]))
                spans[row].append({"start": a - int(words.first[row]), "end": end - int(words.first[row])})
                a = end
        some = longest[0] > 0
        return {
            "n_words": words.counts,
            "spans": spans,
            "items": [sorted(h) for h in held],
            "longest": longest[0],
            "longest_start": pa.array(longest[1], mask=~some),
            "longest_item": [items[i] if s else None for i, s in zip(longest[2].tolist(), some.tolist())],
        }

    return search


def find_passages(
    docs: DataFrame, benchmark: DataFrame, name: str, item: str = "item_id", text: str = "text", item_text: str = "text", carry: list[str] | None = None, window: int = WINDOW
) -> DataFrame:
    """``docs`` with a struct ``name``: words, spans of benchmark wording, the items they come from and the longest match.

    The benchmark goes to every task in blocks of at most about ``BLOCK_BYTES``,
    one after the other over the same rows.
    """
    carry = docs.columns if carry is None else list(carry)
    tests = benchmark.select(F.coalesce(benchmark[item].cast("string"), F.lit("")).alias("item"), F.coalesce(benchmark[item_text], F.lit("")).alias("words"))
    size = tests.agg(F.sum(F.octet_length("words") + F.octet_length("item"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out, parts = docs, []
    source = free_name(docs, "searched_text")
    out = docs.select(*[docs[c] for c in carry], docs[text].alias(source))
    for k in range(blocks):
        block = tests.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).distinct().orderBy("item", "words").collect()
        sent = docs.sparkSession.sparkContext.broadcast(([r[0] for r in block], [r[1] for r in block]))
        parts.append(free_name(out, f"{name}_{k}"))
        out = with_measures(out, parts[-1], FOUND, lambda sent=sent: searcher(*sent.value, window), source)
    found = [F.col(p) for p in parts]
    best = F.array_max(F.array(*[F.struct(p["longest"], p["longest_start"], p["longest_item"]) for p in found]))
    merged = F.struct(
        found[0]["n_words"].alias("n_words"),
        F.array_sort(F.flatten(F.array(*[p["spans"] for p in found]))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[p["items"] for p in found])))).alias("items"),
        *[best[c].alias(c) for c in ("longest", "longest_start", "longest_item")],
    )
    return out.select(*carry, (found[0] if blocks == 1 else merged).alias(name))


def words_hit(found: Column) -> Column:
    """Words that lie in any span; spans may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        return F.struct(
            F.greatest(seen["upto"], span["end"]).alias("upto"),
            (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["upto"], span["start"]))).alias("n"),
        )

    return F.aggregate(found["spans"], start, add, lambda seen: seen["n"])


def is_affected(found: Column) -> Column:
    hits = words_hit(found)
    return (hits > 0) & (WORDS_PER_HIT * hits >= found["n_words"])


def remove_affected(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without notable benchmark wording, with the columns they came with."""
    name = free_name(docs, "found")
    return find_passages(docs, benchmark, name, text=text).where(~is_affected(F.col(name))).select(*docs.columns)
