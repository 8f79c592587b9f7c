"""Ranked word search against scores worked out text by text."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from labour_analytics.llm import lexical_index
from tests.llm.rows import ODD_TEXTS, documents, invented, words


def brute_force(texts: list[str | None], items: dict[int, set[str]], most: int) -> list[tuple[int, int, int, int]]:
    counts = [Counter(words(t)) for t in texts]
    size, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = Counter(w for c in counts for w in c)
    found = []
    for item, terms in items.items():
        scores = []
        for key, c in enumerate(counts):
            length = 10 + 90 * c.total() * size // total
            parts = (math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if t in c)
            scores.append((-sum(parts), key))
        found += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(s for s in scores if s[0])[:most])]
    return sorted(found)


@pytest.mark.parametrize("shard, terms", [(2_000_000, 200_000), (900, 40)])
def test_ranks_equal_brute_force(spark, monkeypatch, shard, terms):
    """Also with many small shards and several passes over them."""
    monkeypatch.setattr(lexical_index, "SHARD_WORDS", shard)
    monkeypatch.setattr(lexical_index, "TERMS_AT_ONCE", terms)
    texts = [*ODD_TEXTS, *(invented(i, 20 + 7 * i) for i in range(60)), *[invented(3, 41)] * 15]
    asked = [(1, invented(3, 30)), (2, invented(50, 40)), (3, None), (4, "..."), (5, "one"), (5, "two SPACES"), (5, "one"), (6, "unknownword"), (7, invented(9, 25))]
    items = {i: set().union(*(words(t) for j, t in asked if j == i)) for i, _ in asked}
    benchmark = spark.createDataFrame(asked, "item_id long, text string")
    index = lexical_index.build_index(documents(spark, texts))
    found = lexical_index.search(index, benchmark)
    assert sorted((r["item_id"], r["rank"], r["key"], r["score"]) for r in found.collect()) == brute_force(texts, items, 10)


def test_empty_tables_and_text_keys(spark):
    docs = spark.createDataFrame([("b", "red fish"), ("a", "red fish"), (None, "blue fish"), ("c", "no match")], "name string, text string")
    items = spark.createDataFrame([("q", "red", 1)], "item_id string, text string, score int")
    index = lexical_index.build_index(docs, "name")
    assert [r["key"] for r in lexical_index.search(index, items).orderBy("rank").collect()] == ["a", "b"]
    assert lexical_index.search(index, items.limit(0)).count() == 0
    assert lexical_index.search(lexical_index.build_index(docs.limit(0), "name"), items).count() == 0


def test_packed_grid_keeps_every_maximum():
    draw = np.random.default_rng(2)
    grid = np.where(draw.random((40, 90)) < 0.2, draw.integers(1, 1000, (40, 90)), 0)
    row, column = np.nonzero(grid)
    treap = lexical_index.Treap.unpack(*lexical_index.Treap.pack(row, column, grid[row, column]))
    rows, weights = np.array([3, 17, 39]), np.array([5, 1, 2])
    sums = weights @ grid[rows]
    found, scores = treap.best(rows, weights, 7, 1)
    assert found.tolist() == np.lexsort((np.arange(90), -sums))[:7].tolist() and scores.tolist() == sums[found].tolist()
