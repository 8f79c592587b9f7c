"""SimHash fingerprints, the trees that search them, and the groups that they link."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from labour_analytics.llm import fingerprints
from tests.llm.rows import ODD_TEXTS, documents, invented


def fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_force(values: list[int]) -> list[int]:
    """The least place that each value is linked to, straight or by others."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("together", [4000, 10])
def test_groups_equal_all_pairs(spark, monkeypatch, together):
    """With few fingerprints in a tree, buckets are split again and dealt into blocks."""
    monkeypatch.setattr(fingerprints, "TOGETHER", together)
    draw, texts = random.Random(3), [*ODD_TEXTS]
    for seed in range(4):
        base = invented(seed, 400).split(" ")
        for _ in range(30):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    want = [fingerprint(t) for t in texts]
    found = sorted(map(tuple, fingerprints.near_duplicates(docs).collect()))
    assert [f & (1 << 64) - 1 for _, f, _ in found] == want
    assert [g for _, _, g in found] == brute_force(want)


def test_rows_without_a_key_given_twice_or_with_text_keys(spark):
    text = invented(1, 60)
    rows = spark.createDataFrame([("d2", text), ("d2", text), (None, text), ("d1", text), ("d3", "other")], "doc_id string, text string")
    assert sorted(map(str, (r["group"] for r in fingerprints.near_duplicates(rows).collect()))) == ["d1"] * 4 + ["d3"]
    assert fingerprints.near_duplicates(rows.limit(0)).count() == 0


def test_search_follows_edges_to_every_near_fingerprint():
    draw = np.random.default_rng(1)
    value = draw.integers(0, 1 << 63, 200, dtype=np.uint64)
    value = np.unique(np.concatenate([value, *(value ^ (np.uint64(1) << draw.integers(0, 63, 200, dtype=np.uint64)) for _ in range(3))]))
    tree = draw.integers(0, 3, len(value))
    found = {pair for a, b in fingerprints.Trees(value, tree).within(3) for pair in zip(a.tolist(), b.tolist())}
    near = np.bitwise_count(value[:, None] ^ value[None, :]) <= 3
    np.fill_diagonal(near, False)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near & (tree[:, None] == tree[None, :])))))
