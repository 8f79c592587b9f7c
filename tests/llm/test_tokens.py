"""Token ids, token files, packing and sharding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labour_analytics.llm import packing, shard_tree, token_files, token_ids
from labour_analytics.llm.frames import tokenizer_file
from labour_analytics.llm.token_ids import VOCABULARY, encoder
from tests.llm.rows import ODD_TEXTS, documents, invented


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    out = Tokenizer.from_file(tokenizer_file(VOCABULARY, None))
    out.encode_special_tokens = True
    return out


def ids_of(tokenizer: Tokenizer, text: str | None, end: int) -> np.ndarray:
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\tab'st1.é漢 ,"), max_size=12), max_size=4))
def test_ids_by_word_equal_those_of_whole_texts(texts):
    path = tokenizer_file(VOCABULARY, None)
    whole = encoder(path).tokenizer
    assert encoder(path).encode(texts) == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\r\t\x01\x1c\x85\xa0\u2003\u3000abS'st1.,!éÉ×ǆ漢ế”"), max_size=16), max_size=4))
def test_cutting_at_words_keeps_ids_with_any_white_space(texts):
    one = encoder(tokenizer_file(VOCABULARY, None))
    assert one.encode(texts) == [np.array(one.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_a_word_is_learnt_once_whatever_stop_follows():
    one = token_ids.Encoder(tokenizer_file(VOCABULARY, None))
    words = [a + b + "é" * c for a in "bcdfg" for b in "aeiou" for c in (0, 1)]
    one.encode([" ".join(w + stop for w in words) for stop in ("", *".,;:!?")])
    assert sum(map(len, one.known.values())) <= len(words) + 10


def test_blank_lines_do_not_keep_words_from_being_remembered():
    one = token_ids.Encoder(tokenizer_file(VOCABULARY, None))
    one.encode(["first words\n\nsecond words\tthird  words"])
    assert sum(map(len, one.known.values())) >= 5


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(token_ids, "MOST_BYTES", 4000)
    one = token_ids.Encoder(tokenizer_file(VOCABULARY, None))
    for seed in range(5):
        text = invented(seed, 200) + "\nnew line " + "long" * 30
        assert one.encode([text]) == [np.array(one.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def test_texts_without_spaces_are_not_remembered():
    draw = random.Random(1)
    one = token_ids.Encoder(tokenizer_file(VOCABULARY, None))
    for _ in range(20):
        one.encode(["".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(300)) for _ in range(500)])
    kept = sum(len(w) + len(ids) for known in one.known.values() for w, ids in known.items())
    assert kept < 1000 and one.held < 100_000


def test_grammar_decodes_any_part():
    draw = np.random.default_rng(3)
    for ids in (np.zeros(0, np.uint32), np.zeros(5000, np.uint32), draw.integers(0, 6, 20_000).astype(np.uint32), np.tile(np.arange(50, dtype=np.uint32), 400)):
        grammar = token_files.compress(ids)
        symbols = grammar[-1]
        assert (token_files.decode(*grammar) == ids).all()
        assert len(ids) < 100 or len(symbols) < len(ids) / 2
        for start, end in ((0, 1), (17, 18), (123, 4567), (len(ids) - 1, len(ids))):
            if 0 <= start < end <= len(ids):
                assert (token_files.decode(*grammar, start, end) == ids[start:end]).all()


def test_token_files_round_trip(spark, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 3000)
    texts = [*ODD_TEXTS, *(invented(i, 300) for i in range(30))]
    folder = os.path.join(scratch, "token-files")
    token_files.write_token_files(documents(spark, texts), folder)
    found = sorted(map(tuple, token_files.read_token_files(spark, folder).collect()))
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = ids_of(tokenizer, text, 2)
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected
    picked = token_files.read_documents(spark, folder, [3, 0, len(texts) - 1, 999]).collect()
    assert {r["key"]: bytes(r["ids"]) for r in picked} == {i: ids_of(tokenizer, texts[i], 2).tobytes() for i in (0, 3, len(texts) - 1)}


def test_every_id_lies_in_one_power_of_two_piece(spark, tokenizer):
    texts = [*ODD_TEXTS, *(invented(i, 700) for i in range(5))]
    rows = packing.pack(documents(spark, texts)).orderBy("doc_id", "start").collect()
    joined: dict[int, bytes] = {}
    for row in rows:
        assert row["length"] <= 1024 and row["length"] & (row["length"] - 1) == 0 and row["offset"] == 0
        assert row["start"] == len(joined.get(row["doc_id"], b"")) // 4
        assert zlib.crc32(row["ids"]) == row["ids_crc32"]
        joined[row["doc_id"]] = joined.get(row["doc_id"], b"") + bytes(row["ids"])
    assert joined == {i: ids_of(tokenizer, t, 0).tobytes() for i, t in enumerate(texts)}
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert packing.pack(documents(spark, texts).limit(0)).count() == 0


def test_each_length_has_its_own_folder(spark, scratch):
    folder = os.path.join(scratch, "sequences")
    packed = packing.pack(documents(spark, [*ODD_TEXTS, *(invented(i, 700) for i in range(5))]))
    packing.write_by_length(packed, folder)
    lengths = {r["length"]: r["count"] for r in packed.groupBy("length").count().collect()}
    assert {int(f.removeprefix("length=")) for f in os.listdir(folder) if f.startswith("length=")} == set(lengths)
    for length, count in lengths.items():
        found = packing.read_length(spark, folder, length)
        assert [len(r["ids"]) for r in found.collect()] == [4 * length] * count


def test_rows_move_only_into_the_new_shard(spark, monkeypatch):
    monkeypatch.setattr(shard_tree, "NUMBERED_TOGETHER", 300)
    rows = spark.range(4000).selectExpr("if(id % 500 = 0, null, id) as doc_id", "id % 3 as part", "id as before")
    for shards in (1, 16, 18):
        placed = shard_tree.place_rows(rows, "doc_id", shard_tree.even_tree(shards, 32), shard_tree.even_tree(shards + 1, 32)).collect()
        assert all(r["grown_shard"] in (r["shard"], shards) for r in placed)
        slots: dict[int, list[int]] = {}
        for row in placed:
            slots.setdefault(row["shard"], []).append(row["slot"])
        assert len(placed) == 4000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(abs(len(s) - 4000 / shards) < 0.35 * 4000 / shards for s in slots.values())


def test_weights_set_the_shares_and_confine_movement():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 20_000, dtype=np.uint64)

    def shards(weight: float) -> np.ndarray:
        tree = shard_tree.Tree({"north": {"r1": {0: (1.0, 4.0), 1: (weight, 4.0)}}, "south": {"r1": {2: (1.0, 1.0)}, "r2": {3: (0.0, 2.0)}}})
        return tree.descend(hashes)

    light, heavy = shards(1.0), shards(3.0)
    assert abs((heavy == 1).mean() - 0.6) < 0.02 and 3 not in heavy
    assert ((light == heavy) | (heavy == 1)).all()


def test_a_tree_without_weight_is_refused():
    with pytest.raises(ValueError):
        shard_tree.Tree({"north": {"r1": {0: (0.0, 1.0)}}})
