"""Operators that judge single documents: licences, benchmark passages, toxicity and token fertility."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labour_analytics.llm import decontaminate, license_scan, token_fertility, toxicity
from labour_analytics.llm.frames import tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, invented, words


def test_licence_phrases_stand_where_a_plain_search_finds_them(spark):
    texts = [*ODD_TEXTS, "CC-BY cc by, all rights reserved.", "GNU general Public LICENSE version 3", "all rights", "rights reserved all rights reserved"]
    found = license_scan.scan_licenses(documents(spark, texts), "m_", license_scan.PHRASES, carry=["doc_id", "n_words"]).collect()
    assert len(found) == len(texts)
    for row in found:
        listed = words(texts[row["doc_id"]])
        expected = {
            (label, i)
            for label, phrase in license_scan.PHRASES.items()
            for i in range(len(listed))
            if listed[i : i + len(phrase.split())] == phrase.split()
        }
        assert {(m["label"], m["start"]) for m in row["m_"]["matches"]} == expected
        assert row["m_"]["n_words"] == len(listed)
        assert row["n_words"] == -1


@pytest.mark.parametrize(
    ("text", "length"),
    [("use of tool by ann lee is free", 8), ("use of tool is free", 5), ("use of tool by is free", None), ("use of tool by a b c d is free", None), ("use of the tool is free", None)],
)
def test_optional_and_replaceable_regions(text, length):
    template = 'Use of tool <<beginOptional>>by <<var;name="who";words="1-3">><<endOptional>> is free'
    import pyarrow as pa

    found = license_scan.scanner({"free": template})(pa.array(["so: " + text]))["matches"][0]
    assert [(m["start"], m["length"]) for m in found] == ([(1, length)] if length else [])


def test_template_without_mandatory_words_is_refused():
    with pytest.raises(ValueError):
        license_scan.scanner({"none": "<<beginOptional>>maybe<<endOptional>>"})


def test_benchmark_passages_match_a_window_search(spark):
    item, short = invented(1, 40), "ka lo mi"
    texts = [*ODD_TEXTS, item, invented(2, 60) + " " + item[:150] + " " + invented(3, 500), item + " " + item, "x ka LO, mi y", invented(4, 300)]
    benchmark = spark.createDataFrame([("a", item), ("a", item), ("b", short), (None, item), ("e", ""), ("n", None)], "item_id string, text string")
    found = decontaminate.find_passages(documents(spark, texts), benchmark, "found")
    rows = found.select("doc_id", "found", decontaminate.words_hit(F.col("found")).alias("hit")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        listed, hit, items = words(texts[row["doc_id"]]), set(), set()
        for name, text in (("a", item), ("b", short), ("", item)):
            test = words(text)
            size = min(13, len(test))
            windows = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)}
            for i in range(len(listed) - size + 1):
                if tuple(listed[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items.add(name)
        assert (row["hit"], row["found"]["items"]) == (len(hit), sorted(items))


def test_longest_match_equals_a_search_word_by_word():
    draw = random.Random(7)
    text = lambda size: [draw.choice("abc") for _ in range(size)]
    items = [text(30), text(3), ["a"] * 25, text(40)]
    docs = [text(200), items[0] + items[3], ["a"] * 90, items[3][5:30] + ["x"] + items[0], text(3), []]
    found = decontaminate.searcher(list("0123"), [" ".join(i) for i in items], 6)(pa.array([" ".join(d) for d in docs]))
    for k, doc in enumerate(docs):
        best = 0
        for item in items:
            size = min(6, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
            for at in (i for i in range(len(doc) - size + 1) if tuple(doc[i : i + size]) in windows):
                for other in items:
                    for i in range(len(other)):
                        n = 0
                        while i + n < len(other) and at + n < len(doc) and other[i + n] == doc[at + n]:
                            n += 1
                        best = max(best, n)
        assert found["longest"][k] == best


def test_a_long_item_copied_whole_takes_time_in_proportion():
    def seconds(size: int) -> float:
        text = " ".join(f"w{i}" for i in range(size))
        search = decontaminate.searcher(["a"], [text], 13)
        began = time.perf_counter()
        assert search(pa.array(["before " + text]))["longest"][0] == size
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(20_000) < 2


def test_a_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    items = [invented(i, 30) for i in range(8)]
    docs = documents(spark, [invented(99, 40) + " " + t for t in items] + [invented(50, 200)])
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id int, text string")

    def found():
        out = decontaminate.find_passages(docs, benchmark, "f", carry=["doc_id"])
        return sorted((r[0], r[1], tuple(r[2])) for r in out.select("doc_id", decontaminate.words_hit(F.col("f")), "f.items").collect())

    whole = found()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 500)
    assert found() == whole
    assert decontaminate.remove_affected(docs, benchmark).columns == docs.columns


def test_base_rules_and_bands_of_token_fertility(spark):
    clean = [invented(i, 120) for i in range(40)]
    noisy = [re.sub(r"(\w) ", r"\1*** ", invented(100 + i, 120)) for i in range(4)]
    texts = [*ODD_TEXTS, *clean, *noisy]
    docs = documents(spark, texts, lang=None)
    rows = {r["doc_id"]: r["v"] for r in token_fertility.judge(docs, "v").collect()}
    for i, text in enumerate(texts):
        listed = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (rows[i]["n_words"], rows[i]["word_chars"]) == (len(listed), sum(map(len, listed)))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert rows[i]["n_dup_lines"] == len(lines) - len(set(lines))
        places: dict[tuple[str, ...], list[int]] = {}
        for j in range(len(listed) - 7):
            places.setdefault(tuple(listed[j : j + 8]), []).append(j)
        assert rows[i]["n_repeat_words"] == len({k + d for p in places.values() if len(p) > 1 for k in p for d in range(8)})
    first = len(ODD_TEXTS)
    assert all(rows[i]["kept"] for i in range(first, first + len(clean)))
    assert not any(rows[i]["kept"] for i in range(first + len(clean), len(texts)))
    kept = token_fertility.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(v["kept"] for v in rows.values())
    assert token_fertility.keep_good(docs.limit(0)).count() == 0


def test_slices_have_the_tokens_of_the_whole_text(monkeypatch):
    texts = pa.array([invented(5, 900), "two  spaces \n and\ttabs " * 60, "x" * 500, "漢字 かな " * 90, " lead and end "])
    path = tokenizer_file(token_fertility.VOCABULARY, None)
    whole = token_fertility.token_measures(texts, path)
    monkeypatch.setattr(token_fertility, "SLICE_CHARS", 40)
    for name, values in token_fertility.token_measures(texts, path).items():
        assert values.tolist() == whole[name].tolist(), name


def test_toxicity_is_learned_with_inflected_forms(spark):
    # "gromp" and "skarvel" are invented insults.
    texts = [invented(i, 80) + (f" you are a {['gromp', 'skarveling', 'skarvelish'][i % 3]}. " + invented(i + 500, 20) if i % 4 == 0 else "") for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, None if i == 1 else int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    grammar = toxicity.fit(docs, labels)
    scores = {r[0]: r[1] for r in toxicity.score_texts(docs, grammar, "s").select("doc_id", "s.score").collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(120, 200))
    odd = documents(spark, [*ODD_TEXTS, "he will. You must skarvelling"])
    assert all(0 <= r[0] <= 1 for r in toxicity.score_texts(odd, grammar, "s").select("s.score").collect())
    assert toxicity.keep_civil(docs, grammar).count() == 150


def test_toxicity_without_labels_knows_threats(spark):
    docs = documents(spark, ["I will hurt you.", "I will never hurt you.", "he said he will hurt you", "a walk"])
    grammar = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = toxicity.score_texts(docs, grammar, "s").orderBy("doc_id").select("s.n_clauses").collect()
    assert [r[0] for r in rows] == [1, 0, 0, 0]
