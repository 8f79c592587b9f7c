"""What the corpus jobs return, column by column, against plain Python; and on empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

from labour_analytics.llm import jobs
from tests.llm.rows import ODD_TEXTS, documents, invented, words

ITEMS = [("q1", invented(1, 30)), ("q0", "ka lo mi"), ("q2", None), ("q3", invented(7, 40))]
TEXTS = [
    *ODD_TEXTS, invented(1, 30) + " and " + invented(7, 40), "CC-BY. All rights reserved! cc by", "GNU General Public License",
    invented(2, 300) + " " + invented(1, 30), *[invented(9, 80)] * 3, "You are a fool.", "x ka LO mi y",
]
URLS = ["http://A.example.org/es/1?q", "https://x.com/fr/#a", None, "no url", "http://y.net/z"]


def write(spark, folder: str, some: bool) -> str:
    rows = 10**6 if some else 0
    tables = {
        "documents": documents(spark, TEXTS),
        "benchmark": spark.createDataFrame(ITEMS, "item_id string, text string"),
        "labels": spark.createDataFrame([(i, 1, int(i == len(TEXTS) - 2)) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int"),
        "pages": spark.createDataFrame([(i, u, f"<nav>Menu</nav><article><p>Page {i} has some text in it.</p></article>") for i, u in enumerate(URLS)], "page_id long, url string, html string"),
        "embeddings": spark.createDataFrame([(i, [i * 0.5, i % 3 * 1.0, 2.0]) for i in range(9)] + [(9, None)], "vec_id long, embedding array<float>"),
    }
    for name, table in tables.items():
        table.limit(rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, scratch) -> str:
    return write(spark, os.path.join(scratch, "corpus"), True)


def rows_of(frame, key: str = "doc_id") -> dict:
    found = {r[key]: r for r in frame.collect()}
    assert frame.count() == len(found)
    return found


def places(text: str | None, phrase: str) -> list[int]:
    listed, wanted = words(text), phrase.split(" ")
    return [i for i in range(len(listed)) if listed[i : i + len(wanted)] == wanted]


def test_license_labels(spark, folder):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for i, row in rows_of(jobs.license_labels(spark, folder)).items():
        found = {label: places(TEXTS[i], phrase) for phrase, label in phrases.items()}
        starts = sorted(sum(found.values(), []))
        assert (row["n_words"], row["n_base"]) == (len(words(TEXTS[i])), len(starts))
        assert (row["first_word"], row["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        assert row["base_labels"] == ",".join(sorted(label for label, at in found.items() if at))
        assert {*row["base_labels"].split(",")} - {""} <= {*row["labels"].split(",")} and 0 <= row["score"] <= 1


def test_benchmark_passages(spark, folder):
    for i, row in rows_of(jobs.benchmark_passages(spark, folder)).items():
        listed, hit, items = words(TEXTS[i]), set(), set()
        for item, text in ITEMS:
            test = words(text)
            size = min(13, len(test))
            for at in range(len(listed) - size + 1) if test else ():
                if any(listed[at : at + size] == test[j : j + size] for j in range(len(test) - size + 1)):
                    hit |= {*range(at, at + size)}
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        wanted = (len(listed), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(listed))
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == wanted


def test_quality_toxicity_and_shards(spark, folder):
    quality, toxic, shards = (rows_of(job(spark, folder)) for job in (jobs.quality_by_token_fertility, jobs.toxicity_scores, jobs.document_shards))
    for i, text in enumerate(TEXTS):
        listed = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed = len(listed) < 20 or 100 * quality[i]["n_repeat_words"] > 30 * len(listed)
        assert (quality[i]["n_words"], quality[i]["n_symbols"]) == (len(listed), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert quality[i]["base_failed"] == failed and not (failed and quality[i]["kept"])
        assert toxic[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and toxic[i]["predicted"] == int(toxic[i]["score"] >= 0.3)
        data = (text or "").encode()
        assert (shards[i]["size"], shards[i]["text_crc32"], shards[i]["law"]) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= shards[i]["shard"] < 16 and shards[i]["grown_shard"] in (shards[i]["shard"], 16)


def test_pages(spark, folder):
    found = rows_of(jobs.url_verdicts(spark, folder), "page_id")
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in range(len(URLS))] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("x.com", "/fr/", "com/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("y.net", "/z", None, "allow")
    ]
    for i, row in rows_of(jobs.page_texts(spark, folder), "page_id").items():
        text = f"Page {i} has some text in it."
        assert (row["url"], row["text"], row["n_chars"]) == (URLS[i], text, len(text))


def test_groups_ranks_and_embeddings(spark, folder):
    first = TEXTS.index(invented(9, 80))
    near, prints = rows_of(jobs.near_duplicate_groups(spark, folder)), rows_of(jobs.fingerprint_groups(spark, folder))
    for i in range(first, first + 3):
        assert (near[i]["class_id"], near[i]["n_links"], prints[i]["component_id"]) == (first, 2, first)
    assert prints[0]["fingerprint"] == "0" * 16 and all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in prints.values())
    ranks = jobs.ranked_documents(spark, folder).where("item_id = 'q0'").orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == [*range(1, len(ranks) + 1)] and len(TEXTS) - 1 in [r["doc_id"] for r in ranks]
    white = jobs.whitened_embeddings(spark, folder).collect()
    assert sorted((r["vec_id"], r["component"]) for r in white) == [(i, c) for i in range(9) for c in (1, 2)]
    assert {r["n"] for r in white} == {9} and all(r["identity_error"] < 1e-9 for r in white)
    assert sum({r["component"]: r["explained"] for r in white}.values()) == pytest.approx(1)


def test_empty_tables(spark, scratch):
    empty = write(spark, os.path.join(scratch, "empty-corpus"), False)
    for job in (
        jobs.license_labels, jobs.benchmark_passages, jobs.quality_by_token_fertility, jobs.toxicity_scores, jobs.document_shards, jobs.url_verdicts, jobs.page_texts,
        jobs.near_duplicate_groups, jobs.fingerprint_groups, jobs.ranked_documents, jobs.whitened_embeddings, jobs.token_file_index, jobs.packed_sequences,
    ):
        assert job(spark, empty).count() == 0, job.__name__
