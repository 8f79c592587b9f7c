"""URL filters, main text of pages, near duplicates, and the whole pipeline."""

from __future__ import annotations

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from labour_analytics.llm import html_text, near_duplicates, url_filter
from tests.llm.rows import ODD_TEXTS, documents, invented, words


def test_cascade_is_exact_for_every_key_of_the_corpus(spark):
    universe = spark.range(5000).selectExpr("concat('host-', id) as key")
    listed = spark.range(0, 5000, 7).selectExpr("concat('host-', id) as key")
    cascade = url_filter.build_cascade(listed.union(listed), universe)
    assert len(cascade.levels) > 1
    held = {r[0] for r in universe.where(cascade.has(universe["key"])).collect()}
    assert held == {f"host-{i}" for i in range(0, 5000, 7)}
    nothing = url_filter.build_cascade(listed.limit(0), universe)
    assert universe.where(nothing.has(universe["key"])).count() == 0


def test_longest_rule_decides(spark):
    urls = [
        ("HTTPS://Www.Example.ORG/es/1?x", "example.org/es/", "block"), ("http://example.org/en/2", "org/", "allow"),
        ("http://a.example.org/en/17", "example.org/en/1", "block"), ("http://notexample.org/es/", "org/", "allow"),
        ("http://example.org", None, "allow"), ("http://x.com/fr/#a", "com/fr/", "allow"), ("http://x.com/FR/", None, "allow"),
        ("http://casino-x.com/en/", None, "block"), ("http://casino-x.com/fr/", "com/fr/", "allow"), (None, None, "allow"), ("", None, "allow"),
        ("example.org/es/", None, "allow"), ("://", None, "allow"), ("http://org/", "org/", "allow"), ("http://a..org/\nb", "org/", "allow"),
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, (u, _, _) in enumerate(urls)], "page_id int, url string, key string")
    found = url_filter.judge_urls(pages, url_filter.RULES, url_filter.unwanted_hosts(pages)).orderBy("page_id").collect()
    assert [(r["url"], r["rule"], r["verdict"]) for r in found] == urls


@pytest.fixture(scope="module")
def model() -> html_text.Model:
    return html_text.train()


def test_lists_longer_than_a_part_are_exact(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PART_KEYS", 150)
    rows = spark.range(3000).selectExpr("if(id % 50 = 0, null, concat('h', id % 900)) as key", "id as keys_of_url")
    listed = spark.range(0, 1800, 4).selectExpr("concat('h', id)")
    found = url_filter.mark_listed(rows, "key", listed, "is_listed").collect()
    names = {f"h{i}" for i in range(0, 1800, 4)}
    assert len(found) == 3000 and all(r["is_listed"] == (r["key"] in names) for r in found)


def test_filters_grow_with_the_list_and_not_with_the_corpus(spark):
    listed = spark.range(20).selectExpr("concat('h', id)")
    cascade = url_filter.build_cascade(listed, spark.range(300_000).selectExpr("concat('h', id)"))
    assert sum(map(len, cascade.levels)) < 400
    assert spark.range(300_000).where(cascade.has(F.concat(F.lit("h"), "id"))).count() == 20


def test_columns_named_like_the_results_are_replaced(spark):
    """A made-up page table that has such columns already."""
    pages = spark.createDataFrame([(1, "http://A.example.org/es/x", "old", 5, "k")], "page_id int, url string, host string, verdict int, keys string")
    row = url_filter.judge_urls(pages, url_filter.RULES, spark.createDataFrame([], "host string")).first()
    assert (row["host"], row["verdict"], row["rule"], row["keys"]) == ("a.example.org", "block", "example.org/es/", "k")
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES, url_filter.unwanted_hosts(pages)).count() == 0


def test_labelled_pages_are_decoded_as_marked(model):
    for page in html_text.PAGES:
        found = list(html_text.blocks(page))
        assert model.labels(found) == [b.place.main for b in found]


def test_main_text_of_unseen_layouts(spark, model):
    pages = [
        ("<nav>Home</nav><article><h1>A  &amp;\nB</h1><p>One <b>bold</b> word.<p>Two<br>lines.</article><footer>Bye</footer>", "A & B\n\nOne bold word.\n\nTwo lines."),
        ("<div class=menu><a href=/>Start</a></div><main><p>It rains.</p><script>var a='<p>no</p>'</script><p>Still.</p></main>", "It rains.\n\nStill."),
        ("<article><p>Text here.</p><!-- <p>hidden</p> --></article><aside><p>Buy this now, it is cheap.</p></aside>", "Text here."),
        (None, ""), ("", ""), ("<nav>Only a menu</nav>", ""), ("<article><p>Open < end", "Open < end"), ("<script>" * 3, ""),
    ]
    rows = spark.createDataFrame([(i, h, 3) for i, (h, _) in enumerate(pages)], "page_id int, html string, n_chars int")
    found = html_text.extract_text(rows, "m", model).orderBy("page_id").collect()
    assert [r["m"]["text"] for r in found] == [t for _, t in pages]
    assert all(r["m"]["n_chars"] == len(r["m"]["text"]) for r in found)


@pytest.mark.parametrize("page", ["<a " * 100_000, "<div>x" * 50_000, "<div>" * 50_000 + "</p>x" * 50_000, "<a href='" * 50_000, "<!-- " * 50_000, "<x1 \">" * 50_001])
def test_odd_pages_take_time_in_proportion(model, page):
    began = time.perf_counter()
    html_text.main_text(page, model)
    assert time.perf_counter() - began < 5


def test_viterbi_finds_the_best_of_all_label_sequences(model):
    for page in html_text.PAGES[:6]:
        found = list(html_text.blocks(page))[:10]
        own = [sum(model.weights.get(f, 0.0) for f in [*html_text.around(b.place), *html_text.inside(b)]) for b in found]
        score = lambda labels: sum(w for w, on in zip(own, labels) if on) + sum(model.follows[a][b] for a, b in zip(labels, labels[1:]))
        best = max(itertools.product((0, 1), repeat=len(found)), key=score)
        assert score(model.labels(found)) == pytest.approx(score(best))


def brute_force(texts: list[str | None]) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        listed = words(text)
        sets.append({tuple(listed[i : i + 5]) for i in range(max(1, len(listed) - 4))} if listed else set())
    group, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return list(zip(range(len(texts)), group, links))


@pytest.mark.parametrize("together", [1000, 12])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, together):
    """With few documents compared at once, the larger groups go through blocks."""
    monkeypatch.setattr(near_duplicates, "TOGETHER", together)
    draw, texts = random.Random(5), [*ODD_TEXTS]
    for seed in range(6):
        base = invented(seed, 150).split(" ")
        for _ in range(14):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 5 + [invented(100 + i, 90) for i in range(30)]
    docs = documents(spark, texts)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == brute_force(texts)


def test_one_document_of_each_group_stays(spark):
    text = invented(1, 60)
    docs = documents(spark, [text, text, None, "", text + " more", "other"])
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 5] and kept.columns == docs.columns
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
