"""Quality rules on how well a public tokenizer's vocabulary fits a text.

Clean prose of a language yields a steady number of letters per token.  Markup,
symbol noise, broken encodings and stuttering text leave that band: their tokens
carry few letters, fall back to single bytes, or repeat.  The bands are set for
each language from the medians of all its documents.

Defined cases: a null or empty text has no words, zero tokens and is rejected;
a null language is a language of its own; equal texts, and rows given twice, get
equal results; long texts are measured whole; other columns stay as they are; an
empty table gives no rows.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labour_analytics.llm.frames import fields, free_name, saved, tokenizer_file, with_measures
from labour_analytics.llm.text_arrays import INK, LETTERS, Runs, as_texts
from labour_analytics.operators.joins import bounded_broadcast

VOCABULARY = "piece_bpe_32k.model"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: Letters per token may differ from the language's median by this share, and by more in short texts.
FERTILITY_BAND = 0.12
SHORT_TEXT_SLACK = 0.5
#: Byte-fallback tokens beyond the language's median share.
BYTE_BAND = 0.05
#: Entropy, relative to the most that so many tokens can have, against the language's median.
ENTROPY_BAND = 0.35
#: Beyond this many tokens a text's entropy hardly grows.
ENTROPY_TOKENS = 1000
#: Longer texts are tokenised in slices of about this length, cut at a single space.
SLICE_CHARS = 1 << 20
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

MEASURES = fields(
    long="n_words word_chars n_symbols n_dup_lines n_repeat_words n_tokens",
    double="letters_per_token byte_share entropy",
)

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_HEADS = (np.arange(256) & 0xC0) != 0x80
_ALNUM = LETTERS | np.isin(np.arange(256), list(range(65, 91)))


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def _slices(text: str) -> list[str]:
    """Parts whose tokens are those of the whole text: each begins with a word, which the tokenizer marks by itself."""
    out, at = [], 0
    while len(text) - at > SLICE_CHARS and (cut := _SINGLE_SPACE.search(text, at + SLICE_CHARS)):
        out.append(text[at : cut.start()])
        at = cut.end()
    return [*out, text[at:]]


def repeated_words(words: Runs, length: int = REPEAT_WINDOW) -> np.ndarray:
    """For each text, the words in windows of ``length`` words that occur twice or more in it."""
    at, window = words.windows(length)
    key = window ^ (words.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    cover = np.zeros(len(words.start) + 1, np.int64)
    if len(twice):
        near = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
        hit = at[twice[near] == key]
        cover += np.bincount(hit, minlength=len(cover))
        cover -= np.bincount(hit + length, minlength=len(cover))
    return words.per_text(np.cumsum(cover)[:-1] > 0)


def repeated_lines(words: Runs) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    texts = words.texts
    ends = np.flatnonzero(texts.data == 10)
    start = np.unique(np.concatenate((texts.offsets[:-1], ends + 1)))
    start = start[start < len(texts.data)]
    if not len(start):
        return np.zeros(len(words.counts), np.int64)
    end = np.concatenate((start[1:], [len(texts.data)]))
    end -= texts.data[end - 1] == 10
    row = np.searchsorted(texts.offsets, start, side="right") - 1
    inked = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    row, line = row[inked], texts.hashes(start[inked], end[inked])
    order = np.lexsort((line, row))
    row, line = row[order], line[order]
    again = (row[1:] == row[:-1]) & (line[1:] == line[:-1])
    return np.bincount(row[1:][again], minlength=len(words.counts))


def token_measures(column: pa.Array, path: str) -> dict[str, np.ndarray]:
    """Tokens of each text, the share of single-byte tokens and the token entropy in bits."""
    model, single = _vocabulary(path)
    texts = [_slices(t or "") for t in column.to_pylist()]
    encoded = [list(chain.from_iterable(model.encode(t, num_threads=1))) if len(t) > 1 else model.encode(t[0]) for t in texts]
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    row = np.repeat(np.arange(len(counts)), counts)
    ids = np.fromiter(chain.from_iterable(encoded), np.int64, counts.sum())
    _, times = np.unique(row * len(single) + ids, return_counts=True)
    kinds = np.unique(row * len(single) + ids) // len(single)
    total = np.maximum(counts, 1)
    share = times / total[kinds]
    return {
        "n_tokens": counts,
        "byte_share": np.bincount(row[single[ids]], minlength=len(counts)) / total,
        "entropy": np.bincount(kinds, -share * np.log2(share), minlength=len(counts)) + 0.0,
    }


def measure_texts(column: pa.Array, path: str) -> dict[str, np.ndarray]:
    """All measures of each text."""
    texts = as_texts(column, lower=False)
    words = texts.runs(INK[texts.data])

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[texts.offsets[1:]] - total[texts.offsets[:-1]]

    heads = _HEADS[texts.data]
    tokens = token_measures(column, path)
    return {
        "n_words": words.counts,
        "word_chars": count(heads & INK[texts.data]),
        "n_symbols": count(_SYMBOLS[texts.data]),
        "n_dup_lines": repeated_lines(words),
        "n_repeat_words": repeated_words(words),
        "letters_per_token": count(heads & _ALNUM[texts.data]) / np.maximum(tokens["n_tokens"], 1),
        **tokens,
    }


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def judge(docs: DataFrame, name: str, group: str | None = "lang", text: str = "text", carry: list[str] | None = None, folder: str | None = None) -> DataFrame:
    """``docs`` with a struct ``name`` of measures and two verdicts, ``base_failed`` and ``kept``.

    The texts are read and tokenised once; the measures are kept in the shared
    checkpoint folder beside the columns in ``carry`` (all by default).
    ``group`` names the column whose values get bands of their own.
    """
    path = tokenizer_file(VOCABULARY, folder)
    language = free_name(docs, "band_group")
    docs = docs.withColumn(language, F.coalesce(docs[group].cast("string"), F.lit("")) if group else F.lit(""))
    carry = [c for c in docs.columns if c != language] if carry is None else list(carry)
    measured = saved(with_measures(docs, name, MEASURES, lambda: lambda column: measure_texts(column, path), text, [*carry, language]), "fertility")

    m = F.col(name)
    fullness = m["entropy"] / F.log2(F.greatest(F.least(m["n_tokens"], F.lit(ENTROPY_TOKENS)), F.lit(2)))
    bands = measured.where(~base_failed(m)).groupBy(F.col(language).alias("of_group")).agg(
        F.percentile_approx(m["letters_per_token"], 0.5).alias("usual_letters"),
        F.percentile_approx(m["byte_share"], 0.5).alias("usual_bytes"),
        F.percentile_approx(fullness, 0.5).alias("usual_fullness"),
    ).select("of_group", F.struct("usual_letters", "usual_bytes", "usual_fullness").alias(usual := free_name(measured, "usual")))
    slack = SHORT_TEXT_SLACK / F.sqrt(F.greatest(m["n_tokens"], F.lit(1)))
    u = F.col(usual)
    fits = (
        (F.abs(m["letters_per_token"] / u["usual_letters"] - 1) <= FERTILITY_BAND + slack)
        & (m["byte_share"] <= u["usual_bytes"] + BYTE_BAND + slack)
        & (fullness >= u["usual_fullness"] * (1 - ENTROPY_BAND))
    )
    failed = base_failed(m)
    bands = bounded_broadcast(saved(bands, "bands"))  # a language may hold most of the rows
    judged = measured.join(bands, measured[language] == bands["of_group"], "left")
    return judged.select(*carry, F.struct(*[m[f].alias(f) for f in MEASURES.names], failed.alias("base_failed"), (~failed & F.coalesce(fits, F.lit(False))).alias("kept")).alias(name))


def keep_good(docs: DataFrame, group: str | None = "lang", text: str = "text", folder: str | None = None) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    name = free_name(docs, "verdict")
    return judge(docs, name, group, text, folder=folder).where(F.col(name)["kept"]).select(*docs.columns)
