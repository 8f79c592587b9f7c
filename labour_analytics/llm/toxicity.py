"""Score texts for toxicity by the clauses that a weighted grammar matches.

One transducer each knows denials, reported speech, the reader as target, and
threats.  Composed, they read the insults and function words of a clause, and the
path of greatest weight writes under which heading each insult counts.  Insults are
learned from labelled texts, as whole words and as word beginnings, so that
inflected forms count too; so is the weight of each heading.

Defined cases: a null or empty text matches nothing and gets the model's lowest
score; labelled rows with a null label are left out; without any labelled rows
only threats count; equal texts, and rows given twice, get equal scores; long texts
are read whole, clause by clause; other columns stay as they are; an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from labour_analytics.llm.frames import fields, free_name, with_measures
from labour_analytics.llm.text_arrays import Runs, pieces, words_of
from labour_analytics.llm.transducers import Step, Transducer, build, compose

#: The grammar is fitted on about this many labelled rows at most, drawn by a hash of their text.
SAMPLE_ROWS = 10_000
#: Word beginnings of these lengths in bytes are tried as insults beside whole words (0).
STEMS = (0, 4, 5, 6, 7, 8, 9, 10)
#: A term is an insult if so many toxic texts have it, and chance is as good as ruled out (log-likelihood ratio).
LEAST_TEXTS = 4
LEAST_RATIO = 20.0
#: ... and if it is this much likelier in toxic texts than in others (natural logarithm).
LEAST_WEIGHT = 3.0
THRESHOLD = 0.3
#: A negation reaches this many words ahead.
REACH = 3

#: Function words of the grammar, in English, German, French and Spanish.
GRAMMAR_WORDS = {
    "target": "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti tu usted ustedes vosotros",
    "denial": "not never no isn aren don nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says wrote called calls claimed quoted sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó",
    "intent": "will gonna shall must should werde wirst soll vais va dois voy vas debes",
    "harm": "kill hurt beat stab shoot rape die burn destroy töten umbringen schlagen sterben tuer frapper mourir matar golpear morir",
}
TAGS = tuple(GRAMMAR_WORDS)
KINDS = ("insult", "aimed", "denied", "reported", "threat")
#: Where the labels say nothing else: how much one clause of each kind moves the score.
PRIOR = np.array([1.5, 2.0, 0.5, 0.7, 2.0])
PRIOR_BIAS = -3.0

SCORED = fields(double="score", long="n_clauses first_clause")

_CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:\n"))


def _tag_table() -> tuple[np.ndarray, np.ndarray]:
    pairs = {}
    for tag, words in enumerate(GRAMMAR_WORDS.values()):
        pairs |= dict.fromkeys(words_of(pa.array([words])).hashes.tolist(), tag)
    hashes = np.array(sorted(pairs), np.uint64)
    return hashes, np.array([pairs[h] for h in hashes.tolist()])


def _look_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in the sorted ``table``, -1 where it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _terms(words: Runs, stem: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of whole words, or of the first ``stem`` bytes of longer ones, and which words they are."""
    if not stem:
        return np.arange(len(words.start)), words.hashes
    at = np.flatnonzero(words.end - words.start > stem)
    return at, words.texts.hashes(words.start[at], words.start[at] + stem)


@dataclass(frozen=True)
class Grammar:
    """Insults by stem length, as sorted hashes with weights, and the weight of each heading."""

    insults: dict[int, tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    bias: float

    def clauses(self, words: Runs) -> Iterator[tuple[int, int, np.ndarray]]:
        """Text, first word and weight under each heading of all clauses that match."""
        insult = np.zeros(len(words.start))
        for stem, (table, weight) in self.insults.items():
            at, term = _terms(words, stem)
            found = _look_up(table, term)
            hit = found >= 0
            insult[at[hit]] = np.maximum(insult[at[hit]], weight[found[hit]])
        hashes, tags = _tag_table()
        found = _look_up(hashes, words.hashes)
        tag = np.where(found >= 0, tags[found], -1)
        ends = np.concatenate(([0], np.cumsum(_CLAUSE_ENDS[words.texts.data])))
        clause = ends[words.start] + words.row
        telling = np.unique(clause[(insult > 0) | (tag == TAGS.index("harm"))])
        marked = np.flatnonzero((_look_up(telling, clause) >= 0) & ((insult > 0) | (tag >= 0)))
        for part in np.split(marked, np.flatnonzero(np.diff(clause[marked])) + 1):
            if len(part) and (kinds := read_clause(part.tolist(), tag[part].tolist(), insult[part].tolist())).any():
                yield int(words.row[part[0]]), int(part[0]), kinds

    def features(self, words: Runs) -> np.ndarray:
        out = np.zeros((len(words.counts), len(KINDS)))
        for row, _, kinds in self.clauses(words):
            out[row] += kinds
        return np.log1p(out)


OTHER = "other"
SYMBOLS = (*TAGS, *KINDS, OTHER)


def _denying(left: int, symbol: str) -> Step:
    """An insult or harm in the ``REACH`` words after a denial is denied; ``left`` counts these words down."""
    if symbol == "denial":
        return REACH, OTHER
    return max(0, left - 1), {"insult": "denied", "harm": OTHER}.get(symbol, symbol) if left else symbol


def _reporting(state: str, symbol: str) -> Step:
    """In a clause with a verb of speech, before or after, insults are only reported and harm is no threat.

    The clause is read both as ``plain`` and as ``open`` to such a verb; the first way
    ends at the verb, the second needs one.
    """
    if symbol == "report":
        return None if state == "plain" else ("told", OTHER)
    return state, symbol if state == "plain" else {"insult": "reported", "denied": "reported", "harm": OTHER}.get(symbol, symbol)


def _aiming(state: str, symbol: str) -> Step:
    """In a clause that speaks to the reader, insults are aimed; in others, harm is no threat."""
    if symbol == "target":
        return None if state == "plain" else ("told", OTHER)
    return state, {"harm": OTHER}.get(symbol, symbol) if state == "plain" else {"insult": "aimed"}.get(symbol, symbol)


def _threatening(state: str, symbol: str) -> Step:
    """Harm is a threat once an intent was named."""
    if symbol == "intent":
        return "set", OTHER
    return state, ("threat" if state == "set" else OTHER) if symbol == "harm" else symbol


def _either(state: str) -> bool:
    return state != "open"


def grammar_of_clauses() -> Transducer:
    """All patterns composed: it reads tagged words and writes the heading of each insult and threat."""
    weight = dict(zip(KINDS, PRIOR.tolist()))
    patterns = [
        build(SYMBOLS, [0], lambda _: True, _denying),
        build(SYMBOLS, ["plain", "open"], _either, _reporting),
        build(SYMBOLS, ["plain", "open"], _either, _aiming),
        build(SYMBOLS, ["calm"], lambda _: True, _threatening, lambda out: weight.get(out, 0.0)),
    ]
    return reduce(compose, patterns)


CLAUSES = grammar_of_clauses()


def read_clause(at: list[int], tags: list[int], insults: list[float]) -> np.ndarray:
    """The weight under each heading on the best path of the grammar through the marked words of one clause."""
    symbols, weights, before = [], [], at[0]
    for place, tag, insult in zip(at, tags, insults):
        # Words between marked ones only matter as distance.
        between = min(max(0, place - before - 1), REACH)
        symbols += [OTHER] * between + ["insult" if insult else TAGS[tag]]
        weights += [0.0] * between + [insult or 1.0]
        before = place
    out = dict.fromkeys(KINDS, 0.0)
    for symbol, weight in zip(CLAUSES.best(symbols, weights) or (), weights):
        if symbol in out:
            out[symbol] += weight
    return np.array(list(out.values()))


def _count_terms(labelled: DataFrame) -> DataFrame:
    """For each word and word beginning, the toxic and the other texts that have it."""
    schema = fields(int="stem", long="term toxic clean")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = words_of(batch.column(0))
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for stem in STEMS:
                at, term = _terms(words, stem)
                order = np.lexsort((words.row[at], term))
                term, row = term[order], words.row[at][order]
                new = np.ones(len(term), bool)
                new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
                kinds, which = np.unique(term[new], return_inverse=True)
                bad, all_ = np.bincount(which, toxic[row[new]], len(kinds)), np.bincount(which, minlength=len(kinds))
                columns = [np.full(len(kinds), stem), kinds.view(np.int64), bad.astype(np.int64), all_ - bad.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return labelled.mapInArrow(run, schema).groupBy("stem", "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit_weights(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, drawn towards the prior weights."""
    x = np.hstack([x, np.ones((len(x), 1))])
    prior = np.append(PRIOR, PRIOR_BIAS)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + ((w - prior) ** 2).sum() / 2

    w = prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (y - p) - (w - prior))
        while np.abs(step).max() > 1e-6 and loss(w + step) > loss(w):
            step = step / 2
        w = w + step
        if np.abs(step).max() <= 1e-6:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text") -> Grammar:
    """Learn the insults and weights from about ``SAMPLE_ROWS`` labelled texts at most.

    The labels are few and are drawn before the texts are read, so that no text
    is shuffled.
    """
    # Copies of one text would make each of its words look telling.
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), (F.col(label) > 0).alias("toxic"))
    share = SAMPLE_ROWS / max(SAMPLE_ROWS, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text")).join(F.broadcast(drawn), "key").select("text", "toxic").distinct()
    totals = sample.agg(F.sum(F.col("toxic").cast("long")), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    insults = {}
    if toxic and clean:
        a, b = F.col("toxic"), F.col("clean")

        def part(seen, share):
            return F.when(seen > 0, seen * F.log(seen / ((a + b) * share))).otherwise(0.0)

        ratio = 2 * (part(a, toxic / (toxic + clean)) + part(b, clean / (toxic + clean)))
        weight = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
        chosen = _count_terms(sample).where((a >= LEAST_TEXTS) & (ratio >= LEAST_RATIO) & (weight >= LEAST_WEIGHT)).select("stem", "term", weight.alias("weight")).collect()
        for stem in STEMS:
            found = sorted((r["term"] % (1 << 64), r["weight"]) for r in chosen if r["stem"] == stem)
            insults[stem] = np.array([f[0] for f in found], np.uint64), np.array([f[1] for f in found], float)
    grammar = Grammar(insults, PRIOR, PRIOR_BIAS)
    if not insults:
        return grammar
    rows = with_measures(sample, "f", fields(double=" ".join(KINDS)), lambda: lambda c: dict(zip(KINDS, grammar.features(words_of(c)).T)), carry=["toxic"])
    seen = np.array([[r["toxic"], *r["f"]] for r in rows.collect()], float)
    return Grammar(insults, *_fit_weights(seen[:, 1:], seen[:, 0]))


def scorer(grammar: Grammar) -> Callable[[pa.Array], dict[str, np.ndarray]]:
    def score(column: pa.Array) -> dict[str, np.ndarray]:
        words = words_of(column)
        kinds, count, first = np.zeros((len(column), len(KINDS))), np.zeros(len(column), np.int64), np.full(len(column), -1)
        for row, at, found in grammar.clauses(words):
            kinds[row] += found
            count[row] += 1
            first[row] = first[row] if first[row] >= 0 else at - words.first[row]
        total = np.log1p(kinds) @ grammar.weights + grammar.bias
        return {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30))), "n_clauses": count, "first_clause": pa.array(first, mask=first < 0)}

    return score


def score_texts(docs: DataFrame, grammar: Grammar, name: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct ``name``: a score from 0 to 1, the matched clauses and the first one's place."""
    return with_measures(docs, name, SCORED, lambda: scorer(grammar), text, carry)


def keep_civil(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """The documents that score below the threshold, with the columns they came with."""
    name = free_name(docs, "toxicity")
    return score_texts(docs, grammar, name, text).where(F.col(name)["score"] < THRESHOLD).select(*docs.columns)
