"""The clause grammar against rules written out by hand."""

from __future__ import annotations

import itertools

import numpy as np

from labour_analytics.llm import toxicity
from labour_analytics.llm.toxicity import KINDS, REACH, TAGS


def by_rules(clause: list[str]) -> dict[str, float]:
    """Headings of a clause, given as one symbol for each word."""
    out = dict.fromkeys(KINDS, 0.0)
    reported, aimed = "report" in clause, "target" in clause
    for i, symbol in enumerate(clause):
        denied = "denial" in clause[max(0, i - REACH) : i]
        if symbol == "insult":
            out["reported" if reported else "denied" if denied else "aimed" if aimed else "insult"] += 2.0
        if symbol == "harm" and aimed and not reported and not denied and "intent" in clause[:i]:
            out["threat"] += 1.0
    return out


def test_composed_patterns_equal_the_rules_for_every_short_clause():
    for size in (1, 2, 3, 4, 5):
        for clause in itertools.product(["insult", *TAGS, ""], repeat=size):
            marked = [i for i, symbol in enumerate(clause) if symbol]
            if marked:
                tags = [TAGS.index(clause[i]) if clause[i] in TAGS else -1 for i in marked]
                found = toxicity.read_clause(marked, tags, [2.0 * (clause[i] == "insult") for i in marked])
                assert dict(zip(KINDS, found.tolist())) == by_rules(list(clause)), clause


def test_distant_denials_do_not_reach():
    denial = TAGS.index("denial")
    for gap in range(1, 8):
        found = toxicity.read_clause([10, 10 + gap], [denial, -1], [0.0, 2.0])
        assert np.flatnonzero(found).tolist() == [KINDS.index("denied" if gap <= REACH else "insult")]
