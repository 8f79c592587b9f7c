"""Find licence wording that fits a template, optional and replaceable parts included.

A template is plain text with markup: ``<<beginOptional>> ... <<endOptional>>``
encloses words that may be left out, and ``<<var;name="holder";words="1-12">>``
stands for any words of the given number.  Every template is compiled to one
automaton over words; a place matches if all mandatory words stand there, in
order and with nothing between them.  Case and punctuation don't count.

Defined cases: null and empty texts have no words and no matches; of several
ways to match one template at one place the longest counts; overlapping and
repeated places all count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from labour_analytics.llm.frames import with_measures
from labour_analytics.llm.text_arrays import words_of

PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
)

#: Notices and short licences in wide use, with the label that each gives.
TEMPLATES = {
    "mit": "<<beginOptional>>Released<<endOptional>> <<beginOptional>>Licensed<<endOptional>> under the MIT license",
    "mit-text": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name="work";words="2-8">> '
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, '
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all "
        "copies or substantial portions of the Software. " + _AS_IS
    ),
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-2.0": 'GNU General Public License <<beginOptional>>as published by <<var;name="body";words="1-5">><<endOptional>> <<beginOptional>>either<<endOptional>> version 2',
    "gpl-3.0": 'GNU General Public License <<beginOptional>>as published by <<var;name="body";words="1-5">><<endOptional>> <<beginOptional>>either<<endOptional>> version 3',
    "cc-by-4.0": "CC BY 4.0",
    "cc-by-sa-4.0": "CC BY-SA 4.0",
    "cc-by-nc-4.0": "CC BY-NC 4.0",
    "cc-by-nd-4.0": "CC BY-ND 4.0",
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "copyright": 'Copyright <<beginOptional>>(c)<<endOptional>> <<var;name="holder";words="1-12">> All rights reserved',
}

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(?:;[^>]*?words=\"(\d+)-(\d+)\")?[^>]*>>")

MATCHES = StructType().add("n_words", LongType()).add(
    "matches",
    ArrayType(StructType([StructField("label", StringType()), StructField("start", LongType()), StructField("length", LongType())])),
)


def word_hashes(text: str) -> list[int]:
    return words_of(pa.array([text])).hashes.tolist()


@dataclass
class Automaton:
    """States are numbers; ``step`` maps a state to its words, ``None`` being any word."""

    step: list[dict[int | None, set[int]]] = field(default_factory=list)
    skip: list[set[int]] = field(default_factory=list)
    final: dict[int, str] = field(default_factory=dict)
    starts: set[int] = field(default_factory=set)

    def state(self) -> int:
        self.step.append({})
        self.skip.append(set())
        return len(self.step) - 1

    def word(self, at: int, word: int | None) -> int:
        after = self.state()
        self.step[at].setdefault(word, set()).add(after)
        return after

    def add(self, label: str, template: str) -> None:
        at = first = self.state()
        opened, done = [], 0
        for mark in [*_MARKUP.finditer(template), None]:
            for word in word_hashes(template[done : mark.start() if mark else None]):
                at = self.word(at, word)
            if mark is None:
                break
            done = mark.end()
            if mark[1] == "beginOptional":
                opened.append(at)
            elif mark[1] == "endOptional":
                after = self.state()
                self.skip[at].add(after)
                self.skip[opened.pop()].add(after)
                at = after
            else:
                least, most = int(mark[2] or 0), int(mark[3] or 10)
                end = self.state()
                for n in range(most + 1):
                    if n >= least:
                        self.skip[at].add(end)
                    if n < most:
                        at = self.word(at, None)
                at = end
        if opened or at in self.reach({first}):
            raise ValueError(f"template {label!r} has an open optional part or no mandatory word")
        self.final[at] = label
        self.starts.add(first)

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that follow from them without a word."""
        seen, new = set(states), list(states)
        while new:
            more = self.skip[new.pop()] - seen
            seen |= more
            new += more
        return seen

    def after(self, states: set[int], word: int) -> set[int]:
        return self.reach({t for s in states for w in (word, None) for t in self.step[s].get(w, ())})

    def longest(self, words: np.ndarray) -> dict[str, int]:
        """Each label whose template fits from the first of ``words``, with its number of words."""
        states, found = self.reach(self.starts), {}
        for n, word in enumerate(words, 1):
            states = self.after(states, int(word))
            if not states:
                break
            found |= {self.final[s]: n for s in states if s in self.final}
        return found

    def openings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """First words, second words, and first words after which any word or none may stand.

        ``None`` if any word can come first.
        """
        pairs = {w: self.after(self.reach(self.starts), w) for s in self.reach(self.starts) for w in self.step[s] if w is not None}
        if any(None in self.step[s] for s in self.reach(self.starts)):
            return None
        free = {w for w, states in pairs.items() if any(s in self.final or None in self.step[s] for s in states)}
        second = {w for states in pairs.values() for s in states for w in self.step[s] if w is not None}
        return tuple(np.array(sorted(words), np.uint64) for words in (pairs, second, free))


def scanner(templates: Mapping[str, str]) -> Callable[[pa.Array], dict[str, list]]:
    """A function that finds all ``templates`` in each text."""
    machine = Automaton()
    for label, template in templates.items():
        machine.add(label, template)
    openings = machine.openings()

    def scan(column: pa.Array) -> dict[str, list]:
        words = words_of(column)
        at = np.arange(len(words.start))
        if openings:
            first, second, free = openings
            at = np.flatnonzero(np.isin(words.hashes, first))
            following = words.hashes[np.minimum(at + 1, len(words.start) - 1)]
            at = at[np.isin(following, second) | np.isin(words.hashes[at], free)]
        found = [[] for _ in words.counts]
        for i, row in zip(at.tolist(), words.row[at].tolist()):
            start, end = int(words.first[row]), int(words.first[row + 1])
            found[row] += [{"label": k, "start": i - start, "length": n} for k, n in machine.longest(words.hashes[i:end]).items()]
        return {"n_words": words.counts, "matches": found}

    return scan


def scan_licenses(docs: DataFrame, name: str, templates: Mapping[str, str] | None = None, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct ``name``: the number of words, and every match with its first word and length."""
    chosen = dict({**PHRASES, **TEMPLATES} if templates is None else templates)
    return with_measures(docs, name, MATCHES, lambda: scanner(chosen), text, carry)
