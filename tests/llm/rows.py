"""Made-up documents for tests of the corpus operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

#: The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, key long, id string, group string, m string, verdict string, n_words long, size double"


def words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())


def invented(seed: int, length: int, vocabulary: int = 400) -> str:
    """Sentences of invented words."""
    draw = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ren", "tas", "vu", "pel", "dor")
    known = ["".join(syllables[i >> s & 7] for s in (0, 3, 6)) for i in range(vocabulary)]
    return " ".join(known[int(draw.random() ** 2 * vocabulary)] + ("." if draw.random() < 0.1 else "") for _ in range(length))


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = "xx", partitions: int = 3) -> DataFrame:
    rows = [(i, t, lang, 7, None, "g", "m", None, -1, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


#: Null, empty, blank, tiny, repeated and very long texts, odd white space and characters beyond ASCII.
ODD_TEXTS = [
    None, "", "   \n\n\t", "one", "one", "a b c", "A, b; C!", "x" * 5000, "é ü 漢字 👍🏽 ß", "end\n", " lead", "two  spaces\tand\r\ntabs",
    "\x00 null \x1c byte", "no break space", "same line\nsame line\nsame line", "the " * 30_000, "<|endoftext|> marks",
]
