"""Judge URLs by lists of hosts and path prefixes held in Bloom filter cascades.

A Bloom filter may take a key for a listed one.  The keys of the whole corpus are
known, so the mistakes of the first filter are known too: a second filter holds
them, a third one the listed keys that the second wrongly holds, and so on until
no mistake is left.  For every key of the corpus the answer is then exact, and
asking takes a few bit tests instead of a join.  The more keys the corpus has for
each listed one, the more bits a filter spends on it, so the mistakes, and with
them the later filters, stay in proportion to the list and not to the corpus.

Defined cases: a null URL, or one without ``://``, has an empty host and path and
fits no list; an empty list fits nothing; repeated keys count once, and repeated
rows are judged alike; URLs of any length are read whole; an empty table gives no
rows.  Columns named like the results are replaced, all others are kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labour_analytics.llm.frames import free_name, saved

HASHES = 7
#: At least; see ``bits_per_key``.
BITS_PER_KEY = 10
#: Filters are part of the query plan.  Longer lists are split into parts of about this many keys, with a pass for each.
PART_KEYS = 5_000_000

#: Verdicts by host and path prefix; they hold for subdomains too, and the longest one counts.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Parts of host names that mark gambling, pill, tracking, spam and adult sites.
UNWANTED_NAMES = ("casino", "bets", "pills", "ads", "spam", "adult")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Cascade:
    """Bit strings of the levels; odd levels hold listed keys, even ones the others."""

    levels: tuple[bytes, ...]

    def has(self, key: Column) -> Column:
        """Whether a key of the corpus is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(_holds(self.levels[level], level, key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)]


def _holds(filter_: bytes, level: int, key: Column) -> Column:
    held = F.lit(True)
    for place in _places(key, level, 8 * len(filter_)):
        byte = F.conv(F.hex(F.substring(F.lit(filter_), (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10)
        held = held & (F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1)
    return held


def bits_per_key(count: int, others: int) -> float:
    """How large a filter of ``count`` keys has to be to take fewer than ``count`` of the ``others`` for them."""
    if others <= count:
        return BITS_PER_KEY
    mistaken = count / (math.sqrt(2) * others)
    return max(BITS_PER_KEY, -HASHES / math.log1p(-(mistaken ** (1 / HASHES))))


def _bloom(keys: DataFrame, level: int, bits: int) -> bytes:
    """The filter of ``keys``; Spark sets the bits, and only the finished bytes come back."""
    size = bits // 8 + 8
    places = keys.select(F.explode(F.array(*_places(F.col("key"), level, 8 * size))).alias("place"))
    bytes_ = places.groupBy(F.shiftright("place", 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(place % 8 as int))")).alias("value"))
    out = bytearray(size)
    # Each partition is fetched by a job of its own.
    for row in bytes_.coalesce(4).toLocalIterator():
        out[row["at"]] = row["value"]
    return bytes(out)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``listed`` keys from all others in ``universe``; both have one column."""
    marked = listed.toDF("key").withColumn("listed", F.lit(True)).unionByName(universe.toDF("key").withColumn("listed", F.lit(False)))
    keys = saved(marked.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")
    levels: list[bytes] = []
    left = keys
    while True:
        # The keys of this level's side that all earlier filters hold, and those of the other side.
        own = F.col("listed") == (len(levels) % 2 == 0)
        count, others = left.agg(F.count_if(own), F.count_if(~own)).first()
        if not count:
            return Cascade(tuple(levels))
        levels.append(_bloom(left.where(own), len(levels), math.ceil(count * bits_per_key(count, others))))
        left = left.where(_holds(levels[-1], len(levels) - 1, F.col("key")))


def mark_listed(df: DataFrame, key: str, listed: DataFrame, name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: whether its ``key`` is among the ``listed`` ones (one column); a null is not.

    Keys are dealt to parts by a hash.  Each part has a cascade of its own, and the
    rows are written and read again between the parts, so a list of any length
    keeps the plan small.
    """
    listed = listed.toDF("key")
    parts = max(1, math.ceil(listed.count() / PART_KEYS))

    def within(part: int) -> Callable[[Column], Column]:
        return lambda column: F.pmod(F.xxhash64(column, F.lit("part")), F.lit(parts)) == part

    marked = df.withColumn(name, F.lit(False))
    for part in range(parts):
        if part:
            marked = saved(marked, "judged-urls")
        mine = within(part)
        cascade = build_cascade(listed.where(mine(F.col("key"))), df.select(F.col(key).alias("key")).where(mine(F.col("key"))))
        marked = marked.withColumn(name, F.when(F.col(key).isNotNull() & mine(F.col(key)), cascade.has(F.col(key))).otherwise(F.col(name)))
    return marked


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every host suffix of a URL with every path prefix of the given lengths, the longest first."""
    parts = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: F.length(path) >= n)
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(fitting, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("size"), k.alias("key"))), asc=False)
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(ordered, lambda s: s["key"]))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], unwanted: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides, and a ``verdict``.

    Where no rule fits, hosts listed in ``unwanted`` (one column) are blocked.
    """
    lengths = sorted({len(r) - r.index("/") for r in rules})
    keys, listed = free_name(pages, "keys_of_url"), free_name(pages, "host_is_unwanted")
    judged = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    judged = mark_listed(judged, "host", unwanted, listed).withColumn(keys, rule_keys(F.col("host"), F.col("path"), lengths))
    spark = pages.sparkSession
    universe = judged.select(F.explode(keys))
    verdicts = {v: build_cascade(spark.createDataFrame([(r,) for r, w in rules.items() if w == v], "key string"), universe) for v in sorted({*rules.values()})}

    def fits(key: Column) -> Column:
        found = F.lit(False)
        for cascade in verdicts.values():
            found = found | cascade.has(key)
        return found

    judged = judged.withColumn("rule", F.get(F.filter(keys, fits), F.lit(0)))
    verdict = F.when(F.col(listed), F.lit("block")).otherwise(F.lit("allow"))
    for value, cascade in verdicts.items():
        verdict = F.when(F.col("rule").isNotNull() & cascade.has(F.col("rule")), F.lit(value)).otherwise(verdict)
    return judged.withColumn("verdict", verdict).drop(keys, listed)


def unwanted_hosts(pages: DataFrame, url: str = "url") -> DataFrame:
    """The hosts of ``pages`` that have an unwanted name among the parts of theirs."""
    hosts = pages.select(host(F.col(url)).alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, UNWANTED_NAMES))))
