"""Store token ids as shards compressed by Re-Pair grammars, and read any part back.

Documents are laid out in ascending order of their id.  In every block of a shard
the most frequent pairs of neighbouring ids are replaced by new symbols, again
and again.  A block stores its rules, how many ids each of them stands for, and the
symbols left over.  The lengths tell where any position lies, so a document is
decoded without the rest of its block.

A shard is a Parquet file, one row to a block: ``shard``, ``start`` (ids of the
shard before the block), ``keys`` and ``lengths`` of its documents, ``rules``
(pairs of symbols; rule ``r`` defines symbol ``FIRST_SYMBOL + r``), their
``expansions`` (lengths in ids) and ``symbols``; the last three are little-endian
unsigned 32-bit integers.

Defined cases: a null or empty text has only the end id; equal document ids stay
together, in the order of a hash of their texts; null ids come first; a text of
any length is encoded whole; other columns are not stored, whatever their names;
an empty table gives no files to read and no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from labour_analytics.llm.frames import fields, tokenizer_file
from labour_analytics.llm.text_arrays import pieces
from labour_analytics.llm.token_ids import VOCABULARY, encoder

FIRST_SYMBOL = 1 << 17
#: Ids of one grammar, about; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: A pair is replaced while it occurs so often, and rounds go on while they shorten the block by this share.
LEAST_PAIRS = 24
LEAST_GAIN = 0.02

_BUCKETS = 20


def _pair_buckets(ids: np.ndarray) -> np.ndarray:
    mixed = ids[:-1] * np.uint32(0x9E3779B1) ^ ids[1:] * np.uint32(0x85EBCA77)
    return ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - _BUCKETS)).astype(np.intp)


def _lengths(symbols: np.ndarray, expansions: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(len(symbols), np.int64)
    rule = symbols >= FIRST_SYMBOL
    out[rule] = expansions[symbols[rule] - FIRST_SYMBOL]
    return out


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules, as rows of two symbols, the ids that each stands for, and the symbols that are left.

    A round replaces every pair that occurs often, the more frequent ones first
    where two pairs overlap.
    """
    rules, expansions = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    one, place = np.zeros(1 << _BUCKETS, np.int64), np.zeros(1 << _BUCKETS, np.int64)
    while len(ids) > 2 * LEAST_PAIRS:
        bucket = _pair_buckets(ids)
        # Most pairs are rare: only those in buckets that are full enough are compared.
        often = np.flatnonzero((np.bincount(bucket, minlength=1 << _BUCKETS) >= LEAST_PAIRS)[bucket])
        full = bucket[often]
        one[full] = often  # a pair that stands for its bucket
        same = (ids[often] == ids[one[full]]) & (ids[often + 1] == ids[one[full] + 1])
        counts = np.where(same, np.bincount(full[same], minlength=1 << _BUCKETS)[full], 0)
        times = np.zeros(len(bucket), np.int64)
        times[often] = np.where(counts < LEAST_PAIRS, 0, counts)
        chosen = times > 0
        chosen[1:] &= times[1:] >= times[:-1]
        chosen[:-1] &= times[:-1] >= times[1:]
        at = np.flatnonzero(chosen)
        if len(at):  # of neighbours with equal counts every other one
            opens = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.repeat(opens, np.diff(np.append(opens, len(at))))) % 2 == 0]
        if len(at) < max(1, LEAST_GAIN * len(ids)):
            break
        replaced = np.zeros(1 << _BUCKETS, bool)
        replaced[bucket[at]] = True
        used = np.flatnonzero(replaced)
        place[used] = np.arange(len(used))
        pairs = np.stack((ids[one[used]], ids[one[used] + 1]), axis=1)
        ids = ids.copy()
        ids[at] = FIRST_SYMBOL + len(rules) + place[bucket[at]]
        ids = np.delete(ids, at + 1)
        stands_for = _lengths(pairs.ravel(), expansions).reshape(-1, 2).sum(axis=1)
        rules, expansions = np.concatenate((rules, pairs)), np.concatenate((expansions, stands_for.astype(np.uint32)))
    return rules, expansions, ids


def decode(rules: np.ndarray, expansions: np.ndarray, symbols: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``end``; only the symbols that cover them are expanded."""
    ends = np.cumsum(_lengths(symbols, expansions))
    end = int(ends[-1]) if end is None and len(ends) else end or 0
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="left") + 1
    skipped = start - (int(ends[first - 1]) if first else 0)
    ids = symbols[first:last]
    while (rule := ids >= FIRST_SYMBOL).any():
        place = np.cumsum(rule + 1) - 1 - rule
        out = np.empty(len(ids) + int(rule.sum()), np.uint32)
        out[place[~rule]] = ids[~rule]
        pair = rules[ids[rule] - FIRST_SYMBOL]
        out[place[rule]], out[place[rule] + 1] = pair[:, 0], pair[:, 1]
        ids = out
    return ids[skipped : skipped + end - start]


def write_token_files(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 2, tokenizers: str | None = None) -> None:
    """Encode all texts and write them to ``folder`` in ascending order of ``key``, one end id after each."""
    path = tokenizer_file(VOCABULARY, tokenizers)
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = StructType(
        [*fields(long="shard start"), StructField("keys", ArrayType(source.schema["key"].dataType)), *fields(longs="lengths", binary="rules expansions symbols")]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        shard, start, size = TaskContext.get().partitionId(), 0, 0
        keys, parts = [], []

        def block() -> pa.RecordBatch:
            grammar = compress(np.frombuffer(b"".join(parts), "<u4"))
            row = [shard, start, keys, [len(p) // 4 for p in parts], *(part.astype("<u4").tobytes() for part in grammar)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in pieces(batches, "text"):
            for k, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                keys.append(k)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield block()
                    start, size, keys, parts = start + size, 0, [], []
        if parts:
            yield block()

    ordered = source.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    ordered.mapInArrow(run, schema).write.parquet(folder)


def _grammar(rules: pa.Scalar, expansions: pa.Scalar, symbols: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(rules.as_buffer(), "<u4").reshape(-1, 2), np.frombuffer(expansions.as_buffer(), "<u4"), np.frombuffer(symbols.as_buffer(), "<u4")


def read_documents(spark: SparkSession, folder: str, keys: Sequence) -> DataFrame:
    """The ``ids`` of the documents with the given ``keys``, one row for each: ``key`` and little-endian unsigned 32-bit ``ids``.

    Of a block, only the symbols that cover these documents are expanded.  Keys that
    no document has give no row.
    """
    blocks = spark.read.parquet(folder)
    key_type = blocks.schema["keys"].dataType.elementType
    schema = StructType([StructField("key", key_type), *fields(binary="ids")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held, lengths, wanted, *grammar = (batch.column(i)[row] for i in range(6))
                ends, parts = np.cumsum(lengths.values.to_numpy()), _grammar(*grammar)
                places = np.flatnonzero(pc.is_in(held.values, wanted.values).to_numpy(zero_copy_only=False))
                ids = [decode(*parts, int(ends[p - 1]) if p else 0, int(ends[p])).astype("<u4").tobytes() for p in places]
                yield pa.RecordBatch.from_arrays([held.values.take(pa.array(places)).cast(arrow[0].type), pa.array(ids, pa.binary())], schema=arrow)

    wanted = F.array(*[F.lit(k) for k in keys]).cast(ArrayType(key_type))
    found = blocks.where(F.arrays_overlap("keys", wanted)).select("keys", "lengths", wanted.alias("wanted"), "rules", "expansions", "symbols")
    return found.mapInArrow(run, schema)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: ``key``, ``start`` among all ids, ``length``, and ``ids_crc32`` of its ids."""
    blocks = spark.read.parquet(folder)
    schema = StructType([*fields(long="shard"), StructField("key", blocks.schema["keys"].dataType.elementType), *fields(long="start length ids_crc32")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, keys, lengths, *grammar = (batch.column(i)[row] for i in range(7))
                ids = decode(*_grammar(*grammar)).astype("<u4").tobytes()
                long = lengths.values.to_numpy()
                ends = np.cumsum(long)
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), long.tolist())]
                columns = [np.full(len(long), shard.as_py()), keys.values, start.as_py() + ends - long, long, sums]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    # One row for each shard; their number is that of the writing tasks.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = sizes.select(F.col("shard").alias("of_shard"), (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    found = blocks.select("shard", "start", "keys", "lengths", "rules", "expansions", "symbols").mapInArrow(run, schema)
    return found.join(F.broadcast(before), F.col("shard") == F.col("of_shard")).select("key", (F.col("start") + F.col("before")).alias("start"), "length", "ids_crc32")
