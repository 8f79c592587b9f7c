"""Cut documents into pieces whose lengths are powers of two, so that none needs padding.

A document's length in binary says how to cut it: as many pieces of the longest
length as fit, then at most one of each smaller power of two.  A piece is a
training sequence of its own; batches are made of sequences of one length.

Defined cases: a null or empty text has only its end id and gives one sequence
of length 1; equal texts, and rows given twice, give equal pieces; a text of any
length is cut whole; of the other columns none is kept, whatever their names; an
empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from labour_analytics.llm.frames import fields, tokenizer_file
from labour_analytics.llm.text_arrays import pieces
from labour_analytics.llm.token_ids import VOCABULARY, encoder

LONGEST = 1024


def cut(length: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, none above ``longest``, that add up to ``length``, the largest first."""
    whole, rest = divmod(length, longest)
    return [longest] * whole + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", end_id: int = 0, longest: int = LONGEST, with_ids: bool = True, tokenizers: str | None = None) -> DataFrame:
    """One row for each sequence: its document, place in it, ids and checksum.

    ``sequence_id`` counts within each task's rows and is unique over all of
    them.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    path = tokenizer_file(VOCABULARY, tokenizers)
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = StructType([StructField(key, source.schema["key"].dataType), *fields(long="start length ids_crc32 doc_tokens sequence_id offset")])
    if with_ids:
        schema = schema.add(fields(binary="ids")["ids"])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        for batch in pieces(batches, "text"):
            rows: list[int] = []
            numbers, sequences = [], []
            for row, ids in enumerate(encode(batch.column(1))):
                ids += end
                start = 0
                for length in cut(len(ids) // 4, longest):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append(row)
                    numbers.append((start, length, zlib.crc32(part), len(ids) // 4, sequence, 0))
                    if with_ids:
                        sequences.append(part)
                    start += length
                    sequence += 1
            columns = [batch.column(0).take(pa.array(rows, pa.int64())).cast(arrow.field(0).type), *map(pa.array, np.array(numbers, np.int64).reshape(-1, 6).T)]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(sequences, pa.binary())] if with_ids else [])], schema=arrow)

    return source.mapInArrow(run, schema)


def write_by_length(sequences: DataFrame, folder: str) -> None:
    """Write packed sequences to ``folder``, those of each length to a folder ``length=...`` of their own.

    A batch of one length then needs no padding.  Each task sorts its own rows by
    length, so it has one file open at a time and no length meets in a single task.
    """
    sequences.sortWithinPartitions("length").write.partitionBy("length").parquet(folder)


def read_length(spark: SparkSession, folder: str, length: int) -> DataFrame:
    """The sequences of one length; the files of others are not opened."""
    return spark.read.parquet(folder).where(F.col("length") == length)
