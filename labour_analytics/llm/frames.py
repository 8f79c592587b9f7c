"""Run a function over whole texts in Spark tasks, and keep intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructType

from labour_analytics.checkpoints import new_run_folder
from labour_analytics.llm.text_arrays import pieces

Columns = Mapping[str, "np.ndarray | pa.Array | list"]


_TYPES = {
    "long": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "binary": BinaryType(),
    "longs": ArrayType(LongType()),
    "strings": ArrayType(StringType()),
}


def fields(**names: str) -> StructType:
    """A struct type from names by kind: ``fields(long="a b", string="c")``."""
    out = StructType()
    for kind, listed in names.items():
        for name in listed.split():
            out = out.add(name, _TYPES[kind])
    return out


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the shared checkpoint folder and read back.

    Later steps read the files, also after executors were lost.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_measures(
    df: DataFrame,
    name: str,
    found: StructType,
    load: Callable[[], Callable[[pa.Array], Columns]],
    text: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with a struct column ``name`` of what a function finds in each text.

    ``load`` runs once in each task and returns the function, which gets the
    texts of about a megabyte at a time and returns one array for each field of ``found``.
    ``carry`` lists the columns to keep, all by default.
    """
    carry = df.columns if carry is None else list(carry)
    kept = df.select([df[c] for c in carry])
    source = free_name(kept, "text_of_row")
    schema = StructType([*kept.schema.fields]).add(name, found)
    inner = to_arrow_schema(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = load()
        for batch in pieces(batches, source):
            arrays = measure(batch.column(len(carry)))
            struct = pa.StructArray.from_arrays([pa.array(arrays[f.name], f.type) for f in inner], fields=list(inner))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carry)], struct], [*carry, name])

    return df.select([df[c] for c in carry] + [df[text].alias(source)]).mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None) -> str:
    """The path of a public tokenizer's file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
