"""Joins of the large survey table to small dimension tables.

Dimensions (cantons, provinces, codebook) are small and do not grow with the
survey, so they are broadcast: every task joins its own slice of the survey
with no shuffle, and a province holding a third of all rows cannot skew the
join.  The broadcast is only requested after checking the dimension's size:
one job over ``limit(max_rows + 1)`` counts rows and estimated bytes, and a
larger table falls back to Spark's own choice (a shuffled sort-merge join,
with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension broadcast to every task: at most this many rows and about
# this many bytes of values (string lengths, a fixed width for other values).
DIMENSION_MAX_ROWS = 200_000
DIMENSION_MAX_BYTES = 64 * 1024 * 1024


def _value_bytes(df: DataFrame) -> Column:
    """Estimated bytes of one row's values: string lengths, 16 for any other value."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
        if isinstance(f.dataType, (T.StringType, T.BinaryType))
        else F.lit(16)
        for f in df.schema.fields
    ]
    total = F.lit(0)
    for size in sizes:
        total = total + size
    return total


#: Answers of earlier size checks, by plan and the state of its files.
_CHECKED: dict[tuple, bool] = {}
#: Tables of more files are checked anew each time.
MOST_FILES = 10


def _file_states(df: DataFrame) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every file that ``df`` reads; empty if there are many or none."""
    paths = df.inputFiles()
    if len(paths) > MOST_FILES:
        return ()
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    states = []
    for name in sorted(paths):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        states.append((name, status.getLen(), status.getModificationTime()))
    return tuple(states)


def fits_broadcast(
    df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS, max_bytes: int = DIMENSION_MAX_BYTES
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of values.

    One small job reads at most ``max_rows + 1`` rows.  Its answer is remembered for
    as long as the plan and the files that it reads stay the same.
    """
    files = _file_states(df)
    key = (df.semanticHash(), files, max_rows, max_bytes)
    if files and key in _CHECKED:
        return _CHECKED[key]
    seen = df.limit(max_rows + 1)
    row = seen.agg(F.count(F.lit(1)).alias("n"), F.sum(_value_bytes(seen)).alias("b")).first()
    fits = row["n"] <= max_rows and (row["b"] or 0) <= max_bytes
    if files:
        _CHECKED[key] = fits
    return fits


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is checked to be small."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dimension_key: str,
    how: str = "inner",
    max_rows: int = DIMENSION_MAX_ROWS,
) -> DataFrame:
    """Equi-join of a fact table to a dimension on differently named keys.

    One output row per matching pair: a key listed twice in the dimension
    doubles its fact rows, and with ``how="inner"`` unmatched or NULL keys
    are dropped.
    """
    dim = bounded_broadcast(dimension, max_rows)
    return fact.join(dim, fact[fact_key] == dim[dimension_key], how)
