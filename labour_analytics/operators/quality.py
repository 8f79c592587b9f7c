"""Data-quality operators: label checks, duplicates and join coverage.

Label and code checks look values up in the small lookup tables with
broadcast hash joins: the lookup list is de-duplicated first so a value
listed twice can never multiply rows, broadcast after checking its size, and
probed inside each scan task, with nothing of the large table shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.operators.joins import bounded_broadcast, fits_broadcast
from labour_analytics.operators.tabulate import n_rows


def with_membership_flag(
    df: DataFrame, column: str | Column, values: DataFrame, name: str
) -> DataFrame:
    """Add ``name``: true when ``column`` is one of ``values`` (a one-column table), NULL for NULL."""
    probe = F.col(column) if isinstance(column, str) else column
    known = bounded_broadcast(
        values.select(values.columns[0]).distinct().select(F.col(values.columns[0]).alias(f"_{name}"))
    )
    joined = df.join(known, probe == known[f"_{name}"], "left")
    flag = F.when(probe.isNotNull(), F.col(f"_{name}").isNotNull())
    return joined.withColumn(name, flag).drop(f"_{name}")


def with_label_flags(
    df: DataFrame, codebook: DataFrame, columns: Sequence[str] = S.CATEGORY_COLUMNS
) -> DataFrame:
    """Add ``_label_ok_<column>``: the value is exactly a codebook label of that variable."""
    out = df
    for column in columns:
        labels = codebook.where((F.col("variable") == column) & F.col("etiqueta").isNotNull())
        out = with_membership_flag(out, column, labels.select("etiqueta"), f"_label_ok_{column}")
    return out


def unknown_label(columns: Sequence[str] = S.CATEGORY_COLUMNS) -> Column:
    """True when some non-NULL category value is not a codebook label (needs ``with_label_flags``)."""
    bad = [F.coalesce(~F.col(f"_label_ok_{c}"), F.lit(False)) for c in columns]
    out = bad[0]
    for flag in bad[1:]:
        out = out | flag
    return out


def drop_label_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_label_ok_")])


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, NULL equal to NULL.

    Rows are dealt by all their columns first.  Removing repeats while reading would
    hold every row of a file's part in memory, and nearly all of them differ.
    """
    return df.repartition(*df.columns).distinct()


def rows_with_repeated_key(df: DataFrame, key: Sequence[str], name: str = "n") -> DataFrame:
    """One-row table: rows whose full non-NULL ``key`` is shared with another row.

    Both (all) rows of a repeated key count.  Keys are counted with a map-side
    partial aggregation and only the counts are summed, so no row is ever
    joined back and a key held by a huge number of rows stays cheap.
    """
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    per_key = df.where(complete).groupBy(*key).agg(n_rows().alias("_rows"))
    return per_key.where(F.col("_rows") > 1).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias(name)
    )


def unmatched_keys(
    fact: DataFrame, dimension: DataFrame, fact_key: str, dimension_key: str, name: str = "n"
) -> DataFrame:
    """Fact key values (NULL included) that match no dimension key, with their row counts.

    Counting first and anti-joining the counts means only one row per distinct
    key crosses the join.
    """
    counts = fact.groupBy(fact_key).agg(n_rows().alias(name))
    keys = dimension.select(F.col(dimension_key).alias("_dim_key")).where(F.col("_dim_key").isNotNull())
    if fits_broadcast(keys.distinct()):
        keys = F.broadcast(keys.distinct())
    else:
        keys = keys.distinct()
    return counts.join(keys, counts[fact_key] == keys["_dim_key"], "left_anti")


def repeated_dimension_keys(dimension: DataFrame, key: str, name: str = "n_names") -> DataFrame:
    """Dimension keys listed more than once (NULL ignored), with how often."""
    return (
        dimension.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(n_rows().alias(name))
        .where(F.col(name) >= 2)
    )
