"""Tabulation operators, independent of the survey schema.

Counts, sums, maxima, rankings, cross-tabulations (pivots), shares and
top-k.  All are hash aggregations with a map-side partial step, so each task
reduces its rows to one row per group before anything is shuffled: a group
holding a third of all rows costs no more shuffle than any other.  Windows
only ever run over already aggregated rows, except the per-group top-k, which
Spark limits on the map side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labour_analytics.functions.numbers import format_percent, percent

N = "n"


def n_rows() -> Column:
    return F.count(F.lit(1))


def count_rows(df: DataFrame, name: str = N) -> DataFrame:
    """One-row table with the number of rows (0 for an empty input)."""
    return df.agg(n_rows().alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = N) -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(n_rows().alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Sum per group.  Integers widen to long, NULLs are skipped, all-NULL is NULL."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name))


def max_by_group(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Largest value per group; NULL when all values are NULL."""
    return df.groupBy(*keys).agg(F.max(column).alias(name))


def conditional_count(
    df: DataFrame, keys: Sequence[str], conditions: dict[str, Column]
) -> DataFrame:
    """Rows matching each condition per group; groups with no match get 0, not a missing row."""
    return df.groupBy(*keys).agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def ranked(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``measure`` descending (NULL last), ties by ``keys`` ascending (NULL last)."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def rank_by(df: DataFrame, key: str, measure: Column, name: str = N) -> DataFrame:
    """One row per ``key`` with ``measure``, largest first, ties by key."""
    return ranked(df.groupBy(key).agg(measure.alias(name)), name, [key])


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of the ranking (a take-ordered, no full sort)."""
    return ranked(df, measure, keys).limit(k)


def top_one(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    return top_k(df, measure, keys, 1)


def pivot_table(
    df: DataFrame,
    rows: Sequence[str],
    pivot_column: str,
    values: Sequence[tuple[object, str]] | None,
    measure: Column | None = None,
) -> DataFrame:
    """Cross-tabulate: one row per ``rows`` group, one column per listed value.

    ``values`` lists ``(value, output column)``; a ``None`` value makes a
    column of NULL ``pivot_column`` rows.  Listing the values fixes the schema
    and spares the scan Spark otherwise runs to discover them.  Unlisted values
    count in no cell, and a cell with no rows is NULL, not 0.  ``values=None``
    discovers the values from the data instead (an extra scan; columns named
    by the values, NULL first as ``null``, then in binary string order).
    ``measure`` defaults to the row count.
    """
    if values is None:
        grouped = df.groupBy(*rows).pivot(pivot_column)
        out = grouped.agg(measure) if measure is not None else grouped.agg(n_rows())
        return out.orderBy(*rows)
    grouped = df.groupBy(*rows).pivot(pivot_column, [v for v, _ in values])
    out = grouped.agg(measure) if measure is not None else grouped.agg(n_rows())
    return out.toDF(*rows, *[name for _, name in values]).orderBy(*rows)


def share_within_group(
    df: DataFrame,
    groups: Sequence[str],
    category: str,
    categories: Sequence[str],
    name: str = "pct",
) -> DataFrame:
    """Each listed category's percentage of its group, over listed categories only.

    Rows whose category is NULL or unlisted are left out of numerator and
    denominator.  One row per (group, category) with at least one row.
    """
    counts = count_by(df.where(F.col(category).isin(*categories)), [*groups, category])
    total = F.sum(N).over(Window.partitionBy(*groups))
    return counts.withColumn(name, percent(F.col(N), total))


def share_of_total(df: DataFrame, category: str, name: str = "pct") -> DataFrame:
    """Each category value's percentage of all rows; NULL is a category of its own.

    The total is a window over the whole (already aggregated, one row per
    category) table, so the one-partition window sees only a few rows.
    """
    counts = count_by(df, [category])
    return counts.withColumn(name, percent(F.col(N), F.sum(N).over(Window.partitionBy())))


def share_of_listed(
    df: DataFrame,
    category: str,
    categories: Sequence[str | None],
    labels: Sequence[str] | None = None,
    name: str = "pct",
) -> DataFrame:
    """Percentage of all rows for each listed category, zeros kept.

    Exactly one row per listed category (``None`` lists the NULL category),
    with ``n`` possibly 0.  The denominator is every row, listed or not.  One
    aggregation computes all counts at once; the result is unpivoted into
    rows.  ``labels`` optionally renames the categories in the output.
    """
    value = F.col(category)
    counts = [
        F.count_if(value.isNull() if c is None else value == c).alias(f"_n{i}")
        for i, c in enumerate(categories)
    ]
    one_row = df.agg(n_rows().alias("_total"), *counts)
    shown = list(labels) if labels is not None else list(categories)
    stacked = []
    for i, label in enumerate(shown):
        stacked += [F.lit(label).cast("string"), F.col(f"_n{i}")]
    return one_row.select(
        F.col("_total"), F.stack(F.lit(len(shown)), *stacked).alias(category, N)
    ).select(category, N, percent(F.col(N), F.col("_total")).alias(name), "_total")


def with_percent_label(df: DataFrame, pct: str = "pct", name: str = "pct_label") -> DataFrame:
    """Add a printed label: the share rounded half up to three decimals and a '%'."""
    return df.withColumn(name, format_percent(F.col(pct), 3))


def counts_for_years(
    df: DataFrame, key: str, years: Sequence[int], year_column: str = "anio"
) -> DataFrame:
    """Rows per ``key`` for each chosen year, zero years kept.

    Every ``key`` with at least one row in any year appears once per chosen
    year, with 0 where that year has none.  The year test sits inside the
    aggregate (a conditional count), so it is one pass with no join.
    """
    year = F.col(year_column)
    per_key = df.groupBy(key).agg(*[F.count_if(year == y).alias(f"_y{i}") for i, y in enumerate(years)])
    stacked = []
    for i, y in enumerate(years):
        stacked += [F.lit(y), F.col(f"_y{i}")]
    long = per_key.select(F.stack(F.lit(len(years)), *stacked).alias(year_column, N), key)
    return long.select(year_column, key, N).orderBy(
        year_column, F.col(N).desc_nulls_last(), F.col(key).asc_nulls_last()
    )


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, name: str = "rango"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group in every
    task before the shuffle, so a huge group never reaches one task whole.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


def nearest_rank_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Sequence[tuple[object, int, int]],
    name: str = "cuantil",
) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per group, NULL values skipped.

    ``quantiles`` lists ``(label, numerator, denominator)``: quantile
    num/den is the value at position ceil(num * N / den) of the group's N
    values in ascending order, repeats included.  Values are first counted per
    distinct value, so the running totals run over distinct values, not rows:
    exact at any size, with no group ever sorted whole.  One row per (group,
    label) in the output, the quantile in ``value``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(n_rows().alias("_c"))
    by_value = Window.partitionBy(*groups).orderBy(value)
    running = counts.select(
        *groups,
        value,
        F.sum("_c").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*groups)).alias("_total"),
    )
    wanted = F.explode(
        F.array(*[F.struct(F.lit(q).alias("q"), F.lit(a).alias("a"), F.lit(b).alias("b")) for q, a, b in quantiles])
    ).alias("_q")
    # ceil(a * total / b) in integer arithmetic.
    targets = running.select("*", wanted).withColumn(
        "_position", F.expr("(_q.a * _total + _q.b - 1) div _q.b")
    )
    hit = targets.where(F.col("_upto") >= F.col("_position"))
    return hit.groupBy(*groups, F.col("_q.q").alias(name)).agg(F.min(value).alias(value))
