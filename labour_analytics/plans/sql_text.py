"""Building blocks of the SQL statements that state each analysis for DuckDB.

The statements run over the raw tables registered as views under their own
names; the tests compare each analysis with its statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from labour_analytics.operators.prepare import PREPARED_SURVEY_SQL


def quote(value: object) -> str:
    """A SQL literal for a string or number."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def in_list(column: str, values: Sequence[object]) -> str:
    return f"{column} IN ({', '.join(quote(v) for v in values)})"


def matches(column: str, value: object) -> str:
    return f"{column} IS NULL" if value is None else f"{column} = {quote(value)}"


def count_cells(column: str, values: Sequence[tuple[object, str]]) -> str:
    """One cross-tabulation column per value: its row count, NULL when 0."""
    return ",\n  ".join(
        f"CAST(NULLIF(COUNT(*) FILTER (WHERE {matches(column, v)}), 0) AS BIGINT) AS {name}"
        for v, name in values
    )


def sum_cells(column: str, measure: str, values: Sequence[tuple[object, str]]) -> str:
    """One cross-tabulation column per value: the sum of ``measure``, NULL when none."""
    return ",\n  ".join(
        f"CAST(SUM({measure}) FILTER (WHERE {matches(column, v)}) AS BIGINT) AS {name}"
        for v, name in values
    )


def with_survey(body: str) -> str:
    """``body`` preceded by the prepared survey as a ``survey`` CTE."""
    return f"WITH survey AS ({PREPARED_SURVEY_SQL})\n{body}"
