"""Population jobs against their SQL statements, run in DuckDB."""

from __future__ import annotations

import pytest

from labour_analytics.plans import population as P
from tests.oracle import assert_same_rows

NAMES = [
    "weighted_income_by_province",
    "income_inequality_by_province",
    "unemployment_precision_by_province",
    "panel_attrition_by_province",
    "revision_report_by_province",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(getattr(P, name)(spark, tables_dir), tables_dir, getattr(P, f"{name.upper()}_SQL"))
