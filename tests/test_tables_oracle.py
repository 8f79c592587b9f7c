"""Data-quality and delivery jobs against their SQL statements, run in DuckDB."""

from __future__ import annotations

import pytest

from labour_analytics.plans import data_quality as Q
from labour_analytics.plans import deliveries as D
from labour_analytics.plans import table_jobs as J
from tests.oracle import assert_same_rows

CASES = [
    ("dedupe_respondents", Q),
    ("validate_respondents", Q),
    ("unmatched_canton_rows", Q),
    ("duplicate_canton_codes", Q),
    ("read_survey_lines", D),
    ("validate_survey_deliveries", D),
    ("upsert_survey_deliveries", D),
    ("late_delivery_report", D),
]


@pytest.mark.parametrize("name,module", CASES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, module, tables):
    tables_dir = request.getfixturevalue(tables)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same_rows(getattr(J, name)(spark, tables_dir), tables_dir, sql)
