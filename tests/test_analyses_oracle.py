"""Every survey analysis against its SQL statement, run in DuckDB.

Run on the 0.01 table set and on the small odd set (NULLs, repeated rows,
repeated canton codes), so NULL groups, joins and zero rows are all covered.
"""

from __future__ import annotations

import pytest

from labour_analytics.plans import analyses as A
from labour_analytics.plans import survey_jobs as J
from tests.oracle import assert_same_rows

NAMES = [
    "minors_by_province",
    "minors_adequate_by_province",
    "minors_unpaid_by_province",
    "minors_unpaid_year_province",
    "min_age_unpaid_total",
    "min_age_unpaid_by_province",
    "min_age_unpaid_year_province",
    "age_bands_by_province",
    "age_bands_year_province",
    "income_by_province",
    "industry_income_top_provinces",
    "income_year_province",
    "max_income_by_occupation",
    "top_province_for_industry",
    "literacy_by_province",
    "literacy_area_share",
    "literacy_year_province",
    "status_by_year",
    "status_share_by_year",
    "unemployed_by_province",
    "unemployed_year_province",
    "open_unemployment_by_province",
    "employed_by_province",
    "employed_by_province_as_published",
    "employed_year_province",
    "employed_year_province_as_published",
    "adequate_by_province",
    "adequate_year_province",
    "adequate_total_by_province",
    "sector_by_year",
    "sector_share_by_year",
    "province_sector_by_year",
    "province_sector_share_by_year",
    "province_sector_rate",
    "province_unemployed_by_gender",
    "province_employed_by_gender",
    "province_employed_by_gender_as_published",
    "province_ethnicity_share",
    "province_ethnicity_table",
    "province_respondents",
    "survey_summary",
    "unemployment_rate_by_year",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job = getattr(J, name)
    sql = getattr(A, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
