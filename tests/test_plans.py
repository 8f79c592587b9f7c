"""Physical plans: broadcast dimension joins, pruned scans, pushed filters, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from labour_analytics.plans import estimates, survey_jobs, table_jobs
from labour_analytics.plans.publish import read_prepared_survey, write_prepared_survey
from labour_analytics.plans import analyses as A
from labour_analytics.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["income_by_province", "literacy_year_province", "status_by_year", "province_sector_rate",
     "unemployed_by_province", "province_ethnicity_table"],
)
def test_survey_analyses_broadcast_dimensions_and_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(survey_jobs, name)(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_" in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = _plan(survey_jobs.literacy_by_province(spark, sf001))
    scan = [line for line in plan.splitlines() if "respondents.parquet" in line][0]
    assert "ReadSchema: struct<provincia:string,canton:int,nivel_de_instruccion:string>" in scan
    assert "EqualTo(nivel_de_instruccion" in scan


def test_prepared_table_prunes_years_and_pushes_provinces(spark, sf001, scratch):
    path = f"{scratch}/prepared-plan"
    write_prepared_survey(
        tables.respondents(spark, sf001), tables.cantons(spark, sf001), tables.provinces(spark, sf001), path
    )
    survey = read_prepared_survey(spark, path)
    plan = _plan(A.province_sector_share_by_year(survey.where("anio = 2019")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(anio" in scan and "EqualTo(provincia,Loja)" in scan


@pytest.mark.parametrize(
    "job", [table_jobs.dedupe_respondents, estimates.small_area_unemployment]
)
def test_repeats_are_removed_after_rows_are_dealt(spark, sf0001, job):
    steps = _plan(job(spark, sf0001)).splitlines()
    scan = next(i for i, step in enumerate(steps) if "FileScan" in step)
    above = [step for step in steps[:scan] if "Exchange" in step or "Aggregate" in step]
    assert "Exchange" in above[-1], above
