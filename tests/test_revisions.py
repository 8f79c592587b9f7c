"""Versions, past figures and repaired lines against their SQL statements and made-up deliveries."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from labour_analytics import schema as S
from labour_analytics.plans import deliveries, population, revisions, table_jobs
from labour_analytics.sources import tables
from tests.oracle import assert_same_rows
from tests.rows import respondent

NAMES = ["respondent_version_history", "repair_survey_deliveries", "survey_as_of"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(getattr(revisions, name)(spark, tables_dir), tables_dir, getattr(revisions, f"{name.upper()}_SQL"))


def test_current_versions_are_the_merged_survey(spark, odd):
    current = revisions.respondent_version_history(spark, odd).where("valid_to IS NULL").select(*S.SURVEY_COLUMNS)
    merged = table_jobs.upsert_survey_deliveries(spark, odd).distinct()
    assert Counter(map(tuple, current.collect())) == Counter(map(tuple, merged.collect()))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_first_and_last_dates_show_the_figures_before_and_after(spark, odd, zone):
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = revisions.survey_as_of(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    report = population.revision_report_by_province(spark, odd).collect()
    for date, side in ((min(r["fecha"] for r in rows), "before"), (max(r["fecha"] for r in rows), "after")):
        found = {(r["anio"], r["provincia"]): (r["n"], r["total_income"], r["pct_unemployed"]) for r in rows if r["fecha"] == date}
        wanted = {(r["anio"], r["provincia"]): (r[f"n_{side}"], r[f"total_income_{side}"], r[f"pct_unemployed_{side}"]) for r in report if r[f"n_{side}"]}
        assert found == wanted


def line(person: int, income: object = 100, weight: str = "1.5", area: str = "1 - Urbana") -> str:
    """A made-up delivery line of one person in March 2020."""
    values = dict.fromkeys(S.SURVEY_COLUMNS, "") | {
        "id_persona": person, "anio": 2020, "mes": 3, "ingreso_laboral": income, "factor_expansion": weight, "area": area
    }
    return "\t".join(map(str, values.values()))


def delivered(spark, *texts: tuple[dt.datetime, str]):
    rows = [(i, "entrega.tsv", i + 2, moment, text) for i, (moment, text) in enumerate(texts)]
    return spark.createDataFrame(rows, S.SURVEY_LINES_SCHEMA)


def day(n: int) -> dt.datetime:
    return dt.datetime(2020, 5, n, tzinfo=dt.timezone.utc)


def test_only_changes_begin_a_version(spark):
    codebook = spark.createDataFrame([("area", "1 - Urbana", 1)], S.CODEBOOK_SCHEMA)
    base = deliveries.read_survey_lines(delivered(spark, (day(1), line(1)), (day(1), line(2, 5)), (day(1), line(2, 6)), (day(1), line(3)))).drop("id_linea")
    lines = delivered(spark, (day(2), line(1)), (day(3), line(1, 7)), (day(4), line(1, 7)), (day(5), line(1)), (day(2), line(2, 6)), (day(2), line(4, 1)), (day(2), line(4, 2)))
    found = revisions.version_history(base.union(base), lines, codebook)
    days = lambda t: t and t.day
    assert sorted(((int(r["id_persona"]), r["ingreso_laboral"], days(r["valid_from"]), days(r["valid_to"])) for r in found.collect()), key=str) == [
        (1, 100, 5, None), (1, 100, None, 3), (1, 7, 3, 5), (2, 5, None, 2), (2, 6, 2, None), (2, 6, None, 2), (3, 100, None, None), (4, 2, 2, None)
    ]


def test_rows_without_a_full_key_appear_once_and_stay(spark):
    codebook = spark.createDataFrame([("area", "1 - Urbana", 1)], S.CODEBOOK_SCHEMA)
    without = [respondent(**v) for v in (
        {"id_persona": None}, {"id_persona": None, "edad": None}, {"anio": None}, {"mes": None, "area": "a", "genero": None}, {"mes": None, "area": None, "genero": "a"}
    )]
    replaced = [respondent(id_persona=Decimal(1), anio=2020, mes=3, edad=age) for age in (30, None)]
    base = spark.createDataFrame((without + replaced) * 3, S.RESPONDENTS_SCHEMA)
    found = revisions.version_history(base, delivered(spark, (day(2), line(1))), codebook).collect()
    versions = Counter((tuple(r)[:17], r["valid_to"] and r["valid_to"].day) for r in found if r["valid_from"] is None)
    assert versions == Counter([(r, None) for r in without] + [(r, 2) for r in replaced]) and len(found) == 8


def test_history_holds_the_rows_of_a_task_once(spark, odd):
    """One sort after the shuffle serves the removal of repeats, the windows and the folders by year."""
    history = revisions.version_history(tables.respondents(spark, odd), tables.survey_lines(spark, odd), tables.codebook(spark, odd))
    plan = history.sortWithinPartitions("anio")._jdf.queryExecution().executedPlan().toString()
    after_shuffle = plan.split("REPARTITION_BY_COL")[0]
    assert after_shuffle.count("Sort [") == 1 and "Aggregate" not in after_shuffle


def test_spelling_is_repaired_but_accents_count(spark):
    labels = [("area", "1 - Urbána", 1), ("area", "2 - Rural", 2), ("area", "2 - RURAL", 3), ("area", "3 - Mixta", 4)]
    codebook = spark.createDataFrame(labels, S.CODEBOOK_SCHEMA)
    texts = [
        line(1, area="1 - URBÁNA"), line(2, area=" 3 - mixta "), line(3, area="1 - urbana"), line(4, area="2 - rural"), line(5, "NA", "1,5", "3 - Mixta") + "\r",
        line(6, weight="1,000,5"), line(7, weight="1,5\r") + "\r", line(8, area="3 - Mixta"), line(9) + "\t",
    ]
    repaired = revisions.repaired_lines(delivered(spark, *((day(1), t) for t in texts)), codebook).collect()
    good = {int(r["id_persona"]): (r["area"], r["ingreso_laboral"], r["factor_expansion"]) for r in repaired if r["motivo"] is None}
    assert good == {1: ("1 - Urbána", 100, 1.5), 2: ("3 - Mixta", 100, 1.5), 5: ("3 - Mixta", None, 1.5)}
    assert sorted(r["reason"] for r in repaired if r["motivo"]) == ["bad_label", "bad_label", "bad_number", "bad_number", "field_count"]


def test_late_lines_are_counted_alike_in_every_time_zone(spark):
    codebook = spark.createDataFrame([("area", "1 - Urbana", 1)], S.CODEBOOK_SCHEMA)
    due = dt.datetime(2020, 5, 31, tzinfo=dt.timezone.utc)
    lines = delivered(spark, (due - dt.timedelta(minutes=30), line(1)), (due, line(2)), (due + dt.timedelta(seconds=1), line(3)))
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        try:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert deliveries.late_delivery_report(lines, codebook).first()["n_late"] == 1
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
