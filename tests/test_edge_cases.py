"""Edge cases on small hand-built tables: decode, join, bands, NULL rules, ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.operators import tabulate as T
from labour_analytics.operators.prepare import decode_values, prepare_survey
from labour_analytics.plans import analyses as A
from tests.rows import cantons_df, provinces_df, respondent, respondents_df


def _survey(spark, rows, extra_cantons=()):
    return prepare_survey(respondents_df(spark, rows), cantons_df(spark, extra_cantons), provinces_df(spark))


def test_decode_passes_unknown_codes_through(spark):
    rows = [
        respondent(provincia="01", canton=101),
        respondent(provincia="1", canton=101),
        respondent(provincia="90", canton=9001),
        respondent(provincia=None, canton=101),
    ]
    got = sorted((r["provincia"] or "") for r in _survey(spark, rows).collect())
    assert got == ["", "1", "90", "Azuay"]
    by_map = decode_values(respondents_df(spark, rows), "provincia", S.PROVINCE_NAMES)
    assert sorted((r["provincia"] or "") for r in by_map.collect()) == ["", "1", "90", "Azuay"]


def test_join_drops_unmatched_and_doubles_repeated_codes(spark):
    rows = [respondent(canton=1101), respondent(canton=1199), respondent(canton=None)]
    survey = _survey(spark, rows, extra_cantons=[(1101, "Canton 11 otra grafía")])
    assert survey.count() == 2
    assert survey.columns == S.PREPARED_COLUMNS
    assert sorted(r["cantones"] for r in survey.collect()) == ["Canton 11", "Canton 11 otra grafía"]


def test_age_bands_are_inclusive(spark):
    ages = [14, 15, 17, 18, 30, 31, 50, 51, 70, 71, None]
    survey = _survey(spark, [respondent(edad=a) for a in ages])
    got = {r["banda"]: r["n"] for r in A.age_bands_by_province(survey).collect()}
    assert got == {"15-30": 4, "31-50": 2, "51-70": 2, "71+": 1}


def test_employed_filters(spark):
    statuses = [S.ADEQUATE, S.OPEN_UNEMPLOYMENT, S.HIDDEN_UNEMPLOYMENT, None]
    survey = _survey(spark, [respondent(condicion_actividad=s) for s in statuses])
    employed = A.province_employed_by_gender(survey).collect()
    published = A.province_employed_by_gender(survey, as_published=True).collect()
    unemployed = A.province_unemployed_by_gender(survey).collect()
    assert employed[0]["genero_1_hombre"] == 1
    assert published[0]["genero_1_hombre"] == 3
    assert unemployed[0]["genero_1_hombre"] == 2


def test_sector_shares_use_two_denominators(spark):
    sectors = [S.FORMAL, S.INFORMAL, None, None]
    survey = _survey(spark, [respondent(sectorizacion=s) for s in sectors])
    rate = {r["sectorizacion"]: r for r in A.province_sector_rate(survey).collect()}
    assert rate[S.FORMAL]["pct"] == 25.0
    assert rate[S.FORMAL]["pct_label"] == "25.000%"
    assert rate[None]["n"] == 2
    assert rate[S.DOMESTIC]["n"] == 0 and rate[S.DOMESTIC]["pct"] == 0.0
    share = {r["sectorizacion"]: r["pct"] for r in A.province_sector_share_by_year(survey).collect()}
    assert share == {S.FORMAL: 50.0, S.INFORMAL: 50.0}


def test_empty_province_gives_null_shares_without_error(spark):
    survey = _survey(spark, [respondent(provincia="01", canton=101)])
    rows = A.province_ethnicity_share(survey).collect()
    assert len(rows) == 8 and all(r["n"] == 0 and r["pct"] is None for r in rows)
    table = A.province_ethnicity_table(survey).collect()
    assert [r["etnia"] for r in table] == S.ETHNIC_SHORT_NAMES
    assert all(r["porcentaje"] is None for r in table)
    rate = A.province_sector_rate(survey).collect()
    assert len(rate) == 5 and all(r["pct"] is None and r["pct_label"] is None for r in rate)


def test_ethnicity_table_truncates(spark):
    # 1 of 3 rows: 33.333...% is printed as 33.33, 2 of 3 as 66.66 (not 66.67).
    rows = [respondent(etnia="1 - Indígena")] + [respondent(etnia="6 - Mestizo")] * 2
    table = {r["etnia"]: r["porcentaje"] for r in A.province_ethnicity_table(_survey(spark, rows)).collect()}
    assert table["Indigena"] == 33.33 and table["Mestizo"] == 66.66 and table["Otro"] == 0.0


def test_missing_year_is_null_in_pivot_but_zero_in_year_counts(spark):
    rows = [
        respondent(provincia="01", canton=101, anio=2015, condicion_actividad=S.OPEN_UNEMPLOYMENT),
        respondent(provincia="02", canton=201, anio=2017, condicion_actividad=S.OPEN_UNEMPLOYMENT),
    ]
    survey = _survey(spark, rows)
    wide = {r["anio"]: r for r in A.unemployed_year_province(survey).collect()}
    assert wide[2015]["azuay"] == 1 and wide[2015]["bolivar"] is None
    long = {(r["anio"], r["provincia"]): r["n"] for r in A.unemployed_by_province(survey).collect()}
    assert long == {
        (2015, "Azuay"): 1, (2017, "Azuay"): 0, (2019, "Azuay"): 0,
        (2015, "Bolivar"): 0, (2017, "Bolivar"): 1, (2019, "Bolivar"): 0,
    }


def test_null_sector_is_first_pivot_column(spark):
    survey = _survey(spark, [respondent(sectorizacion=None), respondent()])
    out = A.sector_by_year(survey)
    assert out.columns == ["anio", "sector_null", *S.SECTOR_COLUMNS]
    row = out.collect()[0]
    assert row["sector_null"] == 1 and row["sector_1_formal"] == 1 and row["sector_2_informal"] is None


def test_province_columns_in_binary_name_order(spark):
    out = A.literacy_year_province(_survey(spark, [respondent()]))
    names = out.columns[1:]
    assert names.index("carchi") < names.index("canar")
    assert len(names) == 24


def test_all_null_income_sums_to_null_and_sorts_last(spark):
    rows = [
        respondent(provincia="01", canton=101, ingreso_laboral=None),
        respondent(provincia="02", canton=201, ingreso_laboral=10),
    ]
    got = A.income_by_province(_survey(spark, rows)).collect()
    assert [(r["provincia"], r["total_income"]) for r in got] == [("Bolivar", 10), ("Azuay", None)]
    top = A.max_income_by_occupation(_survey(spark, [respondent(ingreso_laboral=None)])).collect()
    assert top[0]["max_income"] is None


def test_ties_go_to_the_first_name(spark):
    rows = [
        respondent(provincia="02", canton=201),
        respondent(provincia="01", canton=101),
        respondent(provincia=None, canton=101),
    ]
    got = A.top_province_for_industry(_survey(spark, rows)).collect()
    assert [(r["provincia"], r["n"]) for r in got] == [("Azuay", 1)]
    ranking = A.literacy_by_province(
        _survey(spark, [respondent(provincia=p, canton=c, nivel_de_instruccion=S.LITERACY_CENTRE)
                        for p, c in [("02", 201), (None, 101), ("01", 101)]])
    ).collect()
    assert [r["provincia"] for r in ranking] == ["Azuay", "Bolivar", None]


def test_rankings_are_ordered(spark, sf001):
    from labour_analytics.plans import survey_jobs as J

    rows = J.income_by_province(spark, sf001).collect()
    keys = [(-(r["total_income"] or -1), r["provincia"] is None, r["provincia"] or "") for r in rows]
    assert keys == sorted(keys)
    years = [r["anio"] for r in J.status_by_year(spark, sf001).collect()]
    assert years == sorted(years, key=lambda y: (y is not None, y))


def test_industry_top_provinces_can_be_pinned(spark):
    rows = [respondent(provincia=p, canton=int(p) * 100 + 1, ingreso_laboral=i)
            for p, i in [("01", 5), ("02", 50), ("03", 20)]]
    survey = _survey(spark, rows)
    computed = A.industry_income_top_provinces(survey, k=2).collect()
    assert [r["provincia"] for r in computed] == ["Bolivar", "Cañar"]
    pinned = A.industry_income_top_provinces(survey, provinces=["Azuay"]).collect()
    assert [r["provincia"] for r in pinned] == ["Azuay"]


@pytest.mark.parametrize("partitions", [1, 7])
def test_repartitioning_changes_nothing(spark, sf001, partitions):
    from labour_analytics.plans.survey_jobs import survey

    base = survey(spark, sf001)
    a = sorted(map(tuple, A.status_share_by_year(base).collect()))
    b = sorted(map(tuple, A.status_share_by_year(base.repartition(partitions)).collect()))
    assert a == b


def test_pivot_cells_add_up_to_cohort(spark, sf001):
    from labour_analytics.plans.survey_jobs import survey

    base = survey(spark, sf001)
    wide = A.literacy_year_province(base)
    cells = wide.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in wide.columns[1:]).alias("s"))
    total = sum(r["s"] for r in cells.collect())
    cohort = base.where(
        (F.col("nivel_de_instruccion") == S.LITERACY_CENTRE) & F.col("provincia").isin(*S.PROVINCE_NAMES.values())
    ).count()
    assert total == cohort


def test_employed_plus_unemployed_is_as_published(spark, sf001):
    from labour_analytics.plans.survey_jobs import survey

    base = survey(spark, sf001)
    e = {r["anio"]: r for r in A.province_employed_by_gender(base).collect()}
    u = {r["anio"]: r for r in A.province_unemployed_by_gender(base).collect()}
    p = {r["anio"]: r for r in A.province_employed_by_gender(base, as_published=True).collect()}
    for year, row in p.items():
        for c in S.GENDER_COLUMNS:
            assert (e.get(year, {}) and e[year][c] or 0) + (u.get(year) and u[year][c] or 0) == (row[c] or 0)


def test_count_rows_of_empty_input_is_zero(spark):
    empty = respondents_df(spark, [])
    assert T.count_rows(empty).collect()[0]["n"] == 0


def test_shares_add_up_to_100(spark, sf001):
    from labour_analytics.plans.survey_jobs import survey

    base = survey(spark, sf001)
    for table in [A.status_share_by_year(base), A.sector_share_by_year(base)]:
        for row in table.groupBy("anio").agg(F.sum("pct").alias("s")).collect():
            assert abs(row["s"] - 100.0) < 1e-9
    rate = A.province_sector_rate(base).agg(F.sum("pct").alias("s")).first()["s"]
    listed = base.where(F.col("provincia") == "Loja").where(
        F.col("sectorizacion").isNull() | F.col("sectorizacion").isin(*S.SECTOR_LABELS)
    ).count()
    assert abs(rate - 100.0 * listed / base.where(F.col("provincia") == "Loja").count()) < 1e-9


def test_age_bands_partition_ages_from_15(spark, sf001):
    from labour_analytics.plans.survey_jobs import survey

    base = survey(spark, sf001)
    banded = A.age_bands_by_province(base).agg(F.sum("n").alias("s")).first()["s"]
    assert banded == base.where(F.col("edad") >= 15).count()
    custom = A.age_bands_by_province(base, bands=[("15-24", 15, 24), ("25+", 25, None)])
    assert {r["banda"] for r in custom.collect()} == {"15-24", "25+"}
    assert custom.agg(F.sum("n")).first()[0] == banded


def test_pivot_values_can_be_overridden_or_discovered(spark):
    survey = _survey(spark, [respondent(sectorizacion=None), respondent(), respondent(sectorizacion=S.INFORMAL)])
    discovered = A.sector_by_year(survey, values=None)
    assert discovered.columns == ["anio", "null", S.FORMAL, S.INFORMAL]
    pinned = A.sector_by_year(survey, values=[(S.INFORMAL, "informal"), ("9 - Otro", "otro")])
    row = pinned.collect()[0]
    assert pinned.columns == ["anio", "informal", "otro"] and row["informal"] == 1 and row["otro"] is None


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from labour_analytics.operators.joins import fits_broadcast

    small = spark.createDataFrame([(i, "x" * 10) for i in range(50)], "k int, name string")
    assert fits_broadcast(small, max_rows=50)
    assert not fits_broadcast(small, max_rows=49)
    assert not fits_broadcast(small, max_rows=100, max_bytes=500)
    assert fits_broadcast(small, max_rows=100, max_bytes=50 * 26)
