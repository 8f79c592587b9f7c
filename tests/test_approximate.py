"""Approximate statistics and sampling, checked against exact brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labour_analytics.plans import table_jobs as J
from labour_analytics.plans.survey_jobs import survey


def _used_incomes(spark, tables_dir, keys):
    rows = (
        survey(spark, tables_dir)
        .where(F.col("ingreso_laboral").isNotNull() & (F.col("ingreso_laboral") != 999999))
        .select(*keys, "ingreso_laboral")
        .collect()
    )
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r["ingreso_laboral"])
    return {k: sorted(v) for k, v in groups.items()}


def _rank_ok(values, v, q):
    """Some position of ``v`` in the sorted values is within 1% of N of ceil(q * N)."""
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - target) <= 0.01 * n for p in positions)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_median_within_rank_bound(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = _used_incomes(spark, tables_dir, ["provincia"])
    got = J.approx_median_income_by_province(spark, tables_dir).collect()
    assert {(r["provincia"],) for r in got} == set(exact)
    for r in got:
        values = exact[(r["provincia"],)]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["median_income"], 0.5)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quantiles_within_rank_bound(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = _used_incomes(spark, tables_dir, ["anio", "sectorizacion"])
    got = J.approx_income_quantiles_by_sector(spark, tables_dir).collect()
    assert {(r["anio"], r["sectorizacion"]) for r in got} == set(exact)
    for r in got:
        values = exact[(r["anio"], r["sectorizacion"])]
        assert r["n"] == len(values)
        qs = [r["p25"], r["p50"], r["p75"], r["p90"]]
        assert qs == sorted(qs)
        for q, v in zip([0.25, 0.5, 0.75, 0.9], qs):
            assert _rank_ok(values, v, q)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_persons_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {r["anio"]: r for r in J.approx_distinct_persons_by_year(spark, tables_dir).collect()}
    resp = spark.read.parquet(f"{tables_dir}/respondents.parquet")
    exact = resp.groupBy("anio").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id_persona").alias("persons")
    ).collect()
    assert set(got) == {r["anio"] for r in exact}
    for r in exact:
        assert got[r["anio"]]["n_rows"] == r["rows"]
        assert abs(got[r["anio"]]["n_persons"] - r["persons"]) <= 0.05 * r["persons"]


def test_sample_is_reproducible_bounded_sub_multiset(spark, sf001):
    first = J.sample_respondents_by_province(spark, sf001)
    second = J.sample_respondents_by_province(spark, sf001)
    a, b = sorted(map(tuple, first.collect()), key=repr), sorted(map(tuple, second.collect()), key=repr)
    assert a == b
    full = survey(spark, sf001)
    assert first.columns == full.columns
    assert first.exceptAll(full).count() == 0
    sizes = {r["provincia"]: r["count"] for r in full.groupBy("provincia").count().collect()}
    kept = {r["provincia"]: r["count"] for r in first.groupBy("provincia").count().collect()}
    for province, n in sizes.items():
        expected = n * 0.01
        assert abs(kept.get(province, 0) - expected) <= 4 * math.sqrt(expected) + 1


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    def sample():
        return sorted(map(tuple, J.sample_respondents_by_province(spark, sf001).collect()), key=repr)

    whole = sample()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sample() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
