"""Publishing writes every analysis, and each written table equals the analysis."""

from __future__ import annotations

from labour_analytics.plans import survey_jobs as J
from labour_analytics.plans.publish import SURVEY_ANALYSES, publish_survey_results
from labour_analytics.sources import tables


def test_publish_writes_every_analysis(spark, sf0001, scratch):
    out = f"{scratch}/published"
    written = dict(
        publish_survey_results(
            spark,
            tables.respondents(spark, sf0001),
            tables.cantons(spark, sf0001),
            tables.provinces(spark, sf0001),
            out,
        )
    )
    assert set(written) == set(SURVEY_ANALYSES)
    for name in ["income_by_province", "status_by_year", "province_sector_rate"]:
        stored = spark.read.parquet(written[name])
        direct = getattr(J, name)(spark, sf0001)
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_prepared_table_is_written_in_order_of_province(spark, sf001):
    got = J.prepare_and_write(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, J.survey(spark, sf001).collect()), key=repr)
    for file in got.inputFiles():
        stored = [r["provincia"] or "" for r in spark.read.parquet(file).coalesce(1).select("provincia").collect()]
        assert stored == sorted(stored)


def test_delivery_jobs_write_all_their_outputs(spark, odd, scratch):
    from labour_analytics.plans import table_jobs

    bad = table_jobs.validate_survey_deliveries(spark, odd, f"{scratch}/checked").count()
    good = spark.read.parquet(f"{scratch}/checked/accepted")
    assert bad and good.count() and "provincia" in good.columns
    merged = table_jobs.upsert_survey_deliveries(spark, odd, f"{scratch}/merged")
    assert merged.count() > 0 and spark.read.parquet(f"{scratch}/merged/quarantine").count() == bad
