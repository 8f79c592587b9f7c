"""The command line runs the validation job end to end."""

from __future__ import annotations

from labour_analytics.__main__ import main


def test_validate_command_writes_both_reports(spark, odd, scratch):
    out = f"{scratch}/cli-validate"
    main(["validate", odd, out])
    rules = {r["regla"]: r["n"] for r in spark.read.parquet(f"{out}/validate_respondents").collect()}
    assert len(rules) == 6 and rules["clave_repetida"] > 0
    assert spark.read.parquet(f"{out}/validate_survey_deliveries").count() > 0


def test_upsert_command_writes_the_merged_table(spark, odd, scratch):
    from labour_analytics import schema as S
    from labour_analytics.plans import deliveries
    from labour_analytics.sources import tables

    target, quarantine = f"{scratch}/cli-upsert", f"{scratch}/cli-quarantine"
    main(["upsert", odd, target, quarantine])
    written = spark.read.parquet(target).select(*S.SURVEY_COLUMNS)
    direct = deliveries.upsert_survey_deliveries(
        tables.respondents(spark, odd), tables.survey_lines(spark, odd), tables.codebook(spark, odd)
    )
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)
    assert spark.read.parquet(quarantine).count() > 0
