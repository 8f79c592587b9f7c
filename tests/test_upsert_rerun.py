"""The batch upsert writes the merged table and the quarantine, and a rerun changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.operators.deliveries import upsert
from labour_analytics.plans import deliveries as D
from labour_analytics.sources import tables


def _rows(df):
    return sorted(map(tuple, df.select(*S.SURVEY_COLUMNS).collect()), key=repr)


def test_upsert_is_idempotent(spark, odd, scratch):
    lines, codebook = tables.survey_lines(spark, odd), tables.codebook(spark, odd)
    first, second = f"{scratch}/upsert-1", f"{scratch}/upsert-2"
    D.write_upsert(tables.respondents(spark, odd), lines, codebook, first, f"{scratch}/quarantine-1")
    merged = spark.read.parquet(first)
    D.write_upsert(merged, lines, codebook, second, f"{scratch}/quarantine-2")
    assert _rows(spark.read.parquet(second)) == _rows(merged)
    assert _rows(merged) == _rows(D.upsert_survey_deliveries(tables.respondents(spark, odd), lines, codebook))
    quarantine = spark.read.parquet(f"{scratch}/quarantine-1")
    assert quarantine.count() == D.validate_survey_deliveries(lines, codebook).count() > 0


def test_lines_are_read_once_and_repeated_bad_lines_stay(spark, odd, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    once, codebook, people = tables.survey_lines(spark, odd), tables.codebook(spark, odd), tables.respondents(spark, odd)
    twice = once.unionByName(once)
    D.write_upsert(people, twice.mapInArrow(counted, twice.schema), codebook, f"{scratch}/upsert-twice", f"{scratch}/quarantine-twice")
    assert read.value == twice.count()
    bad = spark.read.parquet(f"{scratch}/quarantine-twice").collect()
    assert sorted(bad, key=repr) == sorted(2 * D.validate_survey_deliveries(once, codebook).collect(), key=repr)
    assert _rows(spark.read.parquet(f"{scratch}/upsert-twice")) == _rows(D.upsert_survey_deliveries(people, once, codebook))


def test_few_changes_read_the_target_once(spark, scratch):
    rows = [(1, 1, "old"), (1, 1, "old"), (2, 1, "old"), (None, 1, "old"), (1, None, "old"), (None, None, "old")]
    schema = "person long, wave int, answer string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/few-target")
    merged = upsert(spark.read.parquet(f"{scratch}/few-target"), spark.createDataFrame([(1, 1, "new"), (3, 1, "new")], schema), ["person", "wave"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted([*rows[2:], (1, 1, "new"), (3, 1, "new")], key=repr)
    assert plan.count("FileScan") == 1


def test_many_changes_do_not_shuffle_the_whole_target(spark, scratch):
    target = spark.range(300_000).select(
        F.when(F.col("id") % 10 > 0, F.col("id")).alias("person"), (F.col("id") % 4).cast("int").alias("wave"), F.lit("old").alias("answer")
    )
    target = target.unionByName(target.where("person < 1000"))  # repeated keys
    # Over 200,000 changed keys; those up to 299,999 have a row in the target.
    changed = spark.range(297_000, 510_000).select(
        F.col("id").alias("person"), (F.col("id") % 4).cast("int").alias("wave"), F.lit("new").alias("answer")
    )
    target.write.parquet(f"{scratch}/many-target")
    changed.write.parquet(f"{scratch}/many-changes")
    target, changed = spark.read.parquet(f"{scratch}/many-target"), spark.read.parquet(f"{scratch}/many-changes")
    broadcast_size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = upsert(target, changed, ["person", "wave"])
        got = merged.groupBy("answer").agg(F.count("*"), F.count("person"), F.sum("person")).orderBy("answer").collect()
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_size)
    kept = [i for i in range(297_000) if i % 10] + [i for i in range(1000) if i % 10]
    assert [tuple(r) for r in got] == [
        ("new", 213_000, 213_000, sum(range(297_000, 510_000))),
        ("old", len(kept) + 30_000, len(kept), sum(kept)),
    ]
    # Whole rows of the target are shuffled only after a join that looks for marks.
    shuffles = [part.split("FileScan")[:2] for part in plan.split("Exchange hashpartitioning(person")[1:]]
    whole = [above for above, scan in shuffles if "answer" in scan.splitlines()[0]]
    assert whole and all("LeftSemi" in above for above in whole)


def test_written_parts_are_small_and_the_setting_returns(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        for size, used in (("128MB", str(D.WRITTEN_PART_BYTES)), ("100k", "100k")):
            spark.conf.set(name, size)
            with D._small_parts(spark):
                assert spark.conf.get(name) == used
            assert spark.conf.get(name) == size
    finally:
        spark.conf.set(name, before)
