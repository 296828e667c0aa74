"""The end-to-end build writes four tables and a restarted build ends with the same tables."""

import os

from diaryfuse.plans.build import OUTPUT_TABLES, run_survey_build
from diaryfuse.sources.sinks import is_complete
from helpers import rows_of_spark


def test_restart_gives_the_same_tables(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = f"{scratch}/build"
    counts = {r.table_name: r.row_count for r in run_survey_build(spark, data_dir, out, seed=7).collect()}
    assert set(counts) == set(OUTPUT_TABLES)
    first = {name: rows_of_spark(spark.read.parquet(f"{out}/{name}")) for name in OUTPUT_TABLES}
    assert {name: len(rows) for name, rows in first.items()} == counts

    # A stop during the last write leaves that table without its commit marker.
    os.remove(f"{out}/fused_persons/_SUCCESS")
    assert not is_complete(spark, f"{out}/fused_persons")
    again = {r.table_name: r.row_count for r in run_survey_build(spark, data_dir, out, seed=7).collect()}
    assert again == counts
    for name in OUTPUT_TABLES:
        assert rows_of_spark(spark.read.parquet(f"{out}/{name}")) == first[name]


def test_other_seed_other_donors_same_people(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    run_survey_build(spark, data_dir, f"{scratch}/a", seed=1)
    run_survey_build(spark, data_dir, f"{scratch}/b", seed=2)
    fa = spark.read.parquet(f"{scratch}/a/fused_persons")
    fb = spark.read.parquet(f"{scratch}/b/fused_persons")
    assert sorted(r.IndividualID for r in fa.collect()) == sorted(r.IndividualID for r in fb.collect())
    assert rows_of_spark(fa.select("IndividualID", "match_tier")) == rows_of_spark(fb.select("IndividualID", "match_tier"))


def test_a_later_build_replaces_the_tables(spark, data_root, scratch):
    source, data, out = f"{data_root}/sf0.001", f"{scratch}/data", f"{scratch}/build"
    names = ("households", "individuals", "diary_days", "trips", "stages", "activity_respondents")
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    run_survey_build(spark, data, out, seed=1)
    first = rows_of_spark(spark.read.parquet(f"{out}/fused_persons"))
    people = spark.read.parquet(f"{source}/individuals.parquet")
    people.where("IndividualID % 2 = 0").write.mode("overwrite").parquet(f"{data}/individuals.parquet")
    run_survey_build(spark, data, out, seed=2)
    run_survey_build(spark, data, f"{scratch}/fresh", seed=2)
    second = rows_of_spark(spark.read.parquet(f"{out}/fused_persons"))
    assert 0 < len(second) < len(first)
    assert second == rows_of_spark(spark.read.parquet(f"{scratch}/fresh/fused_persons"))
    coverage = {r.tier: r.recipients for r in spark.read.parquet(f"{out}/match_coverage").collect()}
    assert coverage == dict.fromkeys((1, 2), spark.read.parquet(f"{out}/person_activity").count())
