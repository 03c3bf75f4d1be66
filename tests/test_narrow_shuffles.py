"""Copies and keys are found by positions and digests; results equal those of the plain ways."""

import os
import random
from collections import Counter

from pyspark.ml.classification import LogisticRegression

from firelake.operators import classifier, dedup
from firelake.operators.cleaning import median_of_stored, median_table
from firelake.operators.conform import key_violations
from firelake.operators.dedup import repeated_lines, with_first_position
from firelake.operators.keys import assign_keys, assign_keys_to_stored
from firelake.plans import jobs
from firelake.plans.curate import complete, curate_complete
from firelake.schemas import DATA_COLUMNS, RAW_SCHEMA
from firelake.settings import materialize, written_folders
from firelake.sources import staging
from firelake.sources.observations import read_delivered_csv
from firelake.streaming import weather as weather_stream
from tests.builders import observation_rows, reply, response, write_tables
from tests.support import assert_same_rows, data_dir, spark_rows


def test_repeated_lines_tell_nulls_apart(spark):
    """Few different values, so that lines often differ only in the place of a null."""
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1.0, 2.0]), rng.choice([None, 1.0, 2.0]), rng.choice([None, "", "a"])) for i in range(60)]
    lines = spark.createDataFrame(rows, "src_pos long, a double, b double, c string")
    expected = with_first_position(lines, ["a", "b", "c"]).where("src_pos > _first_pos").select("src_pos", "_first_pos")
    assert_same_rows(spark_rows(repeated_lines(lines, ["a", "b", "c"]))[1], spark_rows(expected)[1])


def test_keys_of_stored_rows_need_no_shuffle_of_rows(spark):
    for positions in (random.Random(4).sample(range(-300, 1500), 1200), [1, 2, 2, 3], [i * 10**9 for i in range(1200)]):
        rows = materialize(spark.createDataFrame([(p, str(p)) for p in positions], "src_pos long, t string"), "positions")
        keyed = assign_keys_to_stored(rows)
        assert sorted(r.foco_id for r in keyed.collect()) == list(range(1, len(positions) + 1))
        assert_same_rows(spark_rows(keyed)[1], spark_rows(assign_keys(rows))[1])
        if len(positions) == 1200 and max(positions) < 1500:
            assert "hashpartitioning" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_csv_copy_has_files_of_bounded_length(spark, scratch):
    lines = jobs.raw_observations(spark, data_dir("sf0.001"))
    staging.write_csv(lines, f"{scratch}/csv", rows_per_file=100)
    assert len([f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]) >= lines.count() / 100
    assert staging.read_csv(spark, f"{scratch}/csv", lines.schema).count() == lines.count()


def test_training_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    parts = []
    fit = LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    monkeypatch.setattr(classifier, "ROWS_PER_TASK", 100)
    scored = jobs.fire_occurrence_classifier(spark, data_dir("sf0.001")).count()
    assert parts[0] >= scored * 0.7 / 100


def test_current_weather_stream_keeps_no_state_beside_its_table(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables", responses=[response(1, 1, body=reply(20.0))])
    weather_stream.start_current_weather_stream(spark, f"{tables}/weather_responses.parquet", f"{scratch}/out").awaitTermination()
    assert not os.path.exists(f"{scratch}/out/_checkpoint_current/state")


def test_only_lines_with_copies_are_compared_as_whole_rows(spark, monkeypatch):
    lines = materialize(jobs.raw_observations(spark, data_dir("sf0.001")), "lines")
    expected, compared = spark_rows(dedup.dedup_rows(lines))[1], []
    plain = dedup.dedup_rows
    monkeypatch.setattr(dedup, "dedup_rows", lambda rows, *a: compared.append(rows.count()) or plain(rows, *a))
    assert_same_rows(spark_rows(dedup.dedup_stored(lines))[1], expected)
    assert 0 < compared[0] < lines.count() / 4
    zeros = materialize(spark.createDataFrame([(1, -0.0), (2, 5.0), (3, 5.0)], "src_pos long, a double"), "lines")
    assert sorted(str(r.a) for r in dedup.dedup_stored(zeros, ["a"]).collect()) == ["0.0", "5.0"]


def test_curation_of_stored_rows_shuffles_no_distinct_values(spark):
    rows = materialize(complete(jobs.raw_observations(spark, data_dir("sf0.001"))), "lines")
    with written_folders() as folders:
        curate_complete(rows, materialize_rows=False).collect()
    assert not [f for f in folders if "value_counts" in f]
    assert_same_rows(spark_rows(median_of_stored(rows))[1], spark_rows(median_table(rows))[1])


def test_shared_and_missing_keys_are_counted(spark):
    rng = random.Random(6)
    keys = [rng.choice([None, rng.randrange(-200, 200), rng.randrange(10**12)]) for _ in range(500)]
    for some in (keys, list(range(1, 500)), [None], []):
        bad = sum(n for k, n in Counter(some).items() if k is None or n > 1)
        checked = key_violations(spark.createDataFrame([(k,) for k in some], "foco_id long"), "foco_id")
        assert checked.first().linhas == bad


def test_lines_of_csv_files_are_placed_without_a_shuffle(spark, scratch):
    rows = observation_rows([(float(n), *[1.0] * 10, "campo", 0.0) for n in range(20)])
    lines = spark.createDataFrame(rows, RAW_SCHEMA).select(*DATA_COLUMNS)
    lines.repartition(3).write.option("header", True).csv(f"{scratch}/csv")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        read = read_delivered_csv(spark, f"{scratch}/csv", by_name=True)
        assert sorted(r.src_pos for r in read.collect()) == list(range(1, 21))
        assert "SortMergeJoin" not in read._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
