"""Staging round trips, the atomic two-table refresh and the JDBC load."""

import os

import pytest

from firelake.plans import io_jobs, jobs
from firelake.schemas import DATA_COLUMNS
from firelake.sources.observations import read_delivered_csv
from tests.builders import observation_rows, write_tables
from tests.support import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip_keeps_values_nulls_and_padding(spark, folder):
    base = data_dir(folder)
    _, back = spark_rows(io_jobs.csv_staging_round_trip(spark, base))
    _, raw = spark_rows(jobs.raw_observations(spark, base))
    # An empty cover comes back as NULL, as the source's own CSV round trip does.
    raw = [r[:14] + ((None if r[14] == "" else r[14]),) + r[15:] for r in raw]
    assert_same_rows(back, raw, rel=0.0)


def test_json_round_trip(spark):
    base = data_dir("sf0.01")
    _, back = spark_rows(io_jobs.json_staging_round_trip(spark, base))
    _, rows = spark_rows(jobs.curated_weather(spark, base))
    assert_same_rows(back, rows, rel=0.0)


def test_extract_keeps_every_row(spark):
    base = data_dir("odd")
    assert io_jobs.extract_observation_files(spark, base).count() == jobs.raw_observations(spark, base).count()


def test_refresh_publishes_both_tables_and_matches_lazy_load(spark):
    base = data_dir("sf0.001")
    audit = {r.stage: r.rows for r in io_jobs.refresh_and_report(spark, base).collect()}
    assert audit["loaded_foco_queimada"] == audit["complete"] == jobs.curated(spark, base).count()
    assert audit["loaded_clima_atual"] == audit["weather_sites"] == 36
    published = io_jobs.load_foco_queimada(spark, base).drop("data_carga")
    _, expected = spark_rows(jobs.loaded_facts(spark, base).drop("data_carga"))
    assert_same_rows(spark_rows(published)[1], expected, rel=0.0)


def test_resume_after_failed_refresh(spark):
    rows = io_jobs.resume_after_failed_refresh(spark, data_dir("sf0.001")).collect()
    assert [r.etapa for r in rows] == ["complete", "stopped_before_commit", "rerun"]
    assert all(r.esperado for r in rows)


def test_staged_jobs_write_and_return_their_copies(spark):
    base = data_dir("sf0.001")
    for staged, lazy in (
        (io_jobs.curate_observations, jobs.curate_observations_job),
        (io_jobs.rejected_observations, jobs.rejected_observations),
        (io_jobs.extract_current_weather, jobs.extract_current_weather_view),
        (io_jobs.curate_weather, jobs.curate_weather_view),
    ):
        assert_same_rows(spark_rows(staged(spark, base))[1], spark_rows(lazy(spark, base))[1], rel=0.0)
    from firelake.settings import workspace

    audit = spark.read.parquet(f"{workspace(spark)}/_audit_log").where("job = 'curate_observations'").collect()
    stages = {r.stage: r.rows for r in audit}
    assert stages["before_cleaning"] == 3000 and stages["after_cleaning"] == jobs.curated(spark, base).count()


def test_csv_keeps_quotes(spark, scratch):
    line = (1.0, 20.0, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, 'a"b, "c"', 0.0)  # made up for the test
    base = write_tables(spark, scratch, observation_rows([line]))
    assert io_jobs.csv_staging_round_trip(spark, base).first()["tipo_cobertura"] == 'a"b, "c"'


def test_delivered_csv_files_keep_their_line_order(spark, scratch):
    raw = jobs.raw_observations(spark, data_dir("sf0.001")).orderBy("src_pos").toPandas()
    columns = sorted(DATA_COLUMNS)
    cuts = [0, 40, 1500, len(raw)]
    for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        path = f"{scratch}/entrega{i}.csv"
        raw[columns].iloc[start:stop].to_csv(path, index=False)
        os.utime(path, (1_780_000_000 + i, 1_780_000_000 + i))
    read = read_delivered_csv(spark, scratch).orderBy("src_pos")
    assert [r.src_pos for r in read.select("src_pos").collect()] == list(range(1, len(raw) + 1))
    got = [tuple(r) for r in read.select(*columns).collect()]
    expected = [tuple(None if v is None or v != v or v == "" else v for v in row) for row in raw[columns].itertuples(index=False)]
    assert got == expected


def write_file(folder, name, text):
    with open(f"{folder}/{name}.csv", "w", newline="") as out:
        out.write(text)


def test_each_csv_file_has_its_own_column_order(spark, scratch):
    """Values made up for the test; text keeps padding, quotes and line breaks, and missing tokens count in text too."""
    covers = ["NA", '"NA"', "#N/A N/A", '""', "", '" mata\r\n"', '"a ""b"", c"', "na", "Null"]
    row = {c: str(i) for i, c in enumerate(DATA_COLUMNS)}
    lines = lambda names, values: "".join(",".join({**row, "tipo_cobertura": v, "ndvi": "-1.#IND"}[c] for c in names) + "\n" for v in values)
    for n, (names, values) in enumerate([(DATA_COLUMNS, covers[:5]), (DATA_COLUMNS[::-1], covers[5:])]):
        write_file(scratch, n, ",".join(names) + "\n" + lines(names, values))
    write_file(scratch, "2", ",".join(DATA_COLUMNS) + "\n")
    rows = read_delivered_csv(spark, scratch, by_name=True).orderBy("src_pos").collect()
    assert [(r.src_pos, r.tipo_cobertura) for r in rows] == list(enumerate([None] * 5 + [" mata\r\n", 'a "b", c', "na", "Null"], 1))
    assert {(r.mes, r.altitude_m, r.ocorrencia_foco, r.ndvi) for r in rows} == {(0.0, 10.0, 12.0, None)}


def test_cutting_a_csv_file_changes_nothing(spark, scratch):
    raw = jobs.raw_observations(spark, data_dir("sf0.001")).orderBy("src_pos").toPandas()[DATA_COLUMNS]
    results = []
    for n, cuts in enumerate([[0, 900, 3000], [0, 900, 901, 2000, 3000]]):
        os.mkdir(f"{scratch}/{n}")
        for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            raw.iloc[start:stop].to_csv(f"{scratch}/{n}/{i}.csv", index=False, columns=DATA_COLUMNS[i:] + DATA_COLUMNS[:i])
        results.append(spark_rows(io_jobs.refresh_from_csv(spark, f"{scratch}/{n}", data_dir("sf0.001")).drop("data_carga"))[1])
    assert_same_rows(*results, rel=0.0)
    assert_same_rows(results[0], spark_rows(jobs.loaded_facts(spark, data_dir("sf0.001")).drop("data_carga"))[1], rel=0.0)


def test_csv_file_without_a_column_fails(spark, scratch):
    write_file(scratch, "a", ",".join(DATA_COLUMNS[1:] + ["outra"]) + "\n" + ",".join("1" * 13) + "\n")
    with pytest.raises(Exception, match="lacks columns in .*a.csv: mes"):
        read_delivered_csv(spark, scratch).collect()
