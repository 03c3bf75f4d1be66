"""The published tables by name: they follow each refresh, and one run of the reports stays on one."""

import pytest

from firelake.plans import io_jobs, jobs, reports
from firelake.settings import workspace
from firelake.sources import named_tables
from tests.builders import observation_rows, write_tables
from tests.support import assert_same_rows, data_dir, spark_rows


def small_delivery(spark, folder, n):
    """n observations made up for the test."""
    lines = [(1.0 + i, 20.0, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, "teste", 1.0) for i in range(n)]
    return write_tables(spark, f"{folder}/{n}", observation_rows(lines), sites=[(1, "Boia 1", -10.0, -30.0)])


@pytest.fixture()
def database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS nomes")
    return "nomes"


def test_tables_of_others_are_never_dropped(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS alheio")
    spark.sql("CREATE TABLE IF NOT EXISTS alheio.foco_queimada (x INT) USING parquet")
    with pytest.raises(named_tables.NotOurTable):
        named_tables.recreate_tables(spark, "alheio", scratch)
    assert spark.table("alheio.foco_queimada").columns == ["x"]
    with pytest.raises(Exception, match="SCHEMA_NOT_FOUND|not.*found"):
        named_tables.recreate_tables(spark, "ausente", scratch)


def test_cells_hold_all_seven_reports(spark):
    base = data_dir("sf0.001")
    cells = io_jobs.report_published_tables(spark, base).collect()
    for number, name in enumerate(reports.SEVEN_REPORTS, 1):
        columns, expected = spark_rows(getattr(jobs, name)(spark, base))
        found = {(c.linha, c.coluna): c.texto if c.numero is None else c.numero for c in cells if c.consulta == number}
        assert len(found) == len(expected) * len(columns)
        assert_same_rows([[found[i, c] for c in columns] for i in range(1, len(expected) + 1)], expected, ordered=True)


def test_recreated_and_refreshed_tables(spark):
    rows = {(r.tabela, r.coluna): r for r in io_jobs.recreate_target_tables(spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 26 and {r.linhas_criada for r in rows.values()} == {0}
    assert rows["clima_atual", "clima_id"].linhas == 36 and rows["foco_queimada", "foco_id"].nulos == 0
    assert spark.table(f"{named_tables.configured_database(spark)}.foco_queimada").count() == rows["foco_queimada", "mes"].linhas
    assert workspace(spark) in spark.table("foco_queimada").inputFiles()[0]
