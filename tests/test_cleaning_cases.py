"""Hand-derived cleaning cases: step order, NaN, truncation, medians, classes, storage rounding."""

import math

import pytest
from pyspark.sql import functions as F

from firelake.plans import jobs
from tests.builders import observation_rows, write_tables

NAN = math.nan
# The 13 data columns: mes, temperatura_c, umidade_relativa, velocidade_vento_kmh,
# precipitacao_mm, dias_sem_chuva, ndvi, indice_fwi, latitude, longitude, altitude_m,
# tipo_cobertura, ocorrencia_foco.
DIRTY = [
    (6.0, 33.0, 25.0, 10.0, 0.0, 21.9, 0.5, 24.0, -18.5, -50.0, 100.5, "cerrado", 1.0),
    (6.0, 33.0, 25.0, 10.0, 0.0, 21.9, 0.5, 24.0, -18.5, -50.0, 100.5, "cerrado", 1.0),
    (6.0, 33.0, 25.0, 10.0, 0.0, 21.9, 0.5, 24.0, -18.5, -50.0, 100.5, " Cerrado ", 1.0),
    (1.0, None, 80.0, 99.0, 0.0, 0.0, 0.5, 99.0, -18.5, -50.0, 100.5, "floresta", 0.0),
    (5.0, 30.0, 30.0, None, 0.0, 20.9, 0.5, 11.96, -18.5, -50.0, 100.5, "PASTAGEM", 0.0),
    (9.0, 28.0, 60.0, 20.0, 0.0, 3.0, 0.5, 12.0, -18.5, -50.0, 100.5, "urbano", 1.0),
    (10.0, 27.0, 70.0, 40.0, 0.0, 0.0, 0.5, None, -18.5, -50.0, 100.5, "floresta", 0.0),
    (4.0, 26.0, 75.0, NAN, 0.0, 1.0, 0.5, 18.0, -18.5, -50.0, 100.5, "agricultura", 0.0),
    (2.0, 25.0, None, 99.0, 0.0, 0.0, 0.5, 99.0, -18.5, -50.0, 100.5, "floresta", 0.0),
    (None, 25.0, 80.0, 99.0, 0.0, 0.0, 0.5, 99.0, -18.5, -50.0, 100.5, "floresta", None),
]


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("dirty")), observation_rows(DIRTY))


def test_curated_rows_follow_the_step_order(spark, dirty):
    rows = jobs.curated(spark, dirty).orderBy("foco_id").collect()
    got = [(r.foco_id, r.velocidade_vento_kmh, r.dias_sem_chuva, r.indice_fwi, r.tipo_cobertura, r.risco_classe) for r in rows]
    assert got == [
        (1, 10.0, 21, 24.0, "cerrado", "critico"),
        (2, 10.0, 21, 24.0, "cerrado", "critico"),
        (3, 15.0, 20, 11.96, "pastagem", "baixo"),
        (4, 20.0, 3, 12.0, "urbano", "moderado"),
        (5, 40.0, 0, 18.0, "floresta", "alto"),
        (6, 15.0, 1, 18.0, "agricultura", "alto"),
    ]


def test_storage_rounding_and_reports(spark, dirty):
    loaded = jobs.loaded_facts(spark, dirty)
    assert {r.altitude_m for r in loaded.collect()} == {101}
    fwi = {r.foco_id: float(r.indice_fwi) for r in loaded.collect()}
    assert fwi[3] == 12.0
    seasons = {r.estacao: r.taxa_foco_pct for r in jobs.season_comparison(spark, dirty).collect()}
    assert seasons == {"Estacao seca": 75.0, "Estacao umida": 0.0}
    assert [r.foco_id for r in jobs.critical_conditions(spark, dirty).collect()] == [1, 2]
    conflicts = {(r.risco_classe, r.classe_pelo_gravado): r.linhas for r in jobs.risk_class_rounding_conflicts(spark, dirty).collect()}
    assert conflicts == {("baixo", "moderado"): 1}


def test_rejected_rows_and_reasons(spark, dirty):
    got = {(r.src_pos, r.motivo, r.duplicado_de) for r in jobs.rejected_observations(spark, dirty).collect()}
    assert got == {(2, "duplicate", 1), (4, "incomplete", None), (9, "incomplete", None), (10, "incomplete", None)}


def test_null_month_after_cleaning_fails(spark, tmp_path):
    row = (None, 25.0, 80.0, 9.0, 0.0, 1.0, 0.5, 9.0, -10.0, -50.0, 10.0, "floresta", 0.0)
    folder = write_tables(spark, str(tmp_path), observation_rows([row]))
    assert [r.problema for r in jobs.validate_integer_columns(spark, folder).collect()] == ["mes"]
    with pytest.raises(Exception, match="null integer column"):
        jobs.monthly_fire_rate(spark, folder).collect()


def test_exact_rates_and_means(spark, tmp_path):
    # 23 fires in 80 rows is 28.75%, which rounds half away from zero to 28.8.
    base = (1.0, 20.0, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, "floresta")
    lines = [base + (1.0 if i < 23 else 0.0,) for i in range(80)]
    lines = [(l[0], l[1] + i * 0.001) + l[2:] for i, l in enumerate(lines)]
    folder = write_tables(spark, str(tmp_path), observation_rows(lines))
    (row,) = jobs.monthly_fire_rate(spark, folder).collect()
    assert (row.total_observacoes, row.total_focos, row.taxa_foco_pct) == (80, 23, 28.8)


def test_mean_of_many_tenths_is_exact(spark, tmp_path):
    # 10,000 values of 0.1 and 10,001 of 0.0: the exact mean 0.04999... rounds to 0.0.
    lines = []
    for i in range(20_001):
        temp = 0.1 if i < 10_000 else 0.0
        lines.append((1.0, temp, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, float(i), "floresta", 0.0))
    folder = write_tables(spark, str(tmp_path), observation_rows(lines))
    (row,) = jobs.season_comparison(spark, folder).collect()
    assert row.temp_media == 0.0


def test_months_tied_for_fifth_keep_the_lower_month(spark, tmp_path):
    lines = []
    for mes in range(1, 8):
        for k in range(3 if mes <= 4 else 1):
            lines.append((float(mes), 20.0 + k, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, "floresta", 1.0))
    folder = write_tables(spark, str(tmp_path), observation_rows(lines))
    got = [(r.mes, r.total_focos) for r in jobs.top_fire_months(spark, folder).collect()]
    assert got == [(1, 3), (2, 3), (3, 3), (4, 3), (5, 1)]


def test_keys_do_not_depend_on_partitioning(spark):
    from tests.support import data_dir

    base = data_dir("sf0.001")
    raw = jobs.raw_observations(spark, base)
    from firelake.operators.keys import assign_keys
    from firelake.plans.curate import complete

    rows = complete(raw).select("src_pos")
    for buckets in (1, 3, 64):
        keyed = assign_keys(rows.repartition(5), "foco_id", buckets=buckets).orderBy("src_pos").collect()
        assert [r.foco_id for r in keyed] == list(range(1, len(keyed) + 1))


def test_all_null_column_stays_null(spark, tmp_path):
    lines = [(1.0, 20.0 + i, 50.0, 1.0, 0.0, 1.0, 0.5, None, -10.0, -50.0, 10.0, "floresta", 0.0) for i in range(3)]
    folder = write_tables(spark, str(tmp_path), observation_rows(lines))
    rows = jobs.curated(spark, folder).collect()
    assert {r.indice_fwi for r in rows} == {None}
    assert {r.risco_classe for r in rows} == {"critico"}
    medians = {r.coluna: (r.mediana, r.preenchidos) for r in jobs.impute_medians(spark, folder).collect()}
    assert medians["indice_fwi"] == (None, 3)


def test_interpolated_median(spark, tmp_path):
    lines = [(1.0, 20.0 + i, 50.0, w, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, "floresta", 0.0) for i, w in enumerate([1.0, 2.0, 3.0, 10.0])]
    folder = write_tables(spark, str(tmp_path), observation_rows(lines))
    medians = {r.coluna: r.mediana for r in jobs.impute_medians(spark, folder).collect()}
    assert medians["velocidade_vento_kmh"] == 2.5


def test_land_cover_normalisation(spark, tmp_path):
    covers = ["　Cerrado\t", "CERRADO", " várzea ", "VÁRZEA", "   ", "", None, "mata  atlântica\n"]
    lines = [(1.0, 20.0 + i, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, c, 0.0) for i, c in enumerate(covers)]
    folder = write_tables(spark, str(tmp_path), observation_rows(lines))
    got = {r.tipo_cobertura_bruta: r.cobertura_normalizada for r in jobs.normalize_land_cover(spark, folder).collect()}
    assert got["　Cerrado\t"] == "cerrado" and got["CERRADO"] == "cerrado"
    assert got[" várzea "] == "várzea" and got["VÁRZEA"] == "várzea"
    assert got["   "] is None and got[""] is None and got[None] is None
    assert got["mata  atlântica\n"] == "mata  atlântica"


def test_overlong_cover_is_counted(spark, tmp_path):
    lines = [(1.0, 20.0, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, "x" * 21, 0.0),
             (1.0, 9999.95, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, "cerrado", 0.0)]
    folder = write_tables(spark, str(tmp_path), observation_rows(lines))
    got = {r.regra: r.linhas for r in jobs.validate_load_constraints(spark, folder).collect()}
    assert got == {"decimal_overflow": 1, "text_too_long": 1, "key_invalid": 0}
    with pytest.raises(Exception):
        jobs.loaded_facts(spark, folder).select(F.col("temperatura_c")).collect()
