"""Combinations of conditions under which fires are most frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from firelake.functions.numeric import percent
from firelake.functions.risk import season
from firelake.settings import materialize

CONDITIONS = ["estacao", "tipo_cobertura", "risco_classe", "ar_seco", "seca_longa"]


def fire_condition_patterns(facts: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """Patterns of one to five fixed conditions with a higher fire rate than every more general pattern.

    A pattern needs ``min_share_pct`` per cent of all rows. Conditions left open are NULL; rows without a
    land cover count only where it is open. Rows are first reduced to one per combination of
    values, which then counts for each of the 32 choices of fixed conditions.
    """
    dry, long = F.col("umidade_relativa") < 30, F.col("dias_sem_chuva") > 20
    described = facts.select(
        season("mes").alias("estacao"), "tipo_cobertura", "risco_classe", dry.alias("ar_seco"), long.alias("seca_longa"), "ocorrencia_foco")
    combined = described.groupBy(*CONDITIONS).agg(F.count("*").alias("registros"), F.sum("ocorrencia_foco").alias("focos"))
    fixed = [F.col("escolha").bitwiseAND(1 << i) > 0 for i in range(len(CONDITIONS))]
    choices = combined.withColumn("escolha", F.explode(F.sequence(F.lit(0), F.lit((1 << len(CONDITIONS)) - 1))))
    for condition, is_fixed in zip(CONDITIONS, fixed):
        choices = choices.where(~is_fixed | F.col(condition).isNotNull()).withColumn(condition, F.when(is_fixed, F.col(condition)))
    patterns = materialize(choices.groupBy("escolha", *CONDITIONS).agg(F.sum("registros").alias("registros"), F.sum("focos").alias("focos")), "fire_patterns")
    rows = patterns.where("escolha = 0").select(F.col("registros").alias("total"))
    frequent = patterns.where("escolha > 0").crossJoin(F.broadcast(rows)).where(F.col("registros") * 100 >= F.col("total") * min_share_pct)
    # Every pattern that opens some of the conditions
    opened = F.filter(F.sequence(F.lit(0), F.col("escolha") - 1), lambda choice: choice.bitwiseAND(F.col("escolha")) == choice)
    general = frequent.withColumn("aberta", F.explode(opened)).alias("p")
    same = F.col("p.aberta") == F.col("g.escolha")
    for i, condition in enumerate(CONDITIONS):
        same &= F.when(F.col("p.aberta").bitwiseAND(1 << i) > 0, F.col(f"p.{condition}")).eqNullSafe(F.col(f"g.{condition}"))
    no_better = F.col("p.focos") * F.col("g.registros") <= F.col("g.focos") * F.col("p.registros")
    dull = general.join(patterns.alias("g"), same).where(no_better).select("p.escolha", *[f"p.{c}" for c in CONDITIONS]).distinct().alias("d")
    kept = frequent.alias("f")
    drop = F.col("f.escolha") == F.col("d.escolha")
    for condition in CONDITIONS:
        drop &= F.col(f"f.{condition}").eqNullSafe(F.col(f"d.{condition}"))
    return kept.join(dull, drop, "left_anti").select(*CONDITIONS, "registros", "focos", percent(F.col("focos"), F.col("registros")).alias("taxa_foco_pct"))
