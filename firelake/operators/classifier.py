"""Fire-occurrence model: Spark ML logistic regression on loaded observations."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from firelake.settings import materialize

NUMERIC_FEATURES = [
    "temperatura_c", "umidade_relativa", "velocidade_vento_kmh", "precipitacao_mm",
    "dias_sem_chuva", "ndvi", "indice_fwi", "altitude_m",
]
_NULL_COVER = "(sem cobertura)"
ROWS_PER_TASK = 250_000


def _features(facts: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    return facts.select(
        "foco_id", F.col("ocorrencia_foco").cast("double").alias("label"),
        F.col("mes").cast("string").alias("mes_cat"),
        F.coalesce(F.col("tipo_cobertura"), F.lit(_NULL_COVER)).alias("cobertura_cat"),
        *cols,
    ).na.fill(0.0, NUMERIC_FEATURES)


def fire_probability(facts: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Train on rows with foco_id not divisible by ``holdout_mod``; score every row.

    Month and land cover are one-hot categories (a NULL cover is its own
    category); numeric features are standardised. Training is distributed
    (L-BFGS over partitions of about ``ROWS_PER_TASK`` rows, which tasks hold as vectors);
    scoring is a map-only projection.
    """
    rows = materialize(_features(facts), "fire-features")
    train = rows.where(F.col("foco_id") % holdout_mod != 0)
    stages = [
        StringIndexer(inputCols=["mes_cat", "cobertura_cat"], outputCols=["mes_idx", "cob_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["mes_idx", "cob_idx"], outputCols=["mes_vec", "cob_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="num_vec"),
        StandardScaler(inputCol="num_vec", outputCol="num_std", withMean=True, withStd=True),
        VectorAssembler(inputCols=["num_std", "mes_vec", "cob_vec"], outputCol="features"),
    ]
    features = Pipeline(stages=stages).fit(train)
    vectors = features.transform(train.repartition(train.count() // ROWS_PER_TASK + 1)).select("features", "label")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4).fit(vectors)
    scored = model.transform(features.transform(rows))
    return scored.select("foco_id", vector_to_array("probability")[1].alias("prob_foco"))
