"""Schemas, column lists, thresholds and labels of the wildfire-risk domain.

Column names and labels are Portuguese because they are the data contract of the
published tables and of the reports built on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 data columns of a delivered observation line, in file order.
DATA_COLUMNS = [
    "mes", "temperatura_c", "umidade_relativa", "velocidade_vento_kmh", "precipitacao_mm",
    "dias_sem_chuva", "ndvi", "indice_fwi", "latitude", "longitude", "altitude_m",
    "tipo_cobertura", "ocorrencia_foco",
]
LINEAGE_COLUMNS = ["src_pos", "src_file", "ingested_at"]
RAW_COLUMNS = LINEAGE_COLUMNS + DATA_COLUMNS
FLOAT_COLUMNS = [c for c in DATA_COLUMNS if c != "tipo_cobertura"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("src_pos", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
    + [
        T.StructField(c, T.StringType() if c == "tipo_cobertura" else T.DoubleType())
        for c in DATA_COLUMNS
    ]
)

# Columns a row must have to survive cleaning.
REQUIRED_COLUMNS = ["temperatura_c", "umidade_relativa", "ocorrencia_foco"]
# Columns truncated toward zero to integers; a null month or dry-day count is an error.
INTEGER_COLUMNS = ["mes", "dias_sem_chuva", "ocorrencia_foco"]
NOT_NULL_INTEGER_COLUMNS = ["mes", "dias_sem_chuva"]
# Columns whose nulls take the column's exact median.
IMPUTED_COLUMNS = [
    "velocidade_vento_kmh", "precipitacao_mm", "ndvi", "indice_fwi", "latitude", "longitude",
    "altitude_m",
]

# Fire weather index bounds and risk labels: below 12 low, below 18 moderate,
# below 24 high, otherwise critical. Each bound belongs to the higher class.
RISK_BOUNDS = [12.0, 18.0, 24.0]
RISK_LABELS = ["baixo", "moderado", "alto", "critico"]

# Dry season months (inclusive) and the season labels, stored without accents.
DRY_SEASON = (5, 9)
DRY_LABEL = "Estacao seca"
WET_LABEL = "Estacao umida"

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("foco_id", T.LongType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("temperatura_c", T.DoubleType()),
        T.StructField("umidade_relativa", T.DoubleType()),
        T.StructField("velocidade_vento_kmh", T.DoubleType()),
        T.StructField("precipitacao_mm", T.DoubleType()),
        T.StructField("dias_sem_chuva", T.IntegerType()),
        T.StructField("ndvi", T.DoubleType()),
        T.StructField("indice_fwi", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude_m", T.DoubleType()),
        T.StructField("tipo_cobertura", T.StringType()),
        T.StructField("ocorrencia_foco", T.IntegerType()),
        T.StructField("risco_classe", T.StringType()),
    ]
)

# Storage types of the fact table foco_queimada, in column order. Integer
# columns carry their declared digit count so overflow can be rejected.
FACT_TABLE = "foco_queimada"
FACT_TYPES = [
    ("foco_id", "bigint"),
    ("mes", "decimal(2,0)"),
    ("temperatura_c", "decimal(5,1)"),
    ("umidade_relativa", "decimal(5,1)"),
    ("velocidade_vento_kmh", "decimal(5,1)"),
    ("precipitacao_mm", "decimal(6,1)"),
    ("dias_sem_chuva", "decimal(4,0)"),
    ("ndvi", "decimal(5,3)"),
    ("indice_fwi", "decimal(6,1)"),
    ("latitude", "decimal(8,4)"),
    ("longitude", "decimal(8,4)"),
    ("altitude_m", "decimal(6,0)"),
    ("tipo_cobertura", "varchar(20)"),
    ("ocorrencia_foco", "decimal(1,0)"),
    ("risco_classe", "varchar(10)"),
    ("data_carga", "timestamp_ntz"),
]
# Decimal(n,0) storage columns that are exposed as integers.
FACT_INTEGER_COLUMNS = ["mes", "dias_sem_chuva", "altitude_m", "ocorrencia_foco"]

WEATHER_TABLE = "clima_atual"
WEATHER_TYPES = [
    ("clima_id", "bigint"),
    ("regiao", "varchar(40)"),
    ("latitude", "decimal(8,4)"),
    ("longitude", "decimal(8,4)"),
    ("temperatura_c", "decimal(5,1)"),
    ("umidade_relativa", "decimal(5,1)"),
    ("velocidade_vento_kmh", "decimal(5,1)"),
    ("precipitacao_mm", "decimal(6,1)"),
    ("fonte", "varchar(20)"),
    ("coletado_em", "timestamp_ntz"),
]

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_pos", T.LongType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("resp_id", T.LongType()),
        T.StructField("site_pos", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Keys of the reply's `current` object and the measure each one fills.
CURRENT_FIELDS = [
    ("temperature_2m", "temperatura_c"),
    ("relative_humidity_2m", "umidade_relativa"),
    ("wind_speed_10m", "velocidade_vento_kmh"),
    ("precipitation", "precipitacao_mm"),
]
WEATHER_MEASURES = [m for _, m in CURRENT_FIELDS]
SOURCE_OK = "open-meteo"
SOURCE_FALLBACK = "fallback"
DEFAULT_FORECAST_URL = "https://tempo.previsao.invalid/v1/forecast"

CURRENT_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("site_pos", T.LongType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
    + [T.StructField("fonte", T.StringType())]
)

CURATED_WEATHER_SCHEMA = T.StructType(
    [T.StructField("clima_id", T.LongType())] + CURRENT_WEATHER_SCHEMA.fields[1:]
)
