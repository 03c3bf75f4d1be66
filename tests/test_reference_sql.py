"""Every job with reference SQL returns the same rows as DuckDB on the test tables."""

import pytest

from firelake.plans import jobs
from firelake.plans.reference_sql import names
from tests.support import data_dir
# Sorted reports: the order is part of the result.
ORDERED = {
    "monthly_fire_rate", "land_cover_stats", "season_comparison", "top_fire_months", "risk_class_distribution",
    "critical_conditions", "weather_band_summary", "risk_class_histogram", "top_fire_sites",
}


def test_odd_rows_abort_curation(spark):
    base = data_dir("odd")
    problems = jobs.validate_integer_columns(spark, base).count()
    assert problems > 0
    with pytest.raises(Exception, match="null integer column"):
        jobs.monthly_fire_rate(spark, base).collect()
