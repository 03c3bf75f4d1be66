"""firelake: wildfire-risk curation and reporting on Apache Spark.

The library reads delivered fire-observation files and a log of current-weather
lookups, cleans them in a fixed order, publishes two typed tables as one atomic
refresh, and reports fire incidence by month, season, land cover, risk class and
latitude band. Every step is a plain function from DataFrames to DataFrames.
"""

__all__ = ["schemas", "settings"]
