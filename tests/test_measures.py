"""Shares of a total and value counts."""

from firelake.operators.measures import share_of_total, value_counts


def test_share_of_total_and_value_counts(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "c string")
    shares = {r.c: r.percentual for r in share_of_total(df.groupBy("c").count(), "count").collect()}
    assert shares == {"x": 50.0, "y": 25.0, None: 25.0}
    assert [(r.c, r.linhas) for r in value_counts(df, "c").collect()] == [("x", 2), ("y", 1)]
