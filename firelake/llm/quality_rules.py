"""Quality rules: document statistics and a short-circuit cascade of reject rules.

Everything is built from DataFrame functions, row by row, without a shuffle. Two base
rules always apply: under 20 words, or over 30 % of the words in runs of eight words that
occur twice or more in the text. The other rules form a cascade: on a bounded sample their
cost and the share of documents they reject are estimated, and the rule with the most
rejections per cost is tried first. The order changes the work, never the verdict.

Null text counts as empty: no words, so it fails. Repeated rows are judged alike. Extra
columns are ignored by ``judge`` and kept by ``keep_good``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
RUN = 8
MIN_WORDS = 20
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """Rejects when ``fails`` holds; ``reads`` is what it scans, ``unit`` the cost of one."""

    name: str
    fails: Column
    reads: Column
    unit: float


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, even where lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def _covered(runs: Column) -> Column:
    """Words inside runs whose hash occurs twice or more; runs are given in text order."""
    ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _bind(ordered, lambda s: F.filter(
        s, lambda x, j: F.get(s, j - 1)["h"].eqNullSafe(x["h"]) | F.get(s, j + 1)["h"].eqNullSafe(x["h"])))
    places = F.sort_array(F.transform(twice, lambda x: x["i"]))
    start = F.struct(F.lit(-RUN).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(places, start, lambda a, i: F.struct(
        i.alias("last"), (a["n"] + F.least(F.lit(RUN), i - a["last"])).alias("n")), lambda a: a["n"])


def _run_hashes(hashes: Column) -> Column:
    return _bind(hashes, lambda h: F.when(F.size(h) >= RUN, F.transform(
        F.sequence(F.lit(1), F.size(h) - (RUN - 1)), lambda i: F.xxhash64(F.slice(h, i, RUN)))).otherwise(
            F.array().cast("array<bigint>")))


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row) and the statistics the rules read."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = df.select(F.struct("*").alias("row"), whole.alias("body"), F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"),
                      F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    hashed = found.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    runs = hashed.withColumn("runs", _run_hashes(F.col("hashes")))
    return runs.select(
        "row", "body", "hashes",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("runs")) == F.size("runs"), F.lit(0)).otherwise(_covered(F.col("runs")))
        .cast("long").alias("n_repeat_words"))


def cascade_rules() -> list[Rule]:
    """The rules beyond the base, over the columns of ``with_statistics``."""
    n = F.col("n_words")
    stutter = _bind(F.col("hashes"), lambda h: F.size(F.filter(h, lambda x, i: F.get(h, i - 1).eqNullSafe(x))))
    one = F.lit(1.0)
    return [
        Rule("symbols", F.col("n_symbols") * 10 > n, one, 1.0),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n), one, 1.0),
        Rule("repeated_lines", (F.col("n_lines") >= 4) & (F.col("n_dup_lines") * 2 > F.col("n_lines")), one, 1.0),
        Rule("stutter", stutter * 10 > n * 3, n, 0.1),
        Rule("capitals", F.regexp_count("body", F.lit(r"\p{Lu}")) * 2 > F.col("word_chars"), F.length("body"), 0.02),
        Rule("no_letters", F.regexp_count("body", F.lit(r"\p{L}")) * 2 < F.col("word_chars"), F.length("body"), 0.03),
    ]


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def order_by_yield(df: DataFrame, rules: list[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by rejections per cost, measured on the first ``sample_rows`` rows that pass the base rules."""
    measures = [m for i, r in enumerate(rules) for m in (r.fails.cast("int").alias(f"fails{i}"), (r.reads * r.unit).alias(f"cost{i}"))]
    rows = with_statistics(df.select(text), text).where(~_base_failed()).select(*measures).take(sample_rows)
    gain = {r.name: sum(row[f"fails{i}"] or 0 for row in rows) / max(sum(row[f"cost{i}"] for row in rows), 1e-9) for i, r in enumerate(rules)}
    return sorted(rules, key=lambda r: (-gain[r.name], r.unit, r.name))


def judge(df: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Statistics, ``base_failed``, ``kept`` and ``rejected_by`` (null if kept) for every row."""
    judged = with_statistics(df, text).withColumn("base_failed", _base_failed())
    verdict = F.when(F.col("base_failed"), F.lit("base"))
    for rule in order_by_yield(df, cascade_rules() if rules is None else rules, text):
        verdict = verdict.when(rule.fails, F.lit(rule.name))
    return judged.withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull()).drop("body", "hashes")


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The input rows, all columns unchanged, that no rule rejects."""
    # A filter would be pushed below the statistics and compute them again for each rule
    return judge(df, text).select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")
