"""URL filter: host and path rules, and gradient-boosted trees where no rule applies.

A rule names a host and the start of a path; it covers the host and its subdomains, and the
longest rule that fits decides. The URLs that rules decide are the labelled examples from
which boosted trees learn lexical features: lengths, depth, share of digits, character
entropy, parameter counts, and how often URLs with the same host ending or first path part
are blocked. The trees judge the URLs that no rule covers. Everything runs as DataFrame
operations and Spark's own tree learner; at most about ``max_examples`` labelled URLs are used
for the trees, while the suffix statistics cover all of them.

A null URL, or one without ``://``, has an empty host and path and is judged by the trees.
Without examples of both verdicts, the one that exists (or allow) is given.
Repeated rows are each judged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "path_length", "depth", "host_parts", "digit_share", "entropy", "parameters", "hyphens", "suffix_rate", "ending_rate", "section_rate"]


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def parse_rule(text: str) -> Rule:
    """A rule written as ``allow host/path`` or ``block host/path``."""
    verdict, _, place = text.partition(" ")
    host, slash, path = place.partition("/")
    if verdict not in (ALLOW, BLOCK) or not slash:
        raise ValueError(f"not a URL rule: {text!r}")
    return Rule(verdict, host, slash + path)


def with_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add host (ASCII lower case) and path; both are empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return df.withColumn("host", F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).withColumn("path", part(2))


def _by_rule(rules: list[Rule], pick) -> Column:
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        chosen = F.when(fits, F.lit(pick(rule))).otherwise(chosen)
    return chosen


def with_features(df: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features and the keys of the suffix statistics."""
    whole = F.coalesce(F.col(url), F.lit(""))
    length = F.length(whole)
    letters = F.filter(F.array_distinct(F.split(whole, "")), lambda c: c != "")
    share = lambda c: (length - F.length(F.replace(whole, c, F.lit("")))) / length
    labels = F.split("host", r"\.")
    return df.select(
        "*", length.cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"), F.length("path").cast("double").alias("path_length"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("depth"), F.size(labels).cast("double").alias("host_parts"),
        F.when(length > 0, F.regexp_count(whole, F.lit("[0-9]")) / length).otherwise(0.0).alias("digit_share"),
        F.aggregate(letters, F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c))).alias("entropy"),
        F.regexp_count(whole, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"), F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        F.element_at(labels, -1).alias("suffix"), F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("ending"),
        F.regexp_extract("path", r"^/([^/]*)", 1).alias("section"))


def _with_rates(df: DataFrame, rates: DataFrame, prior: float) -> DataFrame:
    """Add each key's smoothed share of blocked examples; keys without examples get the overall share."""
    for key in ("suffix", "ending", "section"):
        own = rates.where(F.col("kind") == key).select(F.col("key").alias(f"{key}_key"), F.col("rate").alias(f"{key}_rate"))
        df = df.join(own, F.col(key) == F.col(f"{key}_key"), "left").drop(f"{key}_key").fillna({f"{key}_rate": prior})
    return df


def _rates(labelled: DataFrame, prior: float) -> DataFrame:
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("key")) for k in ("suffix", "ending", "section")]))
    counts = labelled.select(kinds.alias("k"), "label").groupBy("k.kind", "k.key").agg(F.sum("label").alias("blocked"), F.count("*").alias("n"))
    return counts.select("kind", "key", ((F.col("blocked") + 10 * prior) / (F.col("n") + 10)).alias("rate"))


def judge(pages: DataFrame, rules: list[Rule], max_examples: int = 20_000, trees: int = 15, depth: int = 4) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and by_trees."""
    parts = with_parts(pages.select("page_id", "url"))
    known = with_features(parts.withColumn("rule", _by_rule(rules, lambda r: r.text)).withColumn("by_rule", _by_rule(rules, lambda r: r.verdict)))
    labelled = known.where("by_rule IS NOT NULL").withColumn("label", F.when(F.col("by_rule") == BLOCK, 1.0).otherwise(0.0))
    total, blocked = labelled.agg(F.count("*"), F.sum("label")).first()
    columns = ["page_id", "host", "path", "rule"]
    if not total or blocked in (0, total):
        only = F.lit(BLOCK if total and blocked == total else ALLOW)
        return known.select(*columns, F.coalesce("by_rule", only).alias("verdict"), F.col("by_rule").isNull().alias("by_trees"))
    prior = blocked / total
    rates = _rates(labelled, prior)
    million = 1_000_000
    sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(million)) < min(million, million * max_examples // total + 1))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7)
    model = learner.fit(assemble.transform(_with_rates(sample, rates, prior)).select("features", "label"))
    scored = model.transform(assemble.transform(_with_rates(known, rates, prior)))
    learned = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return scored.select(*columns, F.coalesce("by_rule", learned).alias("verdict"), F.col("by_rule").isNull().alias("by_trees"))
