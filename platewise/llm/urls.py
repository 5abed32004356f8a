"""URL filtering: explicit rules first, then gradient-boosted trees on lexical features.

Rules name a host and the start of a path. URLs that a rule decides are the
labelled examples; the trees carry their verdicts over to the rest by length,
depth, digits, entropy, parameters and how often URLs under the same domain
suffix were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "n_chars", "path_chars", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "hyphens",
    "suffix1_rate", "suffix2_rate",
]


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def matches(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


def split_url(df: DataFrame, url_column: str = "url") -> DataFrame:
    """Adds ``host`` and ``path``; both are empty where the URL is null or has no ``://``."""
    after = F.regexp_extract(url_column, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return df.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``rule`` (host and path of the longest rule that fits) and ``ruled``, its verdict; else null."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule = F.when(r.matches(), r.host + r.path).otherwise(rule)
        verdict = F.when(r.matches(), r.verdict).otherwise(verdict)
    return df.withColumns({"rule": rule, "ruled": verdict})


def lexical_features(df: DataFrame, url_column: str = "url") -> DataFrame:
    """Adds the features that the URL alone gives, and its last one and two host labels."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    size = F.length(url)
    letters = F.transform(F.array_distinct(F.split(url, "")), lambda c: size - F.length(F.replace(url, c)))
    entropy = F.aggregate(
        F.filter(letters, lambda n: n > 0), F.lit(0.0), lambda total, n: total - n / size * F.log2(n / size)
    )
    count = lambda text, signs: F.length(text) - F.length(F.translate(text, signs, ""))
    return df.withColumns({
        "n_chars": size.cast("double"), "path_chars": F.length("path").cast("double"),
        "depth": count(F.col("path"), "/").cast("double"),
        "digit_ratio": count(url, "0123456789") / F.greatest(size, F.lit(1)), "entropy": F.coalesce(entropy, F.lit(0.0)),
        "parameters": count(url, "&=").cast("double"), "host_labels": count(F.col("host"), ".").cast("double"),
        "hyphens": count(F.col("host"), "-").cast("double"),
        "suffix1": F.substring_index("host", ".", -1), "suffix2": F.substring_index("host", ".", -2),
    })


@dataclass
class UrlModel:
    """Trees and the share of blocked URLs by suffix; ``trees`` is None where all examples had one verdict."""

    trees: GBTClassificationModel | None
    suffixes: dict[str, DataFrame]
    share: float

    def _vectors(self, df: DataFrame) -> DataFrame:
        for name, rates in self.suffixes.items():
            df = df.join(rates, name, "left").fillna(self.share, [f"{name}_rate"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``predicted``: block or allow."""
        if self.trees is None:
            return df.withColumn("predicted", F.lit("block" if self.share > 0.5 else "allow"))
        scored = self.trees.transform(self._vectors(df))
        return scored.withColumn("predicted", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))


def fit(df: DataFrame, max_examples: int = 20_000, trees: int = 10, depth: int = 4) -> UrlModel:
    """Learns from the rows with a verdict in ``ruled``.

    The shares of blocked URLs by suffix come from all of them, the trees from
    about ``max_examples``, drawn by hash.
    """
    labelled = df.where("ruled IS NOT NULL")
    blocked = (F.col("ruled") == "block").cast("double")
    total, share = labelled.agg(F.count(F.lit(1)), F.avg(blocked)).first()
    share = share or 0.0
    if share in (0.0, 1.0):
        return UrlModel(None, {}, share)
    draw = F.pmod(F.xxhash64("host", "path", "n_chars", F.col("entropy")), F.lit(1 << 20))
    examples = labelled.where(draw < int((1 << 20) * min(1.0, max_examples / max(total, 1))) + 1)
    examples = examples.withColumn("label", blocked).persist()
    try:
        # Rates lean towards the overall share where a suffix has few examples.
        rate = (F.sum(blocked) + 5 * share) / (F.count(F.lit(1)) + 5)
        suffixes = {
            name: materialize(labelled.groupBy(name).agg(rate.alias(f"{name}_rate")), "suffix-rates") for name in ("suffix1", "suffix2")
        }
        model = UrlModel(None, suffixes, share)
        classifier = GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees, maxDepth=depth, seed=7)
        model.trees = classifier.fit(model._vectors(examples).select("label", "features"))
        return model
    finally:
        examples.unpersist()


def judge_urls(df: DataFrame, rules: list[Rule], url_column: str = "url", **options) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The verdict is the longest fitting rule's, else the trees'. Null URLs and
    those without ``://`` are judged by the trees. Input columns with the names
    of added ones are replaced.
    """
    kept = [c for c in df.columns if c not in ("host", "path", "rule", "verdict") or c == url_column]
    packed = df.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(f"`{url_column}`").alias("url"))
    ready = lexical_features(apply_rules(split_url(packed), rules))
    judged = fit(ready.drop("row"), **options).predict(ready)
    verdict = F.coalesce("ruled", "predicted").alias("verdict")
    return judged.select("row.*", "host", "path", "rule", verdict)
