"""URL filtering with allow and block rules, falling back to gradient-boosted trees on lexical features.

Everything runs on the JVM, and only the URL column is read.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.sampling import bounded_sample
from shelfcast.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
_PRIOR_LABELS = 20


@dataclass(frozen=True)
class UrlSettings:
    """Model hyperparameters. ``max_training_urls`` caps the training sample; suffix statistics cover all URLs."""

    max_training_urls: int = 100_000
    trees: int = 20
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_urls: int = 2
    seed: int = 42
    threshold: float = 0.5


def _with_url_parts(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``query``, ``host_suffix`` (top-level domain) and ``path_suffix`` (file extension)."""
    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": host, "path": path, "query": query}).withColumns(
        {
            "host_suffix": F.substring_index("host", ".", -1),
            "path_suffix": F.lower(
                F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)
            ),
        }
    )


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character: log2(n) - sum(c * log2(c)) / n over character counts c."""

    def accumulate(acc: Column, char: Column) -> Column:
        count = F.when(acc["char"] == char, acc["run"] + 1).otherwise(1.0)
        delta = count * F.log2(count) - (count - 1) * F.log2(
            F.greatest(count - 1, F.lit(1.0))
        )
        return F.struct(
            char.alias("char"),
            count.alias("run"),
            (acc["total"] + delta).alias("total"),
        )

    initial = F.struct(
        F.lit("").alias("char"), F.lit(0.0).alias("run"), F.lit(0.0).alias("total")
    )
    length = F.greatest(F.length(text), F.lit(1))
    sorted_chars = F.sort_array(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return (
        F.log2(length)
        - F.aggregate(sorted_chars, initial, accumulate)["total"] / length
    )


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the ``url``, ``host``, ``path`` and ``query`` columns."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.col("query")

    def match_count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return match_count(text, pattern) / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": match_count(host, r"[^.]+"),
        "path_depth": match_count(path, r"[^/]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "host_hyphens": match_count(host, "-"),
        "escapes": match_count(url, "%"),
        "parameters": match_count(query, "[^&;]+"),
        "tracking_parameters": match_count(
            query, "(?:^|[&;])(?:utm_|ref=|gclid=|fbclid=)"
        ),
    }


def _compute_suffix_statistics(
    urls: DataFrame, labelled: DataFrame, base_rate: float
) -> dict[str, DataFrame]:
    """Compute the URL count and the smoothed excess block rate over ``base_rate`` for each host and path suffix."""
    combined = urls.select("url").unionByName(labelled, allowMissingColumns=True)
    agg_exprs = map(
        F.expr,
        (
            "count_if(label is null) as urls",
            "count(label) as labels",
            "sum(label) as blocked",
        ),
    )
    counts = materialize(
        _with_url_parts(combined).groupBy("host_suffix", "path_suffix").agg(*agg_exprs)
    )
    excess_rate = (F.zeroifnull(F.sum("blocked")) - base_rate * F.sum("labels")) / (
        F.sum("labels") + _PRIOR_LABELS
    )
    return {
        suffix: materialize(
            counts.groupBy(suffix).agg(
                F.sum("urls").alias(f"{suffix}_urls"),
                excess_rate.alias(f"{suffix}_excess"),
            )
        )
        for suffix in ("host_suffix", "path_suffix")
    }


def _with_features(parsed: DataFrame, suffix_stats: dict[str, DataFrame]) -> DataFrame:
    features = list(lexical_features().values())
    for suffix, statistics in suffix_stats.items():
        parsed = parsed.join(statistics, suffix, "left")
        features += [F.zeroifnull(name) for name in statistics.columns[1:]]
    return parsed.withColumn(
        "features",
        array_to_vector(F.array(*(value.cast("double") for value in features))),
    )


@dataclass(frozen=True)
class UrlModel:
    """GBT classifier and its suffix statistics. Predicts the base rate unless both classes were seen in training."""

    trees: GBTClassificationModel | None
    suffixes: dict[str, DataFrame]
    blocked_share: float
    threshold: float

    @classmethod
    def fit(
        cls, labelled: DataFrame, urls: DataFrame, settings: UrlSettings = UrlSettings()
    ) -> UrlModel:
        """Fit on ``labelled`` (``url``, ``blocked``), using suffix frequencies from ``urls``.

        Label rows with nulls are dropped and the rest are deduplicated. A model with no labels allows every URL.
        """
        label = F.col("blocked").cast("boolean").cast("double").alias("label")
        labelled = materialize(labelled.select("url", label).dropna().distinct())
        base_rate = labelled.agg(F.avg("label")).first()[0] or 0.0
        if base_rate in (0.0, 1.0):
            return cls(None, {}, base_rate, settings.threshold)
        suffix_stats = _compute_suffix_statistics(urls, labelled, base_rate)
        sample = bounded_sample(labelled, settings.max_training_urls, "url", "label")
        training = _with_features(
            _with_url_parts(materialize(sample)), suffix_stats
        ).select("url", "features", "label")
        # MLlib samples split candidates by row position, so fix the row order for reproducibility across clusters.
        training = materialize(
            training.repartition(1).sortWithinPartitions("url", "label")
        ).coalesce(1)
        classifier = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=settings.min_leaf_urls,
            seed=settings.seed,
            checkpointInterval=-1,
        )
        return cls(
            classifier.fit(training), suffix_stats, base_rate, settings.threshold
        )

    def with_probability(self, parsed: DataFrame) -> DataFrame:
        """Add a ``block_probability`` column to parsed URLs."""
        if self.trees is None:
            return parsed.withColumn("block_probability", F.lit(self.blocked_share))
        scored = self.trees.transform(_with_features(parsed, self.suffixes))
        return scored.withColumn("block_probability", vector_to_array("probability")[1])


def _with_matching_rule(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule as ``best``. Joins distinct hosts on domain to scale to millions of rules."""
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "domain"
        ),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    hosts = (
        parsed.select("host")
        .distinct()
        .select("host", F.explode(domains).alias("domain"))
    )
    name = F.concat("domain", "prefix")
    rule = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("name"), "prefix"
    )
    rules_by_host = materialize(
        hosts.join(rules, "domain")
        .groupBy("host")
        .agg(F.collect_set(rule).alias("rules"))
    )
    matching_rules = F.filter(
        "rules", lambda rule: F.startswith("path", rule["prefix"])
    )
    return parsed.join(rules_by_host, "host", "left").withColumn(
        "best", F.array_max(matching_rules)
    )


def classify_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Classify each ``url``. Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    A rule (``host``, ``path``, ``verdict``) matches by path prefix on its host and all subdomains. The longest match
    applies, with ties going to "block"; unmatched URLs fall back to the model. A URL that is null or has no "://" gets
    an empty host and path and matches no rule. Duplicate rows get the same verdict.
    """
    scored = model.with_probability(
        _with_matching_rule(_with_url_parts(pages.select("page_id", "url")), rules)
    )
    prediction = F.when(F.col("block_probability") >= model.threshold, BLOCK).otherwise(
        ALLOW
    )
    rule = F.col("best.name").alias("rule")
    verdict = F.coalesce("best.verdict", prediction).alias("verdict")
    return scored.select("page_id", "host", "path", rule, verdict, "block_probability")
