"""Classify URLs with host and path rules, falling back to gradient-boosted trees on lexical features.

The features are SQL expressions and the model uses MLlib, so all URL processing stays in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.expressions import let, text_or_empty
from aislewise.operators.joins import skew_join
from aislewise.runtime.scratch import materialize, materialize_measured

# Pseudo-count that smooths each suffix's block rate towards the overall block rate.
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule, or null. Block rules take precedence on ties."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def compute_entropy(sorted_chars: Column) -> Column:
        n = F.size(sorted_chars)
        run_ends = F.filter(
            F.sequence(F.lit(1), n),
            lambda i: ~sorted_chars[i - 1].eqNullSafe(F.get(sorted_chars, i)),
        )
        counts = let(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, i: end - F.zeroifnull(F.get(ends, i - 1))
            ),
        )
        return F.aggregate(
            counts, F.lit(0.0), lambda acc, count: acc - count / n * F.log2(count / n)
        )

    return let(F.sort_array(F.split(text, "")), compute_entropy)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the lexical features of a URL, keyed by feature name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(f"({pattern})"))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "query_length": F.length(query),
    }


def _suffixes(host: Column, path: Column) -> dict[str, Column]:
    """Extract the top-level domain and the file extension; each is empty if absent."""
    return {
        "host_suffix": F.regexp_extract(
            host, r"\.([a-z][a-z0-9-]{1,23})\.?(?::[0-9]*)?$", 1
        ),
        "path_suffix": F.lower(
            F.regexp_extract(path, r"\.([A-Za-z][A-Za-z0-9]{0,4})$", 1)
        ),
    }


def _extract_url_attributes(df: DataFrame) -> DataFrame:
    """Return ``(row, host, path, lexical, host_suffix, path_suffix)`` for a DataFrame with a ``url`` column."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed = df.select(F.struct("*").alias("row"), text_or_empty(url).alias("url"))
    parsed = parsed.withColumns({"host": extract_host(url), "path": extract_path(url)})
    lexical = F.array(
        *(
            feature.cast("double")
            for feature in lexical_features(url, host, path).values()
        )
    )
    return parsed.withColumns({"lexical": lexical, **_suffixes(host, path)}).drop("url")


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier. ``trees`` is ``None`` unless the training data contains both classes."""

    blocked_share: float
    suffix_statistics: dict[str, DataFrame]
    trees: GBTClassificationModel | None


def _with_features(
    url_attrs: DataFrame, suffix_stats: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    """Add a ``features`` vector: the lexical features plus each suffix's log count and smoothed block rate."""
    arrays = [F.col("lexical")]
    for suffix, stats in suffix_stats.items():
        url_attrs = skew_join(
            url_attrs,
            stats.toDF(suffix, f"{suffix}_urls", f"{suffix}_blocked"),
            [suffix],
            "left",
        )
        n_urls = F.zeroifnull(f"{suffix}_urls")
        n_blocked = F.zeroifnull(f"{suffix}_blocked")
        arrays.append(
            F.array(
                F.log1p(n_urls),
                (n_blocked + _PRIOR_WEIGHT * block_rate) / (n_urls + _PRIOR_WEIGHT),
            )
        )
    return url_attrs.withColumn("features", array_to_vector(F.concat(*arrays)))


def train_url_model(
    labelled_urls: DataFrame, n_trees: int = 20, max_depth: int = 4, seed: int = 0
) -> UrlModel:
    """Train a classifier on all ``(url, blocked)`` rows. Rows with a null in either are dropped; duplicates are kept."""
    examples = labelled_urls.select(
        "url", F.col("blocked").cast("boolean").cast("double").alias("label")
    ).dropna()
    url_attrs = (
        _extract_url_attributes(examples)
        .withColumn("label", F.col("row.label"))
        .drop("row", "host", "path")
    )
    url_attrs, metrics = materialize_measured(
        url_attrs, share=F.zeroifnull(F.avg("label"))
    )
    block_rate = metrics["share"]
    if block_rate in (0, 1):
        return UrlModel(block_rate, {}, None)

    # Drop rare suffixes to limit target leakage: their block rate would reveal the training row's own label.
    suffix_stats = {
        suffix: materialize(
            url_attrs.groupBy(suffix)
            .agg(F.count("*").alias("n"), F.sum("label").alias("n_blocked"))
            .filter(F.col("n") >= _PRIOR_WEIGHT)
        )
        for suffix in ("host_suffix", "path_suffix")
    }
    training = materialize(
        _with_features(url_attrs, suffix_stats, block_rate).select("features", "label")
    )
    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    ).fit(training)
    return UrlModel(block_rate, suffix_stats, gbt_model)


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], model: UrlModel, block_threshold: float = 0.5
) -> DataFrame:
    """Classify each ``url``, adding or replacing ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    A matching rule determines the verdict. Otherwise it is ``block`` if the model's score exceeds
    ``block_threshold``. A null URL is treated as an empty string. All rows and other columns are preserved.
    """
    url_attrs = _extract_url_attributes(df)
    if model.trees is None:
        scored = url_attrs.withColumn("block_score", F.lit(float(model.blocked_share)))
    else:
        scored = model.trees.transform(
            _with_features(url_attrs, model.suffix_statistics, model.blocked_share)
        )
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    prediction = F.when(F.col("block_score") > block_threshold, "block").otherwise(
        "allow"
    )
    row = F.col("row").withField("host", F.col("host")).withField("path", F.col("path"))
    row = row.withField("rule", rule["name"]).withField(
        "verdict", F.coalesce(rule["verdict"], prediction)
    )
    return scored.select(
        row.withField("block_score", F.col("block_score")).alias("row")
    ).select("row.*")
