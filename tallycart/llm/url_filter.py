"""Allow or block pages by URL using rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Its
weights are embedded in the query plan as a literal, so classifying a URL is a single projection of
built-in functions.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from tallycart.llm.tables import sanitize_text

ALLOW, BLOCK = "allow", "block"
NGRAM_ORDERS = (3, 4, 5)
NUM_BUCKETS = 2**16

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class UrlModel:
    """A model of the log-odds of blocking a URL: an intercept and a weight per observed hash bucket."""

    intercept: float
    weights: dict[int, float]


def url_host(url: Column | str = "url") -> Column:
    """Extract the host, between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing only ASCII."""
    host = regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str = "url") -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(labelled_urls: DataFrame, l2_penalty: float = 1e-3) -> UrlModel:
    """Fit an L2-regularized classifier on the ``url`` and ``blocked`` columns.

    Unlabelled rows are dropped. If either class has no examples, the model allows every URL.
    """
    examples = labelled_urls.filter(isnotnull("blocked")).select(
        _ngram_buckets(url_host(), url_path()).cast("array<string>").alias("buckets"),
        col("blocked").cast("double").alias("label"),
    )
    if examples.filter(size("buckets") > 0).select("label").distinct().count() < 2:
        return UrlModel(float("-inf"), {})
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=NUM_BUCKETS
    )
    vectorizer_model = vectorizer.fit(examples)
    lr = LogisticRegression(regParam=l2_penalty, standardization=False, maxIter=40)
    lr_model = lr.fit(vectorizer_model.transform(examples))
    weights = zip(
        map(int, vectorizer_model.vocabulary), lr_model.coefficients.toArray().tolist()
    )
    return UrlModel(lr_model.intercept, dict(weights))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row.

    The longest matching rule takes precedence, with ties going to the first listed. If none matches,
    ``rule`` is null and the page is blocked when ``block_score`` exceeds 0.5. A URL that is null or
    has no ``://`` gets an empty host and path. Ids may be null or duplicated, other columns are
    ignored, and empty input produces empty output.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = _array_literal(
        [*map(vars, sorted_rules)], "struct<verdict string, host string, path string>"
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = (host == rule.host) | host.endswith(concat(lit("."), rule.host))
        return host_matches & path.startswith(rule.path)

    weights = _array_literal(
        [model.weights.get(bucket, 0) for bucket in range(NUM_BUCKETS)], "float"
    )
    margin = aggregate(
        _ngram_buckets(host, path),
        lit(model.intercept),
        lambda acc, bucket: acc + weights[bucket],
    )
    model_verdict = when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
        .withColumn("fitting", get(F.filter(rules_array, matches_rule), 0))
        .withColumn("block_score", 1 / (1 + exp(-margin)))
        .select(
            "page_id",
            "host",
            "path",
            concat("fitting.host", "fitting.path").alias("rule"),
            coalesce("fitting.verdict", model_verdict).alias("verdict"),
            "block_score",
        )
    )


def _ngram_buckets(host: Column, path: Column) -> Column:
    """Return the distinct n-gram hash buckets, after collapsing each run of separators to a dot."""

    def hash_component(namespace: Column, component: Column) -> Column:
        normalized = regexp_replace(
            format_string(".%s.", lower(component)), r"[^\p{L}\p{N}]+", "."
        )
        ngrams = (
            regexp_extract_all(normalized, lit(f"(?=(.{{{order}}}))"), 1)
            for order in NGRAM_ORDERS
        )
        return transform(
            concat(*ngrams), lambda ngram: pmod(F.hash(namespace, ngram), NUM_BUCKETS)
        )

    return array_union(
        hash_component(lit("host"), host), hash_component(lit("path"), path)
    )


def _array_literal(elements: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(elements)), f"array<{element_type}>")
