"""Detect and redact credentials using only DataFrame functions.

A trigram index selects candidate documents for each rule, and the rule's regex runs only on those
candidates. A rule with no required trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    isnotnull,
    isnull,
    left,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallycart.llm.arrays import bind, prefix_sums
from tallycart.llm.tables import adaptive_join, sanitize_text
from tallycart.llm.trigram_index import (
    MATCH_ALL,
    build_postings,
    find_candidates,
    bitmap_position,
    build_trigram_query,
)

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost non-overlapping matches of ``pattern``.

    The secret is the capture ``group``, which must end where the match ends. Matches whose secret
    is shorter than ``min_chars`` are dropped. The pattern must not match the empty string. The span
    covers the secret, or the entire match (such as a key and its value) if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer +([\w.~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (each secret's ``kind``, ``start`` and ``end``) per row.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by rule
    order; spans from different rules may overlap. ``postings`` is an optional precomputed index of
    ``docs`` from ``build_postings``.

    Null or empty text has no spans. Rows with null or duplicate ids are scanned independently.
    Other columns are ignored, and empty input produces empty output.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, postings).select(
        "row.doc_id", "spans"
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each contiguous run of secrets with ``REDACTED``, preserving all rows and columns.

    If an ``n_chars`` column exists, it is updated to the length of the redacted text. Rows without
    secrets, including those with null text, are unchanged.
    """
    row, spans = col("row"), col("spans")
    redacted_row = row.withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    return (
        _with_spans(docs, rules)
        .withColumn(
            "redacted", when(size(spans) > 0, _redact_spans(col("text"), spans))
        )
        .select(when(isnull("redacted"), row).otherwise(redacted_row).alias("row"))
        .select("row.*")
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None = None
) -> DataFrame:
    """Return ``row`` (a struct of all input columns), sanitized ``text`` and secret ``spans``."""
    if not rules:
        raise ValueError("there must be a rule to scan for")
    df = docs.select(
        struct("*").alias("row"), sanitize_text().alias("text"), *bitmap_position()
    )
    all_queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    queries = {rule: query for rule, query in all_queries.items() if query != MATCH_ALL}
    if queries:
        if postings is None:
            postings = build_postings(
                docs, set().union(*(q.trigrams() for q in queries.values()))
            )
        df = adaptive_join(
            df, find_candidates(postings, [*queries.values()]), "block", "left"
        )

    is_candidate = {
        rule: col("candidates")[index].bitwiseAND(col("bit")) != 0
        for index, rule in enumerate(queries)
    }
    rule_spans = (
        when(is_candidate.get(rule, lit(True)), _find_rule_spans(rule, rank)).otherwise(
            array()
        )
        for rank, rule in enumerate(rules)
    )
    spans = transform(
        sort_array(concat(*rule_spans)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return df.select("row", "text", spans.alias("spans"))


def _find_rule_spans(rule: SecretRule, rank: int) -> Column:
    """Return the rule's spans in ``text`` as structs that sort by start, then ``rank``."""

    def get_length(match: Column, secret: Column) -> Column:
        is_secret = (F.length(secret) >= rule.min_chars) & (secret != REDACTED)
        return when(is_secret, F.length(match if rule.whole_match else secret))

    def build_span(end: Column, length: Column) -> Column:
        start = (end - length).alias("start")
        kind = lit(rule.kind).alias("kind")
        span = struct(start, lit(rank).alias("rank"), end.alias("end"), kind)
        return when(isnotnull(length), span)

    # Spark does not return match offsets, so derive them from the lengths of matches and gaps.
    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        secrets = extract_group(rule.group) if rule.group else matches
        spans = array_compact(
            zip_with(ends, zip_with(matches, secrets, get_length), build_span)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    def extract_group(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    return bind(extract_group(0), locate_matches)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping or adjacent spans with a single redaction marker."""

    # UTF-32 allows constant-time indexing. Prepending the marker before decoding preserves a
    # byte-order mark at the start of a segment.
    def build_segments(utf32_text: Column) -> Column:
        def build_segment(end: Column, next_start: Column) -> Column:
            n_bytes = coalesce(4 * (next_start - end), F.length(utf32_text))
            marker = encode(lit(REDACTED), "UTF-32")
            segment = concat(marker, substring(utf32_text, 4 * end + 1, n_bytes))
            return when(n_bytes > 0, decode(segment, "UTF-32"))

        # There is a gap between spans wherever the n-th sorted end precedes the (n+1)-th start.
        return zip_with(
            sort_array(spans.end), F.slice(spans.start, 2, size(spans)), build_segment
        )

    suffix = array_join(bind(encode(text, "UTF-32"), build_segments), "")
    return concat(left(text, spans[0].start), suffix)
