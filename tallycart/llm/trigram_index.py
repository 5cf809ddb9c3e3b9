"""An inverted trigram index for finding the candidate documents a regular expression can match.

A pattern implies a Boolean query: every match of ``secret|token`` contains either sec, ecr, cre and
ret, or tok, oke and ken (Cox, "Regular expression matching with a trigram index", 2012). Posting
lists are stored as bitmaps over blocks of 64 ids, so AND and OR become 64-bit bitwise operations.
The index and queries are lowercased, which can only add candidates.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    try_element_at,
)

from tallycart.llm.arrays import bind
from tallycart.llm.tables import sanitize_text

# A subpattern's exact match set is tracked as long as it has at most this many strings.
MAX_SPELLINGS = 24

_MAX_CLASS_SIZE = 6
_CHUNK_BYTES = 1024
# Patterns are parsed with Python's regex parser, which interprets nested classes, vertical
# whitespace and the u and x flags differently from Spark.
_INCOMPATIBLE_SYNTAX_RE = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if ``needs_all``) or OR of ``parts``, each a trigram or a subquery."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = Query(needs_all=True, parts=())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX_RE.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def bitmap_position() -> list[Column]:
    """Return a row's ``block`` and ``bit``. Duplicate ids share them, and null is treated as 0."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return [shiftright(doc_id, 6).alias("block"), bit.alias("bit")]


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings per ``trigram`` and ``block``, with ``docs`` as the bitmap of matching documents.

    Trigrams are three bytes long. Pass ``trigrams`` to index only those, or persist the full index
    to search the same corpus with different patterns.
    """

    # Slicing by bytes, unlike by characters, costs the same at any offset in a text.
    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), length(data) + 1, lit(_CHUNK_BYTES))
        return transform(starts, lambda start: substring(data, start, _CHUNK_BYTES + 2))

    chunk = explode(bind(lower(sanitize_text()).cast("binary"), split_into_chunks))
    occurrences = (
        docs.select(*bitmap_position(), chunk.alias("chunk"))
        .filter(length("chunk") >= 3)
        .withColumn("start", explode(sequence(lit(1), length("chunk") - 2)))
        .withColumn("trigram", substring("chunk", col("start"), 3).cast("string"))
    )
    if trigrams is not None:
        occurrences = occurrences.filter(col("trigram").isin(sorted(trigrams)))
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("docs"))


def find_candidates(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``block`` and ``candidates`` (one bitmap per query) for blocks with any candidates."""

    def to_bitmap(query: Query | str) -> Column:
        if isinstance(query, str):
            return coalesce(try_element_at("lists", lit(query)), lit(0))
        bitwise_op = "bitwiseAND" if query.needs_all else "bitwiseOR"
        return reduce(
            lambda acc, bitmap: getattr(acc, bitwise_op)(bitmap),
            map(to_bitmap, query.parts),
        )

    return (
        postings.filter(
            col("trigram").isin(sorted(Query(False, tuple(queries)).trigrams()))
        )
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("trigram", "docs"))).alias("lists"))
        .select("block", array(*map(to_bitmap, queries)).alias("candidates"))
        .filter(exists("candidates", lambda bitmap: bitmap != 0))
    )


def _analyse_sequence(nodes: Iterable) -> set[str] | Query:
    """Return the exact match set of a sequence of pattern nodes if it is small, otherwise a query."""
    exact_set, required = {""}, []
    for result in (_analyse_node(*node) for node in nodes):
        if isinstance(result, Query):
            exact_set, required = {""}, [*required, _as_query(exact_set), result]
        elif len(exact_set) * len(result) > MAX_SPELLINGS:
            exact_set, required = result, [*required, _as_query(exact_set)]
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in result}
    return _all_of([*required, _as_query(exact_set)]) if required else exact_set


def _analyse_node(opcode, value) -> set[str] | Query:
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.IN and len(value) <= _MAX_CLASS_SIZE:
        return _merge_alternatives([_analyse_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _merge_alternatives([_analyse_sequence(branch) for branch in value[1]])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        body_result = (
            _analyse_sequence(body)
            if max_repeats == 1
            else _as_query(_analyse_sequence(body))
        )
        return body_result if min_repeats else _merge_alternatives([body_result, {""}])
    return MATCH_ALL


def _merge_alternatives(alternatives: Sequence[set[str] | Query]) -> set[str] | Query:
    if any(isinstance(alternative, Query) for alternative in alternatives):
        return _any_of([_as_query(alternative) for alternative in alternatives])
    return set().union(*alternatives)


def _as_query(result: set[str] | Query) -> Query:
    if isinstance(result, Query):
        return result
    minimal_strings = [
        s for s in sorted(result) if not any(other in s for other in result - {s})
    ]
    return _any_of(
        [_all_of([s[i : i + 3] for i in range(len(s) - 2)]) for s in minimal_strings]
    )


def _all_of(parts: Sequence[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Sequence[Query]) -> Query:
    return (
        MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(dict.fromkeys(parts)))
    )
