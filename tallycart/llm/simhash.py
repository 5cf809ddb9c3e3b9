"""Detect near duplicates using SimHash and covering locality-sensitive hashing (LSH).

For a Hamming radius r, each bit position is assigned a non-zero vector of r + 1 bits. Each such
vector v defines a hash table whose mask selects the positions having an odd dot product with v. Any
r positions are all orthogonal to some v, so two fingerprints within the radius collide in that
table and no pair is missed (Pagh, "Locality-sensitive hashing without false negatives", 2016).

Fingerprints are deduplicated before bucketing. Oversized buckets are split by applying the same
scheme to their unmasked bits, which leaves about 16 free bits and so bounds the bucket size. Each
bucket emits a spanning forest rather than all of its matching pairs.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallycart.llm.tables import (
    ROW_KEY_COLUMNS,
    adaptive_join,
    wrap_rows_with_key,
    row_key,
    sanitize_text,
)
from tallycart.llm.texts import make_text_udf
from tallycart.operators.components import connected_components
from tallycart.operators.joins import lookup
from tallycart.sources.scratch import materialize

HASH_SEED = 42
# Approximate size at which a bucket is split. This affects performance, not results.
CROWDED_BUCKET = 4096

# Oversized buckets are detected by sampling. This is the expected sample count at the threshold.
_MEMBER_SAMPLE_SIZE = 64
# Process shingles in chunks so that counts fit in 16 bits and long texts use little memory.
_SHINGLES_PER_CHUNK = 2**15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Text shorter than ``shingle_words``
    words forms a single shingle; null text or text without words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> dict:
        hashes = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": np.frombuffer(b"".join(hashes), "<i8")}

    return make_text_udf(hash_batch, "fingerprint long")(sanitize_text(text))[
        "fingerprint"
    ]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts are linked
    like any others. Rows with null or duplicate ids are retained and can link other rows; a group
    with only null ids has a null ``component_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    return _with_group_representatives(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Rows with identical id and text are
    deduplicated to a single row.
    """
    canonical = col("first")
    is_canonical = (canonical.id_hash == col("id_hash")) & (
        canonical.text_hash == col("text_hash")
    )
    duplicates = materialize(
        _with_group_representatives(docs, shingle_words, max_distance)
        .groupBy(*ROW_KEY_COLUMNS, is_canonical.alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    df = wrap_rows_with_key(docs)
    deduped = adaptive_join(
        df, duplicates.select(*ROW_KEY_COLUMNS), ROW_KEY_COLUMNS, "left_anti"
    )
    repeated_canonical_keys = duplicates.filter("is_first").select(*ROW_KEY_COLUMNS)
    if not repeated_canonical_keys.isEmpty():
        exact_duplicates = adaptive_join(
            df, repeated_canonical_keys, ROW_KEY_COLUMNS, "left_semi"
        )
        deduped = deduped.unionByName(
            exact_duplicates.dropDuplicates(list(ROW_KEY_COLUMNS))
        )
    return deduped.select("row.*")


def build_covering_masks(positions: Sequence[int], radius: int) -> list[int]:
    """Build bit masks such that any ``radius`` positions are all excluded by at least one mask."""
    n_tables = 2 ** (radius + 1) - 1
    vectors = {
        position: index % n_tables + 1 for index, position in enumerate(positions)
    }
    return [
        sum(
            1 << position
            for position in positions
            if (vectors[position] & table).bit_count() % 2
        )
        for table in range(1, n_tables + 1)
    ]


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connectivity as all near-duplicate pairs.

    ``fingerprints`` must be deduplicated on ``fingerprint``.
    """

    def build_edges(batches):
        for batch in batches:
            members = batch["members"].values.to_numpy().view(np.uint64)
            buckets = pairwise(batch["members"].offsets.to_numpy().tolist())
            edges = [
                e
                for i, j in buckets
                for e in _iter_spanning_edges(members[i:j], max_distance)
            ]
            if edges:
                source, target = np.concatenate(edges, axis=1).view(np.int64)
                yield pa.record_batch({"source": source, "target": target})

    return (
        _assign_lsh_buckets(fingerprints.select("fingerprint"), max_distance)
        # Most buckets have one member per task, so map-side aggregation would not help.
        .repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select(sort_array("members").alias("members"))
        .mapInArrow(build_edges, "source long, target long")
        .distinct()
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``first`` (its representative's id and key)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    hashed_docs = materialize(
        docs.select(
            "doc_id", *row_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", *ROW_KEY_COLUMNS)
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        materialize(link_fingerprints(nodes, max_distance))
    )
    components = components.select(col("node").alias("fingerprint"), "component")
    linked = materialize(nodes.join(components, "fingerprint"))
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    remapped = lookup(
        linked.drop("first"), representatives, "component", spread_by=["fingerprint"]
    )
    by_fingerprint = nodes.join(remapped, "fingerprint", "left").select(
        "fingerprint", coalesce("group_first", "first").alias("first")
    )
    return lookup(hashed_docs, by_fingerprint, "fingerprint", spread_by=["doc_id"])


def _assign_lsh_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign each ``fingerprint`` a ``bucket`` in every LSH table, splitting oversized buckets."""
    masks = build_covering_masks(range(64), radius)
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )

    def explode_tables(df: DataFrame) -> DataFrame:
        tables = posexplode(expr(_to_sql_array(masks))).alias("table", "mask")
        return df.select("fingerprint", tables).select("*", bucket)

    fraction = min(_MEMBER_SAMPLE_SIZE / CROWDED_BUCKET, 1.0)
    sample_counts = (
        explode_tables(fingerprints.sample(fraction, seed=0)).groupBy("bucket").count()
    )
    oversized = materialize(
        sample_counts.filter(col("count") >= fraction * CROWDED_BUCKET)
    )
    entries = explode_tables(fingerprints)
    if not oversized.isEmpty():
        refined = expr(
            f"array({', '.join(_to_sql_array(_refine_mask(mask, radius)) for mask in masks)})"
        )
        row_masks = when(isnull("count"), array("mask")).otherwise(
            refined[col("table")]
        )
        flagged = adaptive_join(
            entries, oversized, "bucket", "left", spread_by=["fingerprint"]
        )
        entries = flagged.select("fingerprint", explode(row_masks).alias("mask"))
    return entries.select(bucket, "fingerprint")


def _refine_mask(mask: int, radius: int) -> list[int]:
    free_positions = [position for position in range(64) if not mask >> position & 1]
    return [mask | submask for submask in build_covering_masks(free_positions, radius)]


def _to_sql_array(masks: Sequence[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"


def _iter_spanning_edges(members: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield edges from each component's root to its other members as [sources, targets] arrays."""
    while len(members) > 1:
        root, members = members[0], members[1:]
        frontier = [root]
        while frontier and len(members):
            within_radius = np.bitwise_count(members ^ frontier.pop()) <= radius
            if within_radius.any():
                neighbors = members[within_radius]
                members = members[~within_radius]
                frontier.extend(neighbors)
                yield np.stack([np.full_like(neighbors, root), neighbors])


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()
