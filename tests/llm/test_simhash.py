"""Tests that SimHash fingerprints match the reference and covering LSH has no false negatives."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallycart.llm import simhash, tables
from tallycart.llm.queries import run_near_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, documents, to_sorted_tuples, prose
from tests.support import large_table_paths


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [f"{xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    rows_with_id = [(i, fp) for i, fp in doc_fingerprints if i is not None]
    return [
        (
            doc_id,
            doc_fp,
            min(
                (i for i, fp in rows_with_id if fp in components[doc_fp]), default=None
            ),
        )
        for doc_id, doc_fp in doc_fingerprints
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = (
        tables.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, f"{fp:016x}", group_id) for i, fp, group_id in reference_groups(rows)
    ]
    assert len({group_id for *_, group_id in expected}) < len(
        {fp for _, fp, _ in expected}
    )
    assert to_sorted_tuples(
        run_near_duplicates(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_every_bit_difference_within_radius_is_excluded_by_a_mask(radius):
    masks = simhash.build_covering_masks(range(64), radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations([1 << position for position in range(64)], radius):
        assert not all(map(sum(bits).__and__, masks))


@pytest.mark.parametrize("crowded", [4096, 3])
def test_connected_components_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowded)
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.choice([1, 4, 4, 5]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {fp - 2**63 for fp in fingerprints}
    df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = simhash.link_fingerprints(df, 4).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )


def test_dense_cluster_has_linear_edge_count(spark):
    fingerprints = [1 << i | 1 << j for i, j in combinations(range(60), 2)]
    edges = simhash.link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), 4
    )
    assert len(fingerprints) - 1 <= edges.count() <= 31 * len(fingerprints)


def test_edge_case_groups_match_reference(spark):
    actual = simhash.find_near_duplicate_groups(
        documents(spark, EDGE_CASE_ROWS, clashing=True)
    ).collect()
    unsigned = [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual]
    assert to_sorted_tuples(unsigned) == to_sorted_tuples(
        reference_groups(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_group_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    duplicate_text = prose(1, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (None, duplicate_text),
        (21, duplicate_text + "more"),
        *[(20, duplicate_text)] * 30,
    ]
    docs = documents(spark, rows, clashing=True)
    with large_table_paths(spark):
        deduplicated_docs = simhash.drop_near_duplicates(docs)
        ids = [row.doc_id for row in deduplicated_docs.collect()]
    assert deduplicated_docs.columns == docs.columns
    assert to_sorted_tuples(zip(ids)) == to_sorted_tuples(
        zip([1, 4, 5, 6, 7, 8, 8, None, -(2**63), 2**63 - 1, 20])
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
