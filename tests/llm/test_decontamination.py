"""Test that q-gram filtering with banded alignment finds the same matches as brute force."""

import random
import re

import numpy as np
import pytest

from tallycart.llm import decontamination
from tallycart.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_benchmark_text,
)
from tallycart.llm.queries import run_benchmark_contamination
from tallycart.llm.tables import read_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    prose,
)

QUESTION = "Which of the seven invented moons of Quorl rises first in winter, and why does it glow"


def normalised(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of ``text``, using the full DP matrix."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(passage, start=1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def reference_matches(texts, items, rule):
    for item_index, item in enumerate(map(normalised, items)):
        width = min(len(item), rule.passage_chars)
        starts = {*range(0, len(item) - width, rule.stride), len(item) - width}
        for text_index, text in enumerate(map(normalised, texts)):
            edits = min(
                min_substring_edit_distance(item[i : i + width], f" {text} ")
                for i in starts
            )
            if len(item) >= rule.min_chars and edits <= rule.edit_budget(width):
                yield (text_index, item_index), edits


def corrupt(text, rate, rng):
    """Apply random character deletions, substitutions and insertions to synthetic test text."""
    return "".join(
        rng.choice(["", "x", c + "y"]) if rng.random() < rate else c for c in text
    )


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(30, 1, 0.2, 4, 12)])
@pytest.mark.parametrize("hits_at_once", [2**19, 300])
def test_index_search_matches_brute_force(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    items = [prose(size, 30)[:size] for size in (0, 10, 25, 40, 64, 65, 100)] + [
        "ab " * 20
    ]
    texts = [
        prose(seed, rng.randrange(6))
        + corrupt(
            rng.choice(items)[rng.randrange(4) :], rng.choice([0, 0.05, 0.1, 0.2]), rng
        )
        + prose(-seed, rng.randrange(3))
        for seed in range(60)
    ]
    actual = {}
    for row, item, _, _, edits in PassageIndex(items, rule).search(texts).T.tolist():
        actual[row, item] = min(edits, actual.get((row, item), edits))
    expected = dict(reference_matches(texts, items, rule))
    assert actual == expected
    assert len(expected) > 15 and max(expected.values()) >= 4


def test_matches_do_not_span_document_boundaries():
    assert (
        PassageIndex([QUESTION], MatchRule())
        .search([QUESTION[:43], QUESTION[43:]])
        .size
        == 0
    )


@pytest.mark.parametrize("block_chars", [50, decontamination.BLOCK_CHARS])
def test_finds_and_drops_contaminated_documents_among_edge_cases(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    other_question = "Name the longest river that flows through the imaginary province of Upper Zandia"
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, other_question),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    contaminated_rows = [
        (8, f"😀 É -- {QUESTION}? And again: {QUESTION}"),
        (None, other_question.upper().replace(" ", "!!\n")),
        (30, LONG_TEXT + QUESTION),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows], clashing=True)
    question_len = len(QUESTION)
    prefix_len = len(LONG_TEXT)
    expected = [
        (
            8,
            True,
            [
                (7, 7 + question_len, 1, 0),
                (20 + question_len, 20 + 2 * question_len, 1, 0),
            ],
        ),
        (None, True, [(0, len(contaminated_rows[1][1]), None, 0)]),
        (30, True, [(prefix_len, prefix_len + question_len, 1, 0)]),
        *((doc_id, False, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    actual = find_benchmark_text(docs, benchmark).collect()
    assert to_sorted_tuples(
        (*row[:2], [*map(tuple, row.matches)]) for row in actual
    ) == to_sorted_tuples(expected)

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(
        clean_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(EDGE_CASE_ROWS)


@pytest.mark.parametrize("operator", [find_benchmark_text, drop_contaminated])
def test_single_block_benchmark_uses_one_scan_and_no_shuffle(
    spark, sample_dir, operator
):
    docs, benchmark = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    plan = operator(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_empty_inputs_produce_no_matches(spark):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert find_benchmark_text(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, [(1, QUESTION)]), benchmark.limit(0)).count()
        == 1
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        normalised(row.text)
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    rows = read_table(spark, sample_dir, "documents").collect()
    texts = {row.doc_id: normalised(row.text) for row in rows}

    def find_docs_containing(substrings):
        return {
            doc_id
            for doc_id, text in texts.items()
            if any(s in text for s in substrings)
        }

    flagged = (
        run_benchmark_contamination(spark, sample_dir).filter("contaminated").collect()
    )
    affixes = [affix for item in items for affix in (item[:40], item[-40:])]
    assert (
        set()
        < find_docs_containing(items)
        <= {row.doc_id for row in flagged}
        <= find_docs_containing(affixes)
    )
