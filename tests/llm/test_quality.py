"""Tests for the base quality counts and the classifier's accuracy on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallycart.llm.calibration import fit_calibration, sigmoid
from tallycart.llm.quality import assess_quality, drop_low_quality, train_quality_model
from tallycart.llm.tables import is_held_out, sample_labelled_docs, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, to_sorted_tuples, prose

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(docs, labels.filter(~is_held_out()))


def reference_counts(text):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_reference_on_edge_case_and_repetitive_rows(spark, model):
    rng, words = random.Random(0), ["a", "a", "a", "é#", "<😀>"]
    separators = [" ", " ", "\n", "\r\n", "\n \n"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n))
        for n in range(120)
    ]
    # A text with exactly 30% of its words in repeated n-grams passes; one word shorter, it fails.
    phrase = "a b c d e f g h i"
    texts += [
        f"{phrase} {' '.join(map(str, range(n_filler)))} {phrase}"
        for n_filler in (42, 41)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    actual = assess_quality(documents(spark, rows, clashing=True), model).collect()
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert [row[-1] for row in expected[-2:]] == [False, True]
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(expected)
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in actual
    )


def test_classifies_held_out_documents_correctly(spark, sample_dir, model):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_docs = assess_quality(docs.filter(is_held_out()), model).join(
        labels, "doc_id"
    )
    rows = [row for row in scored_docs.collect() if not row.base_failed]
    assert {(row.quality, row.kept) for row in rows} == {(0, False), (1, True)}
    assert np.mean([(row.probability - row.quality) ** 2 for row in rows]) < 0.01


def test_single_class_training_falls_back_to_base_rules(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    fallback_model = train_quality_model(
        docs, spark.createDataFrame([(8, 1), (4, None), (None, 0)], LABELS_SCHEMA)
    )
    filtered_docs = drop_low_quality(docs, fallback_model)
    assert filtered_docs.columns == docs.columns
    expected = [row for row in EDGE_CASE_ROWS if not reference_counts(row[1] or "")[-1]]
    assert to_sorted_tuples(
        filtered_docs.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)
    assert assess_quality(documents(spark, []), fallback_model).collect() == []


def test_training_handles_edge_case_rows(spark):
    low_quality_rows = [(100 + n, prose(n, 40).replace(" ", " $$ ")) for n in range(15)]
    rows = [
        *EDGE_CASE_ROWS,
        *low_quality_rows,
        *((200 + n, prose(-n, 40)) for n in range(15)),
    ]
    labels = spark.createDataFrame(
        [(i, int("$" not in (text or "$"))) for i, text in rows], LABELS_SCHEMA
    )
    trained_model = train_quality_model(documents(spark, rows, clashing=True), labels)
    test_docs = documents(
        spark, [(1, prose(99, 40)), (2, prose(99, 40).replace(" ", " $$ "))]
    )
    assert [
        row.doc_id for row in drop_low_quality(test_docs, trained_model).collect()
    ] == [1]


def test_training_sample_respects_limit_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 10, f"text {n}") for n in range(100)])
    labels = spark.createDataFrame(
        [(n % 30, 1) for n in range(90)] + [(3, 0)], LABELS_SCHEMA
    )
    ids = [
        row.doc_id for row in sample_labelled_docs(docs, labels, "quality", 6).collect()
    ]
    assert len(ids) == len(set(ids) - {3}) == 6


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(3 * scores - 1)).astype(int)
    assert fit_calibration(scores, labels, (0.0, 1.0), pull=0.1) == pytest.approx(
        (-1, 3), abs=0.15
    )
    assert fit_calibration(scores[:0], labels[:0], (0.0, 1.0), pull=0.1) == (0.0, 1.0)
