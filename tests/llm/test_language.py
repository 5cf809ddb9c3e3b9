"""Tests for language identification on unseen text."""

import random

import numpy as np
import pytest

from tallycart.llm import language
from tallycart.llm.language import identify_languages, train_language_filters
from tallycart.llm.queries import run_language_id
from tallycart.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    to_sorted_tuples,
    prose,
)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = (
        run_language_id(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) == pytest.approx(docs.count() / 5, rel=0.2)
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98


def test_assigns_language_only_to_rows_containing_letters(spark):
    train_rows = [
        (n, prose(n, 300, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    train_rows += [(None, None, "en"), (1, "", "xx"), (2, prose(0, 50), None)]
    filters = train_language_filters(documents(spark, train_rows, clashing=True))
    assert sorted(filters.languages) == ["de", "en", "fr"]

    rows = [
        *EDGE_CASE_ROWS,
        (20, prose(99, 8, "de").upper()),
        (21, prose(99, 8, "fr")),
        (22, "ЖЖЖ"),
    ]
    actual = identify_languages(
        documents(spark, rows, clashing=True), filters
    ).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    undetermined = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, 5, None)]
    assert to_sorted_tuples(
        row for row in actual if row.lang_pred == "und"
    ) == to_sorted_tuples(undetermined)
    predictions = {row.doc_id: row.lang_pred for row in actual}
    assert [predictions[n] for n in (7, 8, 20, 21, 22)] == [
        "en",
        "en",
        "de",
        "fr",
        filters.languages[0],
    ]
    assert identify_languages(documents(spark, []), filters).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    filters = train_language_filters(documents(spark, []))
    actual = identify_languages(documents(spark, [(1, "word")]), filters)
    assert to_sorted_tuples(actual.collect()) == [(1, "und", 0.0)]


def test_supports_more_than_64_languages(spark):
    def generate_text(lang_index, seed):
        letters = random.Random(lang_index).sample("abcdefghijklmnopqrstuvwxyz", 5)
        return "".join(
            random.Random(f"{lang_index} {seed}").choices([*letters, " "], k=3000)
        )

    train_docs = documents(
        spark, [(n, generate_text(n, "taught"), f"l{n}") for n in range(70)]
    )
    test_docs = documents(
        spark, [(n, generate_text(n, "unseen")[:200]) for n in range(70)]
    )
    actual = identify_languages(test_docs, train_language_filters(train_docs)).collect()
    assert all(row.lang_pred == f"l{row.doc_id}" for row in actual)


def test_hit_counts_are_corrected_for_false_positives():
    fill_ratio = 0.8
    plane = (
        np.random.default_rng(0).random(2**language.SLOT_BITS) < fill_ratio
    ).astype(np.uint8)
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))

    def compute_hit_rate(false_positive_rate):
        filters = language.LanguageFilters(
            ["full"], plane[None], np.array([false_positive_rate])
        )
        return (
            language.compute_corrected_hits([text], filters).item()
            / len(language.NGRAM_ORDERS)
            / len(text)
        )

    assert compute_hit_rate(0.0) == pytest.approx(
        fill_ratio**language.NUM_HASHES, abs=0.02
    )
    assert compute_hit_rate(fill_ratio**language.NUM_HASHES) < 0.02
