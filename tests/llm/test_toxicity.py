"""Tests for grammar-based clause weighting and for learning abusive terms from labels.

All abusive sentences in this file are synthetic test data.
"""

import random

import numpy as np
import pytest

from tallycart.llm.abuse_grammar import ABUSE, GRAMMAR, RULE_TRANSDUCERS
from tallycart.llm.queries import run_toxicity
from tallycart.llm.tables import read_table
from tallycart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    prose,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Maps each text to its expected (abuse weight, prediction).
CLAUSES = {
    "What an idiot": (1.0, 1),
    "You are an IDIOT!": (2.0, 1),
    "You’re a total idiot": (2.5, 1),
    "You are not an idiot": (0.2, 0),
    "I am not joking, you idiot": (2.0, 1),
    "It is not. You idiot": (2.0, 1),
    "The clerk said you are an idiot": (0.3, 0),
    'The word "idiot" is rude': (0.15, 0),
    "I will find and hurt you": (3.0, 1),
    "I will never hurt you": (0.3, 0),
    "We will kill the process": (0.0, 0),
    "The idiom of a moronic scumble": (0.0, 0),
}


def test_abuse_weight_depends_on_clause_context(spark):
    rows = (
        score_toxicity(documents(spark, enumerate(CLAUSES))).orderBy("doc_id").collect()
    )
    actual = [(round(row.abuse_weight, 6), row.predicted) for row in rows]
    assert dict(zip(CLAUSES, actual)) == CLAUSES


def test_composed_grammar_matches_sequential_transducers():
    rng = random.Random(0)
    for clause in (rng.choices(range(ABUSE), k=rng.randrange(14)) for _ in range(3000)):
        symbols, weights, final_weight = list(clause), [1.0] * len(clause), 1.0
        for transducer in RULE_TRANSDUCERS:
            state = 0
            for pos in range(len(clause)):
                state, symbols[pos], weight = transducer.arcs[state][symbols[pos]]
                weights[pos] *= weight
            final_weight *= transducer.final_weights[state]
        expected = final_weight * sum(
            w for symbol, w in zip(symbols, weights) if symbol == ABUSE
        )
        assert GRAMMAR.weigh(clause, [1.0] * len(clause), ABUSE) == pytest.approx(
            expected
        )


def test_edge_case_rows_are_scored_independently_without_truncation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT}. You idiot"),
        (21, "it is not"),
        (22, "idiot"),
    ]
    actual = score_toxicity(documents(spark, rows, clashing=True)).collect()
    expected = [(doc_id, {20: 2.0, 22: 1.0}.get(doc_id, 0.0)) for doc_id, _ in rows]
    assert to_sorted_tuples(
        (row.doc_id, row.abuse_weight) for row in actual
    ) == to_sorted_tuples(expected)
    assert all(
        0 < row.score < 1 and row.predicted == (row.doc_id == 22) for row in actual
    )


def test_empty_input_returns_default_model_and_no_scores(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model == ToxicityModel()
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_learns_stem_without_overfitting_to_duplicate_documents(spark):
    toxic = [
        f"{prose(n, 40)} grunk{'aeiou'[n % 5]} {prose(-n, 40)} grunkel"
        for n in range(1, 30)
    ]
    toxic += [f"{prose(0, 80)} grunka zebra grunko"] * 40
    clean = [prose(n, 80) for n in range(100, 300)]
    rows = [*EDGE_CASE_ROWS, *enumerate(toxic + clean, start=100)]
    labels = [(doc_id, int("grunk" in (text or ""))) for doc_id, text in rows] + [
        (1, None)
    ]
    docs = documents(spark, rows, clashing=True)
    model = train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    test_rows = [
        (1, f"{prose(500, 80)} grunkish grunkful"),
        (2, f"{prose(500, 80)} zebra zebra"),
    ]
    actual = score_toxicity(documents(spark, test_rows), model).select(
        "doc_id", "predicted"
    )
    assert to_sorted_tuples(actual.collect()) == [(1, 1), (2, 0)]


def test_recall_and_precision_on_held_out_documents(spark, large_sample_dir):
    labels = read_table(spark, large_sample_dir, "labels")
    rows = (
        run_toxicity(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.95
