"""Tests that each pipeline stage takes effect and preserves clean documents."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallycart.llm.tables import read_table
from tallycart.llm.tokenizing import load_vocabulary
from tallycart.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def test_each_stage_removes_its_injected_defect(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    benchmark_texts = [
        row.text for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    high_quality_docs = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
    )
    texts = [
        row.text
        for row in high_quality_docs.collect()
        if not any(s in row.text for s in [*benchmark_texts, "="])
    ]
    # The credential is a dummy value.
    input_rows = [
        (1, texts[0]),
        (2, texts[1].replace(" ", "### ")),
        (3, texts[0].replace("\n", " ") + " more"),
        (4, f"{texts[2]} {benchmark_texts[0]}"),
        (5, f"{texts[3]} password: made-up-value"),
    ]
    df, ids_by_stage = documents(spark, input_rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == docs.dtypes
        df = materialize(stage(spark, df, sample_dir))
        ids_by_stage.append({row.doc_id for row in df.collect()})
    assert ids_by_stage == [{1, 3, 4, 5}, {1, 4, 5}, {1, 5}, {1, 5}, {1, 5}]

    tokenizer = Tokenizer.from_str(load_vocabulary("byte_bpe_50k.json", 0).definition)
    for doc_id, text in ((1, texts[0]), (5, f"{texts[3]} password: [REDACTED]")):
        pieces = df.filter(df.doc_id == doc_id).orderBy("piece").collect()
        *ids, eos_id = np.frombuffer(
            b"".join(piece.ids for piece in pieces), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids), eos_id) == (text, 0)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_with_extra_columns(
    spark, sample_dir, name, stage
):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    result = materialize(stage(spark, docs, sample_dir))
    assert result.filter("doc_id = 7").count() >= 1
    assert result.columns == docs.columns or name == "best_fit_packing"


def test_empty_tables_produce_no_sequences(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
