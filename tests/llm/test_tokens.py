"""Tests for tokenizer parity, sequence packing and token file round trips."""

import random
import zlib
from collections import defaultdict
from dataclasses import replace
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallycart.llm import addressable_codes, tokenizing
from tallycart.llm.packing import OpenBins, assemble_sequences, pack_documents
from tallycart.llm.queries import run_sequence_packing, run_token_files
from tallycart.llm.tables import read_table
from tallycart.llm.token_files import (
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from tallycart.llm.tokenizing import CachingEncoder, load_vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents, to_sorted_tuples, prose

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000'.,!<|>aZ7éà\u0301\u0338Σİ😀",
    "'s",
    "<|endoftext|>",
]


@cache
def tokenizer(file):
    return Tokenizer.from_str(load_vocabulary(file, 0).definition)


@cache
def encoder(file):
    return CachingEncoder(load_vocabulary(file, 0))


def reference_token_ids(text, file, eos_id):
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, eos_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_texts(encoder, texts):
    ids, end_offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, end_offsets[:-1])]


@pytest.mark.parametrize("file", [BYTES, WORDS])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(file, texts):
    assert encode_texts(encoder(file), texts) == [
        reference_token_ids(text, file, 0)[:-1] for text in texts
    ]


def test_ids_match_reference_with_full_cache_or_unsplittable_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 600)
    vocabulary = load_vocabulary(BYTES, 0)
    prefix_space_tokenizer = Tokenizer.from_str(vocabulary.definition)
    prefix_space_tokenizer.pre_tokenizer.add_prefix_space = True
    for reference_tokenizer in (tokenizer(BYTES), prefix_space_tokenizer):
        caching_encoder = CachingEncoder(
            replace(vocabulary, definition=reference_tokenizer.to_str())
        )
        for text in (prose(seed, 80) for seed in (1, 2, 1)):
            assert encode_texts(caching_encoder, [text]) == [
                reference_tokenizer.encode(text).ids
            ]


def test_special_tokens_can_be_encoded_as_plain_text():
    plain_text_encoder = CachingEncoder(
        load_vocabulary(BYTES, 0, plain_special_tokens=True)
    )
    assert encode_texts(encoder(BYTES), ["<|endoftext|>"]) == [[50256]]
    assert 50256 not in encode_texts(plain_text_encoder, ["<|endoftext|>"])[0]


@pytest.mark.parametrize("limit", [1, 2, 5, 1000])
def test_open_bins_match_naive_best_fit(limit):
    rng, bins, free_space = random.Random(limit), OpenBins(50, limit), []
    for length in (rng.randint(1, 50) for _ in range(3000)):
        best_fit = min((space for space in free_space if space >= length), default=50)
        if best_fit < 50:
            free_space.remove(best_fit)
        elif length < 50 and len(free_space) == limit:
            free_space.remove(min(free_space))
        free_space += [best_fit - length] * (best_fit > length)
        assert bins.place(length)[1] == 50 - best_fit


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = reference_token_ids(text, BYTES, 0)
        end_offsets = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, as_bytes(ids[start:end])


def count_valid_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_sample_packing_is_lossless_and_within_one_percent_of_lower_bound(
    spark, sample_dir
):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    actual = run_sequence_packing(spark, sample_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(rows, 2048)
    ]
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)
    assert (
        count_valid_sequences(actual, 2048)
        <= 1.01 * sum(row.length for row in actual) / 2048
    )


def test_packs_edge_case_rows_across_multiple_tasks(spark):
    rows = [*EDGE_CASE_ROWS, *((30 + n, " a" * n) for n in (62, 63, 64, 127))]
    docs = documents(spark, rows, clashing=True)
    vocabulary = load_vocabulary(BYTES, 0)
    pieces = pack_documents(docs, vocabulary, capacity=64, open_bins=2, lookahead=500)
    actual = pieces.collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(
        reference_pieces(rows, 64)
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    }
    assert count_valid_sequences(actual, 64) == len(sequences)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    assert pack_documents(documents(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize(
    "size, symbols", [(1, 1), (512, 256), (5000, 257), (400_000, 200_000)]
)
def test_codes_round_trip_with_sequential_and_random_access(size, symbols):
    rng = np.random.default_rng(size)
    values = rng.permutation(np.arange(size) % symbols * 3).astype(np.uint32)
    codes = addressable_codes.DirectlyAddressableCodes(
        [part.tobytes() for part in addressable_codes.encode(values)]
    )
    positions = rng.permutation(size)
    assert np.array_equal(codes.all(), values)
    assert np.array_equal(codes.at(positions), values[positions])


def test_frequent_values_take_less_than_two_bytes():
    values = 50_000 - np.random.default_rng(0).zipf(1.3, 100_000).clip(max=50_000)
    assert sum(part.nbytes for part in addressable_codes.encode(values)) < 1.6 * len(
        values
    )


def test_sample_round_trips_through_token_files(spark, sample_dir):
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    token_ids = [reference_token_ids(text, WORDS, 2) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(as_bytes(ids)))
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert to_sorted_tuples(
        run_token_files(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_edge_case_rows_are_written_sorted_and_support_random_access(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_SHUFFLE_PARTITIONS", 3)
    output_dir = str(tmp_path / "my tokens")
    vocabulary = load_vocabulary(WORDS, 2)
    docs = documents(spark, EDGE_CASE_ROWS[::-1], clashing=True)
    write_token_files(docs, vocabulary, output_dir, shard_tokens=100)
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "my tokens/shards/00000/lost.dac").write_bytes(b"half a file")

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, as_bytes(reference_token_ids(text, WORDS, 2)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in EDGE_CASE_ROWS if i),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    tokens = np.frombuffer(b"".join(row.ids for row in actual), "<u4").tolist()
    valid_positions = [
        0,
        0,
        len(tokens) - 1,
        *range(1, 500),
        *range(500, len(tokens), 997),
    ]
    positions_df = spark.createDataFrame(
        zip([*valid_positions, -1, len(tokens), None]), "position long"
    )
    assert to_sorted_tuples(
        read_tokens_at(positions_df, output_dir).collect()
    ) == to_sorted_tuples((i, tokens[i]) for i in valid_positions)
    with pytest.raises(FileExistsError):
        write_token_files(docs, vocabulary, output_dir)


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    write_token_files(documents(spark, []), load_vocabulary(WORDS, 2), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
