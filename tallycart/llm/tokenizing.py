"""Tokenize text with a ``tokenizers`` file, encoding each distinct word once per task.

Byte-pair tokenizers never merge across word boundaries, so texts are split into pieces at those
boundaries. The library encodes only the pieces missing from the task's cache, and the token ids are
gathered with array operations. The result matches encoding each text whole, at a fraction of the
cost.
"""

import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallycart.llm.texts import SPACE, cuts, slice_batches
from tallycart.operators.sizes import input_bytes
from tallycart.session import MAX_SHUFFLE_PARTITIONS

# Per-task cache limit for pieces and their token ids. Uncached pieces are encoded once per slice.
REMEMBERED_BYTES = 48 * 2**20
# Tasks must be large enough to amortize loading the tokenizer and warming the cache.
MIN_TASK_BYTES = 2 * 2**20
TASK_BYTES = 128 * 2**20

_SLICE_BYTES = 4 * 2**20
_ENCODE_CALL_BYTES = 2**12
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The second-to-last UTF-8 byte of non-ASCII whitespace: U+0085, U+00A0, U+1680, U+180E,
# U+2000 to U+205F and U+3000.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0xA0, 0x80, 0x81)
# Splitting is disabled for tokenizers that encode this text differently in pieces than as a whole.
_PROBE_TEXT = (
    'It\'s one, of the  best (a-b) ideas:\n\nNew York. \n\tÉté 42 times!? "end".\n'
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id.

    If ``plain_special_tokens`` is set, special token strings in the input are encoded as plain text.
    Otherwise they map to their special ids, which is the ``tokenizers`` default.
    """

    definition: str
    end_id: int
    plain_special_tokens: bool = False


def load_vocabulary(
    path: str, end_id: int, plain_special_tokens: bool = False
) -> Vocabulary:
    """Load a local tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    with open(
        os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), encoding="utf-8"
    ) as file:
        return Vocabulary(file.read(), end_id, plain_special_tokens)


def estimate_encoding_tasks(docs: DataFrame) -> int:
    """Return the task count for encoding ``docs``: one per core, adjusted for the input size."""
    size_bytes = input_bytes(docs)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_cores, size_bytes // MIN_TASK_BYTES), ceil(size_bytes / TASK_BYTES), 1
    )
    return min(num_tasks, MAX_SHUFFLE_PARTITIONS)


def encode_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each row's ``doc_id`` and the token ids of its ``text``, with the end id appended."""
    encoder = None
    for batch in slice_batches(batches, _SLICE_BYTES):
        encoder = encoder or CachingEncoder(vocabulary)
        token_ids, end_offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, end_offsets, vocabulary.end_id).astype(
            "<u4", copy=False
        )
        pa.default_memory_pool().release_unused()
        end_offsets = end_offsets + np.arange(1, len(end_offsets) + 1)
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, end_offsets[:-1])
        )
    # The worker is reused by other tasks, which cannot use memory retained by Arrow's pool.
    del encoder
    pa.default_memory_pool().release_unused()


class CachingEncoder:
    """A per-task tokenizer that caches the token ids of previously seen pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = vocabulary.plain_special_tokens
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], _TOKEN_IDS_TYPE)

        added_token_chars = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = np.zeros(256, bool)
        self._ends_word[
            [ord(c) for c in f" \n{string.punctuation}" if c not in added_token_chars]
        ] = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            self._ends_word[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        pieces, end_indices = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[end_indices]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries. Return the pieces and each text's cumulative piece count."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]

        # Split at the start of a whitespace run, and before punctuation that follows a letter.
        candidates = np.flatnonzero(self._ends_word[data[1:]]) + 1
        prev_bytes = data[candidates - 1]
        after_unicode_space = (prev_bytes > 127) & np.isin(
            data[candidates - 2], _UNICODE_SPACE_BYTES
        )
        after_letter = ((prev_bytes | 0x20) >= ord("a")) & (
            (prev_bytes | 0x20) <= ord("z")
        )
        can_split = after_letter | (
            (data[candidates] <= SPACE) & (prev_bytes > SPACE) & ~after_unicode_space
        )

        starts = np.sort(
            np.concatenate([offsets, candidates[can_split] + offsets[0]]), kind="stable"
        )
        pieces = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), data_buffer
        )
        return pieces, np.searchsorted(starts, offsets[1:])

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, encoding any cache misses."""
        indices = pc.index_in(self._pieces, distinct_pieces)
        hit_indices = indices.drop_null().to_numpy()
        is_new = np.ones(len(distinct_pieces), bool)
        is_new[hit_indices] = False
        new_pieces = distinct_pieces.filter(is_new)
        ranges = cuts(pc.binary_length(new_pieces).to_numpy(), _ENCODE_CALL_BYTES)
        new_ids = pa.chunked_array(
            [self._encode_apart(new_pieces[i:j]) for i, j in ranges], _TOKEN_IDS_TYPE
        )
        new_ids = new_ids.combine_chunks()
        token_ids = pa.concat_arrays(
            [*self._ids.filter(indices.is_valid()).chunks, new_ids]
        )

        # Grow the cache by appending chunks, so existing entries are never copied.
        if (
            len(new_pieces)
            and self._pieces.nbytes + self._ids.nbytes < REMEMBERED_BYTES
        ):
            self._pieces = pa.chunked_array([*self._pieces.chunks, new_pieces])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return token_ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

    def _encode_apart(self, pieces: pa.Array) -> pa.Array:
        words = pieces.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
