"""Vectorised text operations on Arrow batches: slicing, splitting, normalization and n-gram hashing.

Texts are processed together in flat arrays, with ``offsets`` or ``text_indices`` mapping each
element to its text. Batches are sliced at text boundaries, so a task's memory usage depends on the
slice size and the longest text, never on the partition size.
"""

import unicodedata
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**18
SPACE = ord(" ")

# Fixed size added per row, which bounds the row count of a slice of empty texts.
_ROW_OVERHEAD_BYTES = 64
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cuts(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, stop)`` index ranges whose sizes sum to about ``target_size``.

    A range can exceed the target by the size of its first element.
    """
    if not len(sizes):
        return iter(())
    ends = np.cumsum(sizes, dtype=np.int64)
    chunk_size = ends[-1] // max(round(ends[-1] / target_size), 1) + 1
    return pairwise(
        [0, *(np.flatnonzero(np.diff(ends // chunk_size)) + 1).tolist(), len(sizes)]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``slice_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for start, stop in cuts(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            slice_bytes,
        ):
            yield batch[start:stop]


def make_text_udf(
    compute_fields: Callable[[pa.Array], dict], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps each text to a struct with ``schema``. Texts must not be null.

    ``compute_fields`` takes a slice of texts and returns a dict of arrays keyed by field name.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                pa.record_batch(compute_fields(batch["text"])).to_struct_array()
                for batch in slices
            ]
        )

    return arrow_udf(process_batch, schema)


def dictionary_encode_parts(
    parts: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the parts of split texts.

    Returns the text index and dictionary index of each non-empty part, and the dictionary.
    """
    encoded = parts.flatten().dictionary_encode()
    dict_indices = encoded.indices.to_numpy().astype(np.int64)
    text_indices = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[dict_indices]
    return text_indices[non_empty], dict_indices[non_empty], encoded.dictionary


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and code point of every character in ``texts``."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.repeat(np.arange(len(texts)), lengths), code_points


def normalize_texts(
    texts: Sequence[str], categories: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts and keep only characters in the given major Unicode categories.

    Each run of other characters collapses to one space, and every text starts and ends with a
    space. Returns the text index, code point and original position of each remaining character.
    Positions refer to the concatenated, space-padded texts before any character was removed.
    """
    text_indices, code_points = to_code_points([f" {text} " for text in texts])
    lookup_table = np.full(code_points.max(initial=127) + 1, SPACE, np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = lookup_table.take(code_points)
    is_space = code_points == SPACE
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = ~(is_space[1:] & is_space[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    positions = np.flatnonzero(keep_mask)
    return text_indices.take(positions), code_points.take(positions), positions


def rolling_hashes(symbols: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at all positions for n from 1 to ``max_order``. Use the high bits."""
    symbols = symbols.astype(np.uint64)
    hashes = symbols * _HASH_MULTIPLIER
    yield hashes
    for offset in range(1, max_order):
        hashes = hashes[:-1] + symbols[offset:]
        hashes *= _HASH_MULTIPLIER
        yield hashes


def hash_ngrams(
    text_indices: np.ndarray, symbols: np.ndarray, orders: Collection[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-gram hashes per order, skipping n-grams that cross a text boundary."""
    for order, hashes in enumerate(rolling_hashes(symbols, max(orders)), start=1):
        if order in orders:
            start_text_indices = text_indices[: len(hashes)]
            within_text = start_text_indices == text_indices[order - 1 :]
            yield start_text_indices[within_text], hashes[within_text]


def high_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2**num_bits`` entries."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the hashes so that their low bits are as well distributed as their high bits."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)
