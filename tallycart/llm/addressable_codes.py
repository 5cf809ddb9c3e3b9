"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Values are replaced by their frequency rank, and each rank is split into chunks, least significant
first. Level 1 holds the first chunk of every value, level 2 the second chunk of those that have
one, and so on. Each level has a bitmap of continuation bits, and the number of set bits before a
value is its position in the next level. A rank directory gives that number in constant time
(Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes", 2013).

An encoding consists of these little-endian sections: the distinct values in frequency order
(uint32), the number of chunks in each level (uint64), and then each level's chunks (low nibble
first), bitmap (uint64 words) and rank directory (uint32: the set bits before each 512-bit block).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Chunk width in bits for each level, 32 in total.
CHUNK_BITS = (8, 4, 4, 8, 8)

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode(values: np.ndarray) -> list[np.ndarray]:
    """Encode the vocabulary ids in ``values`` and return the encoded sections."""
    counts = np.bincount(values)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.min_scalar_type(max(len(symbols), 256)))
    ranks[symbols] = np.arange(len(symbols))

    remaining, sizes, levels = ranks[values], [], []
    for bits in CHUNK_BITS:
        if not len(remaining):
            break
        chunks = (remaining & (2**bits - 1)).astype(np.uint8)
        if bits == 4:
            chunks = np.pad(chunks, (0, len(chunks) % 2))
            chunks = chunks[0::2] | (chunks[1::2] << 4)
        has_next = remaining >= 2**bits
        continuation_bits = np.pad(has_next, (0, -len(remaining) % _BLOCK_BITS))
        bitmap = np.packbits(continuation_bits, bitorder="little").view("<u8")
        block_counts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        levels += [
            chunks,
            bitmap,
            (np.cumsum(block_counts) - block_counts).astype("<u4"),
        ]
        sizes.append(len(remaining))
        remaining = remaining.compress(has_next) >> bits
    return [symbols.astype("<u4"), np.array(sizes, "<u8"), *levels]


@dataclass(frozen=True)
class _Level:
    bits: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunk(self, positions: np.ndarray) -> np.ndarray:
        if self.bits == 8:
            return self.chunks[positions].astype(np.int64)
        return (self.chunks[positions // 2] >> (positions % 2 * 4)) & 15

    def continues(self, positions: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[positions // 8] >> (positions % 8)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] << (
            np.uint64(64) - prefix_bits
        )
        return self.directory[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )


class DirectlyAddressableCodes:
    """A zero-copy reader for the sections produced by ``encode``."""

    def __init__(self, sections: Sequence):
        self._symbols = np.frombuffer(sections[0], "<u4")
        sizes = np.frombuffer(sections[1], "<u8").tolist()
        dtypes = ("u1", "<u8", "<u4")
        self._levels = [
            _Level(bits, size, *map(np.frombuffer, sections[start : start + 3], dtypes))
            for bits, size, start in zip(CHUNK_BITS, sizes, range(2, len(sections), 3))
        ]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``, reading only a few bytes per value and level."""
        ranks = np.zeros(len(positions), np.int64)
        pending, shift = np.arange(len(positions)), 0
        for level in self._levels:
            ranks[pending] |= level.chunk(positions) << shift
            has_next = level.continues(positions)
            pending = pending[has_next]
            positions = level.rank(positions[has_next])
            shift += level.bits
        return self._symbols[ranks]

    def all(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank queries."""
        upper_bits = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            chunks = level.chunks
            if level.bits == 4:
                chunks = np.stack([chunks & 15, chunks >> 4], axis=1).ravel()[
                    : level.size
                ]
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            ranks = chunks.astype(np.uint32)
            ranks[np.flatnonzero(has_next)] |= upper_bits << level.bits
            upper_bits = ranks
        return self._symbols[upper_bits]
