"""Benchmark decontamination by approximate string matching with the q-gram lemma.

A passage of n characters that occurs with at most k edits shares at least n + 1 - q(k + 1) of its
q-grams with the document, on at most k + 1 adjacent diagonals of the alignment matrix. Shared
q-grams are therefore counted in overlapping diagonal bands, and banded alignment runs only on the
regions that reach this threshold. The filter has no false negatives (Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length", 2006).

The benchmark is sent to the tasks in blocks of bounded size. The first block is matched as the
documents are read, so a single-block benchmark costs one scan and no shuffle. Each additional block
takes a separate pass, whose matches are materialized before the next block is fetched and are
joined back at the end.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    sort_array,
)

from tallycart.llm.tables import (
    ROW_KEY_COLUMNS,
    adaptive_join,
    wrap_rows_with_key,
    row_key,
    sanitize_text,
)
from tallycart.llm.texts import (
    cuts,
    normalize_texts,
    high_bits,
    concat_ranges,
    rolling_hashes,
    slice_batches,
)
from tallycart.sources.scratch import materialize

# Number of benchmark characters to search for in each pass over the documents.
BLOCK_CHARS = 2**20
# Per-task batch sizes for q-gram hits and candidate regions.
HITS_AT_ONCE = 2**19
REGION_BATCH_SIZE = 2**12

# Match on letters, marks and digits; ignore case, punctuation and the type of whitespace.
_UNICODE_CATEGORIES = "LMN"
_LOW_32_BITS_MASK = 2**32 - 1
_MATCHES_SCHEMA = "array<struct<start long, end long, item_id long, edits long>>"


@dataclass(frozen=True)
class MatchRule:
    """Parameters for matching benchmark text.

    Items are split into passages of ``passage_chars`` characters at intervals of ``stride``, with
    the last passage aligned to the item's end. A shorter item is a single passage, and items under
    ``min_chars`` are skipped as too short to indicate contamination. A passage matches if its edit
    distance is at most ``error_rate`` times its length and less than its number of disjoint
    q-grams. With the defaults, any 79 consecutive characters (about 13 words) copied from an item
    contain a full passage.
    """

    passage_chars: int = 64
    stride: int = 16
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("1 <= q <= min_chars <= passage_chars must hold")
        if self.stride < 1 or self.error_rate < 0:
            raise ValueError(
                "stride must be positive and error_rate must not be negative"
            )

    def edit_budget(self, length):
        """Return the maximum edit distance allowed for a passage of ``length`` characters."""
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9).astype(int), length // self.q - 1
        )


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A match is a span of overlapping
    passages from one item. It holds its ``start`` and ``end`` in the document (code points, end
    exclusive), the ``item_id``, and the minimum ``edits`` among its passages.

    Null and empty texts on either side never match. Rows with a null or duplicate id are evaluated
    on their own text, and benchmark items are deduplicated. Other columns are ignored. Empty
    ``docs`` produce no rows, and an empty benchmark produces no matches.
    """
    return _with_matches(docs, benchmark, rule).select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that ``find_benchmark_text`` flags, preserving all columns."""
    return (
        _with_matches(docs, benchmark, rule)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(docs: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return ``row`` (a struct of all input columns) and its sorted ``matches``."""
    match_exprs = (
        _find_block_matches(*block, rule) for block in _iter_benchmark_blocks(benchmark)
    )
    keyed_df, matches = wrap_rows_with_key(docs), next(match_exprs)
    block_dfs = [
        materialize(keyed_df.select(*ROW_KEY_COLUMNS, explode(expr).alias("match")))
        for expr in match_exprs
    ]
    if block_dfs:
        grouped = reduce(DataFrame.unionByName, block_dfs).groupBy(*ROW_KEY_COLUMNS)
        keyed_df = adaptive_join(
            keyed_df,
            grouped.agg(collect_set("match").alias("more")),
            ROW_KEY_COLUMNS,
            "left",
        )
        matches = concat(matches, coalesce("more", array()))
    return keyed_df.select("row", sort_array(array_distinct(matches)).alias("matches"))


def _find_block_matches(
    item_ids: Sequence[int | None], items: Sequence[str], rule: MatchRule
) -> Column:
    """Build a column expression that matches one block of items against ``row.text``."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(items, rule)
        ids = pa.array(item_ids, pa.int64())
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            matches = index.search(batch["text"].to_pylist())
            row, item, start, end, edits = matches.take(np.argsort(matches[0]), axis=1)
            fields = {
                "start": start,
                "end": end,
                "item_id": ids.take(item),
                "edits": edits,
            }
            offsets = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            )

    return arrow_udf(search, _MATCHES_SCHEMA)(sanitize_text("row.text"))


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Yield one or more blocks of item ids and texts, ending each once it reaches ``BLOCK_CHARS``."""
    items_df = benchmark.select(col("item_id").cast("long"), sanitize_text()).distinct()
    item_ids, items, size = [], [], 0
    for item_id, item in items_df.toLocalIterator():
        if size >= BLOCK_CHARS:
            yield item_ids, items
            item_ids, items, size = [], [], 0
        item_ids.append(item_id)
        items.append(item)
        size += len(item) + 1
    yield item_ids, items


class PassageIndex:
    """A hash index of the q-grams in a block of benchmark items."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self._rule = rule
        self._item, self._codes, _ = normalize_texts(items, _UNICODE_CATEGORIES)
        bounds = np.searchsorted(self._item, np.arange(len(items) + 1))
        # Per item, excluding the surrounding spaces: start offset, length, passage length,
        # edit budget, and minimum number of shared q-grams.
        self._start = bounds[:-1] + 1
        self._chars = np.diff(bounds) - 2
        self._width = np.minimum(self._chars, rule.passage_chars)
        self._budget = rule.edit_budget(self._width)
        self._needed = self._width + 1 - rule.q * (self._budget + 1)
        # Number of diagonals between band starts. Each band is two steps wide.
        self._band_step = int(rule.edit_budget(rule.passage_chars)) + 1

        is_indexable = self._chars >= rule.min_chars
        item_positions = concat_ranges(
            self._start[is_indexable], self._chars[is_indexable] - rule.q + 1
        )
        self._bits = len(item_positions).bit_length() + 4
        slots = self._slots(self._codes)[item_positions]
        self._places = item_positions[np.argsort(slots, kind="stable")]
        used_slots, self._counts = np.unique(slots, return_counts=True)
        self._firsts = np.cumsum(self._counts) - self._counts
        self._entries = np.full(2**self._bits, -1, np.int32)
        self._entries[used_slots] = np.arange(len(used_slots))

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return the matches in ``texts`` as five rows: text index, item, start, end and edits."""
        text_indices, codes, source_offsets = normalize_texts(
            texts, _UNICODE_CATEGORIES
        )
        # Pad between texts by more than the edit budget so that no match spans two texts.
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        padded = np.insert(codes, np.repeat(bounds[1:], self._band_step), 0)

        matches = [np.zeros((4, 0), np.int64)]
        for bands, item_positions in self._shared_qgrams(padded):
            regions = self._regions(bands, item_positions)
            for first in range(0, len(regions), REGION_BATCH_SIZE):
                matches.append(
                    _merge_overlapping_matches(
                        self._align(padded, regions[first : first + REGION_BATCH_SIZE])
                    )
                )
        item, start, end, edits = _merge_overlapping_matches(
            np.concatenate(matches, axis=1)
        )

        padding = self._band_step * np.arange(len(bounds))
        row = np.searchsorted(bounds + padding, end - 1, side="right") - 1
        clipped = np.clip(
            [start, end - 1] - padding[row], bounds[row] + 1, bounds[row + 1] - 2
        )
        first, last = source_offsets[clipped] - source_offsets[bounds[row]] - 1
        return np.stack([row, item, first, last + 1, edits])

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return high_bits(
            deque(rolling_hashes(codes, self._rule.q), maxlen=1)[0], self._bits
        )

    def _shared_qgrams(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each shared q-gram's band and position in the items, in overlapping batches."""
        entries = self._entries.take(self._slots(text))
        positions = np.flatnonzero(entries >= 0)
        entries = entries[positions]
        counts = self._counts[entries]
        overlap = self._rule.passage_chars + self._band_step
        for start, stop in cuts(counts, HITS_AT_ONCE):
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + overlap)
            )
            item_positions = self._places[
                concat_ranges(self._firsts[entries[batch]], counts[batch])
            ]
            yield (
                np.repeat(positions[batch], counts[batch]) - item_positions
            ) // self._band_step, item_positions

    def _regions(self, bands: np.ndarray, item_positions: np.ndarray) -> np.ndarray:
        """Return ``band << 32 | start`` for each passage with enough shared q-grams in a band."""
        q, stride = self._rule.q, self._rule.stride
        hits = bands << 32 | item_positions
        hits = np.sort(np.concatenate([hits, hits - 2**32]))
        # A hit starts a dense run if enough hits in the same band follow within one passage length.
        item = self._item[hits & _LOW_32_BITS_MASK]
        last_hit_idx = np.arange(len(hits)) + self._needed[item] - 1
        last_hits = np.append(hits, 2**62).take(last_hit_idx, mode="clip")
        dense_idx = np.flatnonzero(last_hits - hits <= self._width[item] - q)
        hits = hits[dense_idx]
        item = item[dense_idx]
        last_hits = last_hits[dense_idx]

        # Every passage of the item that contains the run becomes a candidate region.
        run_start = (hits & _LOW_32_BITS_MASK) - self._start[item]
        run_end = run_start + last_hits - hits + q
        last_start = self._chars[item] - self._width[item]
        first_passage = -(np.minimum(self._width[item] - run_end, 0) // stride)
        last_passage = np.where(
            run_start >= last_start, -(-last_start // stride), run_start // stride
        )
        counts = np.where(
            run_end <= self._chars[item],
            np.maximum(last_passage - first_passage + 1, 0),
            0,
        )
        run_idx = np.repeat(np.arange(len(hits)), counts)
        starts = np.minimum(
            concat_ranges(first_passage, counts) * stride, last_start[run_idx]
        )
        return np.unique(
            (hits[run_idx] & ~_LOW_32_BITS_MASK) | (self._start[item[run_idx]] + starts)
        )

    def _align(self, text: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Align the regions and return item, start, end and edits for those within the edit budget."""
        band_width = 2 * self._band_step
        starts = regions & _LOW_32_BITS_MASK
        item = self._item[starts]
        passage_len = self._width[item]
        window_start = starts + (regions >> 32) * self._band_step
        positions = window_start + np.arange(passage_len.max() + band_width)[:, None]
        window = text.take(positions, mode="clip") * (positions >= 0)

        # Each DP cell holds edits * band_width + the starting diagonal of its best alignment.
        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        cells = np.repeat(diagonals, len(regions), axis=1)
        edit_cost = np.int32(band_width)
        for step in range(passage_len.max()):
            passage_codes = self._codes.take(starts + step, mode="clip")
            next_cells = cells + edit_cost * (
                window[step : step + band_width] != passage_codes
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for diag in range(1, band_width):
                np.minimum(
                    next_cells[diag],
                    next_cells[diag - 1] + edit_cost,
                    out=next_cells[diag],
                )
            cells = np.where(step < passage_len, next_cells, cells)

        edits, start_diag = np.divmod(cells.min(axis=0), band_width)
        alignments = np.stack(
            [
                item,
                window_start + start_diag,
                window_start + cells.argmin(axis=0) + passage_len,
                edits,
            ]
        )
        return alignments[:, edits <= self._budget[item]]


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge each item's overlapping spans. Input and output rows are item, start, end and edits."""
    if not matches.shape[1]:
        return matches
    item, start, end, edits = matches[:, np.lexsort(matches[1::-1])]
    running_max_end = np.maximum.accumulate((item << 33) + end)
    group_starts = np.flatnonzero(
        np.append(True, ((item << 33) + start)[1:] >= running_max_end[:-1])
    )
    ends = np.maximum.reduceat(end, group_starts)
    min_edits = np.minimum.reduceat(edits, group_starts)
    return np.stack([item[group_starts], start[group_starts], ends, min_edits])
