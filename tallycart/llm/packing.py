"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each piece is assigned to the open sequence with the tightest fit. If none has room, a new sequence
is opened, and if that exceeds the limit, the fullest one is closed permanently (Csirik and Johnson,
"Bounded space on-line bin packing: best is better than first", 2001). Each task packs its partition
while tokenizing it, so there is no shuffle and memory use does not grow with the corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallycart.llm.tables import sanitize_text
from tallycart.llm.tokenizing import (
    Vocabulary,
    encode_documents,
    estimate_encoding_tasks,
)

_PIECES_PER_BATCH = 256
_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    open_bins: int = 2048,
    lookahead: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full length. Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length``, ``ids`` (little-endian uint32 token ids),
    ``sequence_id`` and ``offset`` (token offset in the sequence, contiguous from 0).

    Each task keeps at most ``open_bins`` sequences open. Pieces are buffered ``lookahead`` at a
    time and packed longest first to reduce unused space; a value of 1 packs them in arrival order.

    Null or empty text yields only the end-of-document token. All rows are packed, including those
    with null or duplicate ids. Ties in length are broken by ``doc_id``. Other columns are ignored,
    and empty input produces empty output.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError("capacity, open_bins and lookahead must be positive")

    def pack_partition(batches):
        bins = OpenBins(capacity, open_bins)
        pieces = _pieces(encode_documents(batches, vocabulary), capacity)
        while buffer := sorted(
            islice(pieces, lookahead), key=lambda piece: -piece["length"]
        ):
            for piece in buffer:
                piece["sequence_id"], piece["offset"] = bins.place(piece["length"])
            while buffer:
                yield pa.RecordBatch.from_pylist(
                    buffer[:_PIECES_PER_BATCH], _PACKED_PIECE_SCHEMA
                )
                del buffer[:_PIECES_PER_BATCH]

    partition_offset = shiftleft(spark_partition_id().cast("long"), 32)
    return (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .coalesce(estimate_encoding_tasks(docs))
        # A deterministic row order ensures that a retried task produces the same packing.
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PACKED_PIECE_SCHEMA))
        .withColumn("sequence_id", partition_offset + col("sequence_id"))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    ordered = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "placed"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("placed.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("placed.doc_id").alias("doc_ids"),
            col("placed.offset").alias("offsets"),
        )
    )


class OpenBins:
    """A pool of at most ``limit`` open bins, indexed by free space using a bitset."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._spaces = 0
        self._bins = defaultdict(list)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin and return the bin id and the item's offset."""
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit_index(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit_index(self._spaces))
            self._put(free_space - length, bin_id)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id

    def _put(self, free_space: int, bin_id: int) -> None:
        self._bins[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._open += 1


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _pieces(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int
) -> Iterator[dict]:
    for doc_id, ids in documents:
        for index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield {
                "doc_id": doc_id,
                "piece": index,
                "start": start,
                "length": end - start,
                "ids": ids[start:end].tobytes(),
            }
