"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored together, with one bit per language in every slot. ANDing an n-gram's slots therefore
gives a bitmask of all the languages that contain it, regardless of how many there are. The
prediction is the language with the most hits in a text, after subtracting its filter's expected
false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    shiftright,
)

from tallycart.llm.tables import sanitize_text
from tallycart.llm.texts import (
    normalize_texts,
    mix_hashes,
    hash_ngrams,
    slice_batches,
    make_text_udf,
)
from tallycart.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 4, 5)
# A filter has 2**SLOT_BITS slots. An n-gram's slots are consecutive bit fields of its 64-bit hash.
SLOT_BITS = 20
NUM_HASHES = 3
# The filters are sent to every task and take 64 MiB at this limit.
MAX_LANGUAGES = 512

_COUNT_SLICE_BYTES = 2**21
_SLOT_MASK = 2**SLOT_BITS - 1
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, most frequent first, and their Bloom filters, packed 8 per byte in each slot.

    ``false_hits`` holds the false positive rate of each filter.
    """

    languages: list[str]
    planes: np.ndarray
    false_hits: np.ndarray


def train_language_filters(
    docs: DataFrame, min_share: float = 5e-6, max_ratio: float = 4.0
) -> LanguageFilters:
    """Count the n-grams of every document with a non-null ``lang`` and build the filters.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share``,
    unless it is more than ``max_ratio`` times as frequent in another language. This keeps
    foreign-language quotations from saturating the filters as the corpus grows, and limits each
    filter to ``1 / min_share`` n-grams.
    """
    labeled_df = docs.filter(isnotnull("lang")).select(
        "lang", sanitize_text().alias("text")
    )
    counts_df = materialize(
        labeled_df.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    top_languages = totals_df.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    languages = [row.lang for row in top_languages]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    lang_idx = (
        array_position(lit(languages).cast("array<string>"), col("lang")).cast("int")
        - 1
    )
    slots = (
        shiftright("gram", i * SLOT_BITS).bitwiseAND(_SLOT_MASK)
        for i in range(NUM_HASHES)
    )
    bitmasks_df = (
        counts_df.join(broadcast(totals_df), "lang")
        .select(
            "gram", lang_idx.alias("number"), (col("n") / col("total")).alias("share")
        )
        .filter(col("share") >= min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") * max_ratio >= col("highest"))
        .select("number", explode(array(*slots)).alias("slot"))
        .groupBy(shiftright("number", 3), "slot")
        .agg(expr("bit_or(shiftleft(1, number % 8))"))
    )
    plane, slot, bits = (column.to_numpy() for column in bitmasks_df.toArrow().columns)
    planes = np.zeros((-(-len(languages) // 8), 2**SLOT_BITS), np.uint8)
    planes[plane, slot] = bits
    set_bits = np.ravel(
        [np.bincount(row, minlength=256) @ _BYTE_TO_BITS for row in planes]
    )
    return LanguageFilters(
        languages, planes, (set_bits[: len(languages)] / 2**SLOT_BITS) ** NUM_HASHES
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's share of the corrected hits across all languages. Ties go
    to the more frequent language. The result is ``und`` with a score of 0 if the text is null or
    has no letters, or if the filters contain no languages. Ids may be null or duplicated, other
    columns are ignored, and empty input produces no rows.
    """

    def identify(texts: pa.Array) -> dict:
        hits = compute_corrected_hits(texts.to_pylist(), filters)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        # Append a column for UNDETERMINED, which argmax selects only if it is the only column.
        hits = np.pad(hits * has_letter[:, None], [(0, 0), (0, 1)])
        best_idx = np.where(has_letter, hits.argmax(axis=1), len(filters.languages))
        return {
            "lang_pred": pa.array([*filters.languages, UNDETERMINED]).take(best_idx),
            "score": hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1),
        }

    prediction = make_text_udf(identify, "lang_pred string, score double")(
        sanitize_text()
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def compute_corrected_hits(texts: list[str], filters: LanguageFilters) -> np.ndarray:
    """Count the n-gram hits for each text and language, corrected for expected false positives."""
    hits = np.zeros((len(texts), len(filters.planes), 8))
    ngram_counts = np.zeros(len(texts))
    for text_indices, hashes in _iter_ngram_hashes(texts):
        ngram_counts += np.diff(
            np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )
        slots = [hashes >> (i * SLOT_BITS) & _SLOT_MASK for i in range(NUM_HASHES)]
        for plane_idx, plane in enumerate(filters.planes):
            masks = reduce(np.bitwise_and, map(plane.take, slots))
            mask_counts = np.bincount(
                text_indices << 8 | masks, minlength=256 * len(texts)
            )
            hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    hits = hits.reshape(len(texts), -1)[:, : len(filters.languages)]
    return np.maximum(hits - np.outer(ngram_counts, filters.false_hits), 0) / (
        1 - filters.false_hits
    )


def _iter_ngram_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    text_indices, letters, _ = normalize_texts(texts, "LM")
    return (
        (text_indices, mix_hashes(hashes))
        for text_indices, hashes in hash_ngrams(text_indices, letters, NGRAM_ORDERS)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _COUNT_SLICE_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            for _, hashes in _iter_ngram_hashes(texts):
                ngrams, counts = np.unique(hashes, return_counts=True)
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})
