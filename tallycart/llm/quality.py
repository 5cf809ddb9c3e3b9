"""Assess text quality with heuristic rules and a calibrated classifier on hashed n-grams.

Features are the relative frequencies of word and character n-grams, hashed into a fixed number of
buckets. An MLlib logistic regression is fitted on them and calibrated on a held-out split.
The model is linear in the frequencies, so scoring a text only averages the weights of its n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tallycart.llm.calibration import fit_calibration, sigmoid
from tallycart.llm.tables import sample_labelled_docs, sanitize_text
from tallycart.llm.texts import (
    to_code_points,
    high_bits,
    hash_ngrams,
    dictionary_encode_parts,
    slice_batches,
    make_text_udf,
)
from tallycart.sources.scratch import materialize

# The base rules reject a text with too few words, or with too many words in repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Minimum predicted probabilities for keeping a text and for grading it high.
KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9

WORD_NGRAM_ORDERS = (1, 2)
CHAR_NGRAM_ORDERS = (2, 3)
# Character-class n-grams help the model generalize across similar kinds of noise.
CHAR_CLASS_NGRAM_ORDERS = (1, 2)
CHARACTER_CLASSES = (whitespace, ascii_uppercase, digits, ".,", punctuation)
FEATURE_BITS = 16

# Sentinel for a word equal to the previous one, so all consecutive repeats share a feature.
_REPEAT_MARKER = np.uint64(2**63 + 1)
# Maps each ASCII character to a symbol outside the Unicode range that encodes its classes.
# Non-ASCII characters use the last entry.
_CLASS_SYMBOLS = np.array(
    [
        2**21
        + sum(
            (chr(code) in chars) << bit for bit, chars in enumerate(CHARACTER_CLASSES)
        )
        for code in range(128)
    ],
    np.uint32,
)
# Sorting all the n-grams of a slice takes several times as much memory as scoring them.
_EXAMPLE_SLICE_BYTES = 2**16
_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double, grade string"
)


@dataclass(frozen=True)
class QualityModel:
    """An intercept and per-bucket weights that give the calibrated log-odds of good quality."""

    intercept: float
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 5000,
    reg_param: float = 1e-6,
) -> QualityModel:
    """Train on at most ``max_training_rows`` documents whose ``labels.quality`` is 0 or 1.

    The weights are fitted on 80% of the sample with L2 regularization strength ``reg_param``, and
    the rest is used for calibration. If the training split lacks either class, the returned model
    predicts 0.5 for every text.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_training_rows)
    # Split by text hash so duplicates cannot leak between the training and calibration sets.
    sample = sample.withColumn("calibrates", pmod(xxhash64("text"), 5) == 0)
    schema = StructType().add("label", "integer").add("calibrates", "boolean")
    examples = materialize(
        sample.mapInArrow(_featurize_examples, schema.add("features", VectorUDT()))
    )
    training_set = examples.where("NOT calibrates")
    if training_set.select("label").distinct().count() < 2:
        return QualityModel(0.0, np.zeros(2**FEATURE_BITS))

    estimator = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        weightCol="weight",
        maxIter=40,
        tol=1e-4,
    )
    model = estimator.fit(_equalize_feature_variances(training_set))
    predictions = model.transform(examples.where("calibrates"))
    margins = predictions.select(vector_to_array("rawPrediction")[1], "label").toArrow()
    shift, slope = fit_calibration(
        *(c.to_numpy() for c in margins.columns), (0.0, 1.0), pull=0.1
    )
    return QualityModel(
        shift + slope * model.intercept, slope * model.coefficients.toArray()
    )


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, text statistics and quality assessment.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols`` (occurrences of ``SYMBOLS``), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in an 8-word window that occurs more
    than once in the text). A text is ``kept`` unless it is ``base_failed`` or its ``probability``
    is below ``KEEP_THRESHOLD``; its ``grade`` is high, fair or rejected.

    Null text is treated as empty and fails the base rules. Rows are scored independently,
    regardless of id. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _build_assessment_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    return docs.where(_build_assessment_column(model)["kept"])


def _build_assessment_column(model: QualityModel) -> Column:
    def assess_batch(texts: pa.Array) -> dict:
        parsed = _ParsedTexts(texts)
        counts = parsed.counts()
        margins = np.full(len(texts), model.intercept)
        for row_ids, buckets, totals in parsed.features():
            margins += parsed.total(row_ids, model.weights.take(buckets)) / np.maximum(
                totals, 1
            )
        probability = sigmoid(margins)

        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        passed = ~failed & (probability >= KEEP_THRESHOLD)
        grade = np.select(
            [~passed, probability < HIGH_QUALITY_THRESHOLD],
            ["rejected", "fair"],
            "high",
        )
        return dict(
            counts,
            base_failed=failed,
            kept=passed,
            probability=probability,
            grade=grade,
        )

    return make_text_udf(assess_batch, _ASSESSMENT_SCHEMA)(sanitize_text())


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of each labelled row with a sparse feature vector."""
    for batch in slice_batches(batches, _EXAMPLE_SLICE_BYTES):
        features = list(_ParsedTexts(batch["text"]).features())
        keys = np.concatenate(
            [row_ids << FEATURE_BITS | buckets for row_ids, buckets, _ in features]
        )
        frequencies = np.concatenate(
            [1 / totals[row_ids] for row_ids, _, totals in features]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        offsets = np.searchsorted(
            keys >> FEATURE_BITS, np.arange(len(batch) + 1)
        ).astype(np.int32)
        fields = [
            np.zeros(len(batch), np.int8),
            np.full(len(batch), 2**FEATURE_BITS, np.int32),
            pa.ListArray.from_arrays(
                offsets, (keys % 2**FEATURE_BITS).astype(np.int32)
            ),
            pa.ListArray.from_arrays(
                offsets, np.bincount(inverse, frequencies).astype(float)
            ),
        ]
        vectors = pa.StructArray.from_arrays(fields, to_arrow_type(VectorUDT()).names)
        yield batch.select(["label", "calibrates"]).append_column("features", vectors)


def _equalize_feature_variances(examples: DataFrame) -> DataFrame:
    """Append an extreme outlier row with negligible weight that dominates every feature's variance.

    MLlib scales each feature by its standard deviation even with ``standardization=False``. For
    rare n-grams, that would make the penalty so steep that the solver barely makes progress.
    """
    extremes = array_to_vector(array_repeat(lit(1e12), 2**FEATURE_BITS))
    outlier = examples.sparkSession.range(0, 1, 1, 1).select(
        lit(0), extremes, lit(1e-20)
    )
    return examples.select("label", "features", lit(1.0).alias("weight")).union(outlier)


class _ParsedTexts:
    """A batch of texts parsed into words and code points."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._word_owners, self._words, self._distinct = dictionary_encode_parts(
            pc.ascii_split_whitespace(texts)
        )
        self._owners, self._codes = to_code_points(texts.to_pylist())

    def total(
        self, row_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` per text, or count entries if omitted. ``row_ids`` must be sorted."""
        bounds = np.searchsorted(row_ids, np.arange(len(self._texts) + 1))
        if values is None:
            return np.diff(bounds)
        totals = np.zeros(len(self._texts), values.dtype)
        non_empty = np.diff(bounds) > 0
        totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
        return totals

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, hash buckets and per-text n-gram counts for each n-gram type."""
        word_bytes = self._distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        words = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[self._words]
        words[1:][
            (np.diff(self._words) == 0) & (np.diff(self._word_owners) == 0)
        ] = _REPEAT_MARKER
        for row_ids, hashes in chain(
            hash_ngrams(self._word_owners, words, WORD_NGRAM_ORDERS),
            hash_ngrams(self._owners, self._codes, CHAR_NGRAM_ORDERS),
            hash_ngrams(
                self._owners,
                _CLASS_SYMBOLS.take(self._codes, mode="clip"),
                CHAR_CLASS_NGRAM_ORDERS,
            ),
        ):
            yield row_ids, high_bits(hashes, FEATURE_BITS), self.total(row_ids)

    def counts(self) -> dict[str, np.ndarray]:
        """Compute the per-text statistics for the base rules."""
        lengths = pc.utf8_length(self._distinct).to_numpy().astype(np.int64)
        is_symbol = np.isin(np.arange(128), [ord(symbol) for symbol in SYMBOLS])
        return {
            "n_words": self.total(self._word_owners),
            "word_chars": self.total(self._word_owners, lengths[self._words]),
            "n_symbols": self.total(
                self._owners[is_symbol.take(self._codes, mode="clip")]
            ),
            "n_dup_lines": self._duplicate_lines(),
            "n_repeat_words": self._repeat_words(),
        }

    def _duplicate_lines(self) -> np.ndarray:
        row_ids, line_ids, dictionary = dictionary_encode_parts(
            pc.split_pattern(self._texts, "\n")
        )
        non_blank = ~pc.ascii_is_space(dictionary).to_numpy(zero_copy_only=False)[
            line_ids
        ]
        unique_keys = np.unique(row_ids[non_blank] << 32 | line_ids[non_blank])
        return self.total(row_ids[non_blank]) - self.total(unique_keys >> 32)

    def _repeat_words(self) -> np.ndarray:
        # Prefix doubling: encoding pairs of half-window ids gives collision-free ids per text.
        row_ids, width = self._word_owners, 1
        windows = _dictionary_encode_pairs(row_ids, self._words)
        while width < REPEAT_WINDOW:
            shift = min(width, REPEAT_WINDOW - width)
            windows = _dictionary_encode_pairs(windows[:-shift], windows[shift:])
            width = width + shift
        starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
        is_repeated = np.zeros(len(row_ids), bool)
        for offset in range(REPEAT_WINDOW):
            is_repeated[starts + offset] = True
        return self.total(row_ids[is_repeated])


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
