"""Score toxicity by matching clauses against a weighted finite-state grammar.

Words and punctuation are mapped to the symbols of ``abuse_grammar``, which assigns each clause a
weight. A logistic curve converts a text's total weight and weight per word into a probability.
Labelled documents are used both to fit the curve and to learn insults in the corpus's languages.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    flatten,
    get,
    length,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallycart.llm.abuse_grammar import (
    ABUSE,
    END,
    GRAMMAR,
    HARM,
    INSULT,
    PAUSE,
    QUOTE,
    WORD,
    WORDS_BY_SYMBOL,
)
from tallycart.llm.calibration import fit_calibration
from tallycart.llm.tables import sample_labelled_docs, sanitize_text
from tallycart.llm.texts import dictionary_encode_parts, make_text_udf
from tallycart.sources.scratch import materialize

# Prefix lengths used as stems. A term such as "idiot*" matches longer words with that stem.
STEM_LENGTHS = (4, 5, 6, 7)
# Priors: the fraction of terms that are insults, and the fraction of documents containing an
# insult that are toxic.
INSULT_PRIOR = 0.002
INSULT_PRECISION = 0.9

_LETTERS = r"\p{L}\p{M}"
# Added to the word count to bound the density that a single word can produce in a short text.
_SMOOTHING_WORDS = 20
_SKIPPED = -1
_PUNCTUATION_PATTERNS = {
    END: "[.!?;\n…。]",
    QUOTE: '["“”„«»]',
    PAUSE: "[,:—–]",
    WORD: r"[^\W\d_]",
}


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with strengths from 0 to 1, and a logistic calibration curve.

    ``curve`` holds the intercept and the coefficients of ``log(1 + weight)`` and ``log(1 + weight
    per 100 words)``. The default model needs no labels and uses only the grammar's built-in words.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (-4.0, 2.0, 3.0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train on at most ``max_training_rows`` documents whose ``labels.toxic`` is 0 or 1.

    The model keeps at most the ``max_terms`` strongest insults. The curve is fitted on a 25% holdout
    set, scored with insults learned from the remaining documents. Returns the default model if
    there are no labels.
    """
    sample = _deduplicate_by_minhash(
        sample_labelled_docs(docs, labels, "toxic", max_training_rows)
    )
    sample = materialize(sample.withColumn("fits", (pmod("family", 4) > 0).cast("int")))
    text_length = length("text")
    toxic_fraction = sample.agg(
        try_divide(F.sum(text_length * col("label")), F.sum(text_length))
    ).first()[0]

    term_counts = materialize(
        sample.select("label", "fits", explode(_terms(_words())).alias("term"))
        .groupBy("term")
        .agg(
            F.sum("label").alias("toxic"),
            count("*").alias("all"),
            F.sum(col("label") * col("fits")).alias("toxic_fitting"),
            F.sum("fits").alias("all_fitting"),
        )
        .filter("toxic > 1")
    )

    def collect_top_insults(toxic_col: str, total_col: str) -> dict[str, float]:
        strength = _insult_strength(
            col(toxic_col), col(total_col), toxic_fraction or 0.0
        ).alias("strength")
        candidates = term_counts.select("term", strength).filter("strength >= 0.25")
        return dict(candidates.orderBy(desc("strength"), "term").take(max_terms))

    holdout = sample.filter("fits = 0").select(
        "label",
        _extract_abuse_evidence(
            collect_top_insults("toxic_fitting", "all_fitting")
        ).alias("found"),
    )
    label, *features = (
        holdout.select("label", *_calibration_features(col("found"))).toArrow().columns
    )
    prior = ToxicityModel().curve
    curve = fit_calibration(
        np.column_stack(features), label.to_numpy(), prior, pull=0.2
    )
    return ToxicityModel(collect_top_insults("toxic", "all"), curve)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each row from its text alone, returning ``doc_id``, ``score`` (0 to 1) and the evidence.

    ``predicted`` is 1 if the score is at least 0.5. ``n_clauses`` counts the clauses matched by the
    grammar, and ``abuse_weight`` is their total weight. Null or empty text scores the same as text
    with no matches. Ids may be null or duplicated, other columns are ignored, and empty input
    produces empty output.
    """
    evidence, (intercept, *coefs) = col("found"), model.curve
    margin = sum(
        (
            coef * feature
            for coef, feature in zip(coefs, _calibration_features(evidence))
        ),
        lit(intercept),
    )
    score = 1 / (1 + exp(-margin))
    return docs.select(
        "doc_id", _extract_abuse_evidence(model.insults).alias("found")
    ).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "found.n_clauses",
        "found.abuse_weight",
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(f"[{_LETTERS}]+"), 0)


def _terms(words: Column) -> Column:
    """Return the distinct words and their stems. A stem appears once per distinct word that has it."""

    def stem(word: Column, stem_length: int) -> Column:
        return when(
            length(word) > stem_length, concat(word.substr(1, stem_length), lit("*"))
        )

    def expand_word(word: Column) -> Column:
        return array(word, *(stem(word, stem_length) for stem_length in STEM_LENGTHS))

    return array_compact(flatten(transform(array_distinct(words), expand_word)))


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one text per label and ``family``, a MinHash that near-duplicates usually share.

    Otherwise every rare word in a heavily duplicated toxic document would look like an insult.
    """
    shingles = transform(
        "words",
        lambda word, i: xxhash64(word, get("words", i + 1), get("words", i + 2)),
    )
    return (
        sample.withColumn("words", _words())
        .groupBy("label", coalesce(array_min(shingles), lit(0)).alias("family"))
        .agg(F.min("text").alias("text"))
    )


def _insult_strength(
    toxic_count: Column, total_count: Column, toxic_fraction: float
) -> Column:
    """Return the posterior probability that a term is an insult, times its fraction of toxic uses."""
    base_rate = min(max(toxic_fraction, 0.01), 0.8)
    log_odds = (
        math.log(INSULT_PRIOR / (1 - INSULT_PRIOR))
        + toxic_count * math.log(INSULT_PRECISION / base_rate)
        + (total_count - toxic_count)
        * math.log((1 - INSULT_PRECISION) / (1 - base_rate))
    )
    return try_divide(toxic_count, total_count) / (1 + exp(-log_odds))


def _calibration_features(evidence: Column) -> list[Column]:
    density = 100 * evidence.abuse_weight / (evidence.n_words + _SMOOTHING_WORDS)
    return [log1p(evidence.abuse_weight), log1p(density)]


def _extract_abuse_evidence(insults: Mapping[str, float]) -> Column:
    """Compute a struct of ``n_words``, ``n_clauses`` and ``abuse_weight`` from the ``text`` column."""
    entries = {term: (INSULT, strength) for term, strength in insults.items()}
    entries |= {
        word: (symbol, 1.0)
        for symbol, words in WORDS_BY_SYMBOL.items()
        for word in words.split()
    }
    lexicon = _Lexicon(entries)

    def compute_evidence(texts: pa.Array) -> dict:
        text_indices, token_indices, distinct_tokens = dictionary_encode_parts(
            pc.split_pattern(texts, " ")
        )
        symbols, strengths = lexicon.classify(distinct_tokens)
        keep_mask = (symbols != _SKIPPED)[token_indices]
        text_indices = text_indices[keep_mask]
        token_indices = token_indices[keep_mask]
        symbols = symbols[token_indices]

        # Only a clause with an insult or a harmful verb can match.
        clause_breaks = (
            np.flatnonzero((symbols[:-1] == END) | (np.diff(text_indices) > 0)) + 1
        )
        clause_offsets = np.concatenate([[0], clause_breaks, [len(symbols)]])
        trigger_positions = np.flatnonzero((symbols == INSULT) | (symbols == HARM))
        clause_counts = np.zeros(len(texts), np.int64)
        total_weights = np.zeros(len(texts))
        for clause_index in np.unique(
            np.searchsorted(clause_breaks, trigger_positions, side="right")
        ):
            span = slice(clause_offsets[clause_index], clause_offsets[clause_index + 1])
            weight = GRAMMAR.weigh(
                symbols[span].tolist(), strengths[token_indices[span]].tolist(), ABUSE
            )
            clause_counts[text_indices[span.start]] += weight > 0
            total_weights[text_indices[span.start]] += weight

        word_counts = np.bincount(
            text_indices[~np.isin(symbols, (END, QUOTE, PAUSE))], minlength=len(texts)
        )
        return {
            "n_words": word_counts,
            "n_clauses": clause_counts,
            "abuse_weight": total_weights,
        }

    normalized_text = replace(lower(sanitize_text()), lit("’"), lit("'"))
    delimited_text = regexp_replace(normalized_text, f"[^a-z '{_LETTERS}]+", " $0 ")
    return make_text_udf(
        compute_evidence, "n_words long, n_clauses long, abuse_weight double"
    )(delimited_text)


class _Lexicon:
    """A lookup table from words and stems (ending in ``*``) to their symbol and strength."""

    def __init__(self, entries: Mapping[str, tuple[int, float]]):
        self._terms = pa.array(list(entries))
        # The last entry is the fallback for unknown words.
        self._symbols, self._strengths = map(
            np.array, zip(*entries.values(), (WORD, 0.0))
        )

    def classify(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and strength of each token (a word or a run of other characters)."""
        words = pc.utf8_trim(tokens, "'")
        lengths = pc.utf8_length(words).to_numpy()
        entry_indices = self._find(words)
        for stem_length in STEM_LENGTHS:
            stem_indices = self._find(
                pc.utf8_replace_slice(words, stem_length, 2**31, "*")
            )
            use_stem = (lengths > stem_length) & (
                self._strengths[stem_indices] > self._strengths[entry_indices]
            )
            entry_indices = np.where(use_stem, stem_indices, entry_indices)

        symbols = self._symbols[entry_indices].astype(np.int8)
        non_alpha_indices = np.flatnonzero(
            (entry_indices < 0) & ~pc.utf8_is_alpha(words).to_numpy(False)
        )
        for index, token in zip(
            non_alpha_indices, words.take(non_alpha_indices).to_pylist()
        ):
            matches = (
                symbol
                for symbol, pattern in _PUNCTUATION_PATTERNS.items()
                if re.search(pattern, token)
            )
            symbols[index] = next(matches, _SKIPPED)
        return symbols, self._strengths[entry_indices]

    def _find(self, terms: pa.Array) -> np.ndarray:
        return pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
