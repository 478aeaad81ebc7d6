"""Language identification with a mixture model (based on Lui, Lau and Baldwin, TACL 2014).

Each language is a distribution over letter n-grams, which gives every word a likelihood in every language.
Expectation-maximisation (EM) estimates each language's share of a document's words. A language is included in the
result only if it improves the log-likelihood by more than a penalty.
"""

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.frames import map_batches, make_text_udf, with_struct_fields
from skyledger.llm.words import (
    iter_chunk_slices,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
    to_utf8_bytes,
)
from skyledger.session import create_small_dataframe

UNDETERMINED = "und"

# The model is broadcast, so buckets per language shrink as languages are added to keep it within 32 MB.
MAX_LANGUAGES = 1024
MAX_MODEL_CELLS = 1 << 23
MAX_BUCKET_BITS = 17

# Each additional language must improve the log-likelihood by more than PENALTY * log(1 + word count).
PENALTY = 2.0

_POOLED_SHARE = 0.01
_FIRST_ITERATIONS = 8
_REFIT_ITERATIONS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Cap on the log-likelihood that a single word of any length can cost a language, relative to the best one.
_MAX_WORD_EVIDENCE = 15


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to lowercase and all other code points to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = [*filter(str.isalpha, map(chr, range(len(table))))]
    table[[*map(ord, letters)]] = [ord(letter.lower()[0]) for letter in letters]
    return table


class _Grams(NamedTuple):
    """Hash buckets of each letter's unigram, trailing bigram and centred trigram. Word boundaries count as symbols."""

    buckets: list[np.ndarray]
    word_starts: np.ndarray
    words_per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> "_Grams":
        strings = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        lowercased = _build_lowercase_table().take(
            np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
        )
        letter_positions = np.flatnonzero(lowercased != 0)
        previous_letters = lowercased[letter_positions - 1]
        buckets, hashes = [], np.uint32(0)
        for letters in (
            lowercased[letter_positions],
            previous_letters,
            lowercased[letter_positions + 1],
        ):
            hashes = ((hashes ^ (hashes >> 15)) + letters) * _HASH_MULTIPLIER
            buckets.append((hashes >> (32 - bucket_bits)).astype(np.intp))
        word_starts = np.flatnonzero(previous_letters == 0)
        text_starts = counts_to_offsets(
            np.array([len(string) + 1 for string in strings])
        )
        return cls(
            buckets,
            word_starts,
            np.diff(np.searchsorted(letter_positions[word_starts], text_starts)),
        )


def _fit_mixture_weights(
    likelihood: np.ndarray,
    word_counts: np.ndarray,
    weights: np.ndarray,
    iterations: int,
) -> tuple:
    """Fit each text's mixture weights with EM and return them with their log-likelihood. Zero weights stay zero.

    Rows are languages. ``likelihood`` has one column per word, and ``weights`` has one per text in ``word_counts``.
    """
    offsets = counts_to_offsets(word_counts)[:-1]
    weights = weights / weights.sum(axis=0)
    for remaining in range(iterations, -1, -1):
        joint = np.repeat(weights.astype(np.float32), word_counts, axis=1) * likelihood
        evidence = joint.sum(axis=0)
        if remaining:
            weights = (
                np.add.reduceat(np.divide(joint, evidence, out=joint), offsets, axis=1)
                / word_counts
            )
    return weights, np.add.reduceat(np.log(evidence), offsets, dtype=np.float64)


def _log_likelihood_upper_bound(
    likelihood: np.ndarray, word_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Bound the log-likelihood of any mixture using Jensen's inequality. Better-fitting ``weights`` tighten it."""
    offsets = counts_to_offsets(word_counts)[:-1]
    evidence = sum(
        np.repeat(weight, word_counts) * row
        for weight, row in zip(weights.astype(np.float64), likelihood)
    )
    max_gradient = np.max(
        [np.add.reduceat(row / evidence, offsets) for row in likelihood], axis=0
    )
    return np.add.reduceat(np.log(evidence), offsets) + word_counts * np.log(
        max_gradient / word_counts
    )


def _select_mixture(
    likelihood: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's weights over its top k languages, choosing k to maximise the penalised log-likelihood.

    The search stops early for a text once no larger k could offset its penalty, regardless of the rest of the batch.
    """
    full_weights, _ = _fit_mixture_weights(
        likelihood,
        word_counts,
        np.ones((len(likelihood), len(word_counts))),
        _FIRST_ITERATIONS,
    )
    upper_bound = _log_likelihood_upper_bound(likelihood, word_counts, full_weights)
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    best_weights = full_weights.copy()
    best_score = np.full(len(word_counts), -np.inf)
    for k in range(1, len(likelihood) + 1):
        total_penalty = penalty * k * np.log1p(word_counts)
        is_active = upper_bound - total_penalty > best_score
        if not is_active.any():
            break
        indices = np.flatnonzero(is_active)
        active_likelihood = likelihood.compress(
            np.repeat(is_active, word_counts), axis=1
        )
        initial_weights = full_weights[:, indices] * (rank[:, indices] < k)
        weights, log_likelihood = _fit_mixture_weights(
            active_likelihood,
            word_counts[indices],
            initial_weights,
            _REFIT_ITERATIONS * (k > 1),
        )
        score = log_likelihood - total_penalty[indices]
        improved = score > best_score[indices]
        best_weights[:, indices[improved]], best_score[indices[improved]] = (
            weights[:, improved],
            score[improved],
        )
    return best_weights / best_weights.sum(axis=0)


class LanguageModel(NamedTuple):
    """Log-probabilities of each n-gram bucket (columns) for each of the sorted ``languages`` (rows)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for storage, with one row per language."""
        rows = zip(self.languages, self.log_probabilities)
        return create_small_dataframe(
            spark, rows, "lang string, log_probabilities array<float>"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "LanguageModel":
        """Load a model from the output of ``to_table``. Raises ValueError if it exceeds ``MAX_MODEL_CELLS``."""
        if (
            df.selectExpr("sum(array_size(log_probabilities))").first()[0] or 0
        ) > MAX_MODEL_CELLS:
            raise ValueError("The table is too large for a language model")
        rows = df.select("lang", "log_probabilities").toArrow().sort_by("lang")
        values = rows["log_probabilities"].combine_chunks().flatten().to_numpy()
        return cls(
            rows["lang"].to_pylist(),
            values.reshape(len(rows), -1 if len(rows) else 1 << MAX_BUCKET_BITS),
        )

    def shares(self, texts: pa.Array, penalty: float) -> np.ndarray:
        """Return one row of language shares per text. Texts without letters get all zeros."""
        ngrams = _Grams.of(texts, self.log_probabilities.shape[1].bit_length() - 1)
        shares = np.zeros((len(texts), len(self.languages)))
        if self.languages and len(ngrams.word_starts):
            letter_scores = (
                sum(row.take(buckets) for buckets in ngrams.buckets)
                for row in self.log_probabilities
            )
            # Average over the n-gram orders so that each letter is counted only once.
            scores = np.array(
                [np.add.reduceat(row, ngrams.word_starts) for row in letter_scores]
            ) / len(ngrams.buckets)
            likelihood = np.exp(
                np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE)
            )
            has_words = ngrams.words_per_text > 0
            shares[has_words] = _select_mixture(
                likelihood, ngrams.words_per_text[has_words], penalty
            ).T
        return shares.round(4)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from ``text`` n-gram counts per ``lang``. Rows with no language or no letters are ignored."""
    languages = sorted(
        row.lang
        for row in docs.select("lang")
        .dropna()
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    bucket_bits = min(
        MAX_BUCKET_BITS, (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((len(languages), 1 << bucket_bits), np.int64)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in iter_chunk_slices(texts):
                    buckets = np.concatenate(
                        _Grams.of(texts[chunk], bucket_bits).buckets
                    )
                    partial_counts[languages.index(lang)] += np.bincount(
                        buckets, minlength=1 << bucket_bits
                    )
        yield pa.record_batch(
            [np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]],
            names=["cell", "count"],
        )

    labelled_df = docs.select("lang", "text").dropna()
    cells = (
        map_batches(labelled_df, count_batches, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << bucket_bits))
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()

    has_ngrams = counts.any(axis=1)
    lang_probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    # Smooth towards the pooled distribution so that an unseen n-gram favours no language.
    pooled_probs = (lang_probs.sum(axis=0) + 2.0**-bucket_bits) / (len(lang_probs) + 1)
    smoothed = (1 - _POOLED_SHARE) * lang_probs + _POOLED_SHARE * pooled_probs
    return LanguageModel(
        [lang for lang, is_trained in zip(languages, has_ngrams) if is_trained],
        np.log(smoothed).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add the detected ``languages`` with their word shares, the top language ``lang_pred``, and its share ``score``.

    Results depend only on the text, so duplicates get the same result and no shuffle is needed. Ties are broken by
    language sort order. Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
    has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> tuple:
        labels = pa.array([UNDETERMINED, *broadcast_model.value.languages])
        shares = np.column_stack(
            [np.zeros(len(texts)), broadcast_model.value.shares(texts, penalty)]
        )
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        detected = to_struct_array(
            lang=labels.take(order[shares > 0]), share=shares[shares > 0]
        )
        return (
            labels.take(order[:, 0]),
            shares[:, 0],
            to_list_array(np.nonzero(shares)[0], len(texts), detected),
        )

    result_schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_struct_fields(docs, make_text_udf(predict_batch, result_schema)("text"))
