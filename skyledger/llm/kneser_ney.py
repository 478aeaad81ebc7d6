"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) as a table, with join-based perplexity scoring.

Symbols are UTF-8 bytes, so the model needs no vocabulary and works for any script. Each n-gram is packed into an
integer, one byte per symbol, with the last symbol in the low byte: its context is ``gram >> 8``, and masking gives
its suffixes.

The table stores one weight per n-gram, chosen so that a text's log-probability is the sum of the weights of its
n-grams of all orders (Heafield et al., EMNLP 2012). Scoring is therefore a single inner join partitioned by n-gram,
with no chain of back-off lookups. The most frequent n-grams would be hot keys in that join, so a bounded number of
them is broadcast instead.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    when,
)

from skyledger.llm.frames import (
    ROW_KEY,
    map_batches,
    map_texts,
    persist_result,
    workspace,
)
from skyledger.llm.key_filter import KeyFilter
from skyledger.llm.words import (
    iter_chunk_slices,
    to_list_array,
    counts_to_offsets,
    to_utf8_bytes,
)
from skyledger.operators.skew import salted_join

ORDER = 5
MAX_ORDER = 7
SYMBOLS = 256

# 2.4 MB at 16 bytes per n-gram.
MAX_BROADCAST_GRAMS = 150_000

# Fixed-point scale. Weights are stored as integers so that their sums do not depend on summation order.
_UNITS_PER_BIT = 1 << 24

# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# 0xFF and 0xFE never occur in UTF-8. 0xFF marks text boundaries; 0xFE replaces NUL, since 0 means "no symbol".
_BOUNDARY, _ZERO = b"\xff", b"\xfe"


def _byte_mask(length: int) -> int:
    return (1 << 8 * length) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker (shorter near a text's start) and the count per text."""
    padded = (
        bytes(6) + _BOUNDARY + text.replace(b"\0", _ZERO) + _BOUNDARY
        for text in to_utf8_bytes(texts)
    )
    per_text = [np.ndarray(len(data) - 7, ">i8", data, strides=(1,)) for data in padded]
    return np.concatenate(per_text, dtype=np.int64) & _byte_mask(order), np.array(
        [len(ngrams) for ngrams in per_text]
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count occurrences (``seen``) of each ``gram``, taking only the longest n-gram at each position."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ngram_counts = np.unique(
                    _extract_ngrams(batch["text"][chunk], order)[0], return_counts=True
                )
                yield pa.record_batch(list(ngram_counts), names=["gram", "seen"])

    return (
        map_batches(texts, count_batches, "gram long, seen long")
        .groupBy("gram")
        .agg(F.sum("seen").alias("seen"))
    )


def _ngram_suffix(length: Column) -> Column:
    return col("gram").bitwiseAND(
        call_function("shiftleft", lit(1).cast("long"), 8 * length) - 1
    )


def _compute_adjusted_counts(counts_df: DataFrame) -> DataFrame:
    """Compute the raw ``frequency`` and adjusted ``count`` for all orders. Lower orders use continuation counts."""
    length = expr("int((length(hex(gram)) + 1) DIV 2)")
    n = col("n")
    return (
        counts_df.withColumn("n", explode(sequence(lit(1), length)))
        .groupBy(
            "n",
            (n == length).alias("whole"),
            _ngram_suffix(least(n + 1, length)).alias("gram"),
        )
        .agg(F.sum("seen").alias("seen"))
        .groupBy("n", _ngram_suffix(n).alias("gram"))
        .agg(F.sum("seen").alias("frequency"), expr("sum(if(whole, seen, 1)) AS count"))
    )


def _estimate_discounts(adjusted_df: DataFrame, order: int) -> Column:
    """Return each row's discount, estimated per order from the number of n-grams with counts 1 to 4."""
    agg_exprs = [count_if(col("count") == k) for k in range(1, 5)]
    discounts = [_DEFAULT_DISCOUNTS] * order
    for n, *count_of_counts in adjusted_df.groupBy("n").agg(*agg_exprs).collect():
        if all(count_of_counts):
            scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            estimates = [
                k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
                for k in (1, 2, 3)
            ]
            discounts[n - 1] = estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS
    return lit([discount for row in discounts for discount in row])[
        expr("int(3 * n + least(count, 3) - 4)")
    ]


def train_model(trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """Train a model on the texts in ``trusted``, returning ``gram``, its length ``n``, ``frequency`` and ``weight``.

    A weight is the n-gram's log-probability gain over backing off, plus its back-off penalty for the next symbol.
    The empty n-gram, 0, holds the base weight applied to every symbol. Null and empty texts are ignored. The model is
    an ordinary DataFrame that can be saved and reloaded.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 2 to {MAX_ORDER}, not {order}")
    with workspace() as persist:
        adjusted_df = persist(
            _compute_adjusted_counts(
                _count_ngrams(trusted.select("text").where("text != ''"), order)
            )
        )
        discount = _estimate_discounts(adjusted_df, order)
        # Each context, like each join key below, has at most one row per symbol, which bounds skew.
        window = Window.partitionBy(shiftright("gram", 8))
        total = F.sum("count").over(window)
        probability_cols = {
            "own": (col("count") - discount) / total,
            "backoff": F.sum(discount).over(window) / total,
        }
        ngrams_df = persist(adjusted_df.withColumns(probability_cols))

        probability = expr("own + backoff * lower")
        order_dfs = [ngrams_df.where("n = 1").withColumn("lower", lit(1 / SYMBOLS))]
        for n in range(2, order + 1):
            lower_order_df = order_dfs[-1].select(
                col("gram").alias("suffix"), probability.alias("lower")
            )
            order_df = ngrams_df.where(col("n") == n).withColumn(
                "suffix", _ngram_suffix(lit(n - 1))
            )
            order_dfs.append(order_df.join(lower_order_df, "suffix").drop("suffix"))

        gain = log2(probability / expr("backoff * lower")).alias("gain")
        gains_df = reduce(DataFrame.unionByName, order_dfs).select(
            "gram", "n", "frequency", gain
        )
        backoffs_df = ngrams_df.selectExpr(
            "shiftright(gram, 8) AS gram",
            "n - 1 AS n",
            "frequency",
            "log2(backoff) AS charge",
        )
        weight_bits = coalesce(F.max("gain"), lit(-math.log2(SYMBOLS))) + coalesce(
            F.max("charge"), lit(0.0)
        )
        weight = F.round(weight_bits * _UNITS_PER_BIT).cast("long").alias("weight")
        combined_df = gains_df.unionByName(backoffs_df, allowMissingColumns=True)
        return persist_result(
            combined_df.groupBy("gram", "n").agg(
                F.max("frequency").alias("frequency"), weight
            )
        )


def _is_common(model: DataFrame, limit: int) -> Column:
    """Return a frequency predicate that selects at most ``limit`` of the model's most frequent n-grams."""
    frequency_bucket = floor(8 * log2("frequency"))
    cumulative_count = 0
    for bucket, size in sorted(
        model.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_count += size
        if cumulative_count > limit:
            return frequency_bucket > bucket
    return lit(True)


def _score_common_ngrams(lookups: Broadcast, order: int, texts: pa.Array) -> tuple:
    """Return each text's symbol count, total common n-gram weight, and other n-grams that pass the Bloom filter."""
    common_index, weights, rare_filter = lookups.value
    ngrams, counts = _extract_ngrams(texts, order)
    codes, unique_ngrams = pd.factorize(ngrams)
    masks = np.array([_byte_mask(n) for n in range(order + 1)])
    suffixes = unique_ngrams[:, None] & masks
    is_valid = unique_ngrams[:, None] > np.concatenate([[0], masks[:-1]])
    weight_indices = common_index.get_indexer(suffixes.ravel()).reshape(suffixes.shape)
    common_weights = np.where(is_valid, weights[weight_indices], 0).sum(axis=1)

    is_candidate = is_valid & (weight_indices < 0)
    is_candidate[is_candidate.copy()] = rare_filter.may_hold(suffixes[is_candidate])
    positions = np.flatnonzero(is_candidate.any(axis=1)[codes])
    row_indices, lengths = np.nonzero(is_candidate[codes[positions]])
    offsets = counts_to_offsets(counts)
    text_indices = np.searchsorted(offsets, positions[row_indices], side="right") - 1
    candidates = to_list_array(
        text_indices, len(texts), suffixes[codes[positions[row_indices]], lengths]
    )
    return counts, np.add.reduceat(common_weights[codes], offsets[:-1]), candidates


def compute_perplexities(
    texts: DataFrame, model: DataFrame, max_broadcast_grams: int = MAX_BROADCAST_GRAMS
) -> DataFrame:
    """Compute per-symbol ``perplexity`` for each distinct ``ROW_KEY`` in ``texts``. Null or empty text yields null."""
    order = model.agg(F.max("n")).first()[0] or 1
    is_common = _is_common(model, max_broadcast_grams)
    common_ngrams = model.where(is_common).select("gram", "weight").toArrow()
    # Lookup misses return index -1, which selects the appended zero weight.
    lookups = pd.Index(common_ngrams["gram"].to_numpy()), np.append(
        common_ngrams["weight"].to_numpy(), 0
    )
    rare_df = model.where(~is_common).select("gram", "weight")
    broadcast_lookups = texts.sparkSession.sparkContext.broadcast(
        (*lookups, KeyFilter.of(rare_df.select("gram")))
    )

    with workspace() as persist:
        score_batch = partial(_score_common_ngrams, broadcast_lookups, order)
        common_scores_df = persist(
            map_texts(
                texts, score_batch, "symbols long, weight long, others array<long>"
            )
        )
        candidates_df = common_scores_df.select(
            *ROW_KEY, explode("others").alias("gram")
        )
        rare_scores_df = salted_join(candidates_df, rare_df, ["gram"], ROW_KEY).drop(
            "gram"
        )
        scores_df = common_scores_df.drop("others").unionByName(
            rare_scores_df, allowMissingColumns=True
        )
        cross_entropy = -F.sum("weight") / F.sum("symbols") / _UNITS_PER_BIT
        return persist_result(
            scores_df.groupBy(*ROW_KEY).agg(
                when(F.max("symbols") > 1, F.pow(2.0, cross_entropy)).alias(
                    "perplexity"
                )
            )
        )
