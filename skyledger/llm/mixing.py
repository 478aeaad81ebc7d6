"""Mix sources to target weights using entropy balancing (Hainmueller, Political Analysis 2012).

Of all sampling rates that meet the word count targets, those closest to the original distribution in KL divergence
are exponential: ``rate = min(cap, exp(tilt))``, where a document's tilt is the sum of one Lagrange multiplier per
target it counts towards. The multipliers minimise a convex dual objective, solved here with Newton's method.

Documents that count towards the same targets form a stratum and share a rate, so the solver iterates over strata.
The source block of the Hessian is diagonal and is eliminated on the executors, so the number of sources is
unbounded. The driver only solves a linear system with one row per share constraint.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    least,
    lit,
    size,
    when,
)

from skyledger.llm.frames import (
    MaterialiseFn,
    left_join_lookup,
    null_safe_key,
    with_cumulative_weight,
    row_key_columns,
    persist_result,
    generate_temp_name,
    workspace,
)
from skyledger.llm.quality_rules import split_words
from skyledger.operators.ranking import with_global_row_number
from skyledger.operators.skew import lookup_join

MAX_REPEATS = 3
MAX_ITERATIONS = 60
TOLERANCE = 1e-9

# Limits the number of strata per source, since a single task processes all of them.
MAX_SHARES = 16


class ShareConstraint(NamedTuple):
    """Requires documents matching ``condition`` to make up ``fraction`` of the words in the mix."""

    condition: Column
    fraction: float


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, in code point order with nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    return sources.select(
        "source",
        lit(list(weight_cycle))[(col("position") - 1) % len(weight_cycle)].alias(
            "weight"
        ),
    )


def _allocate_capped_targets(sources: DataFrame, scale: float, cap: int) -> Column:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    max_words = col("source_size").cast("double") * cap
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > max_words
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return least(allocation, max_words)
        allocation = (
            col("weight")
            * (scale * total_words - (capped_words or 0.0))
            / uncapped_weight
        )
        prev_n_capped = n_capped


def _build_strata(
    word_counts: DataFrame,
    weights: DataFrame,
    scale: float,
    cap: int,
    keep: MaterialiseFn,
) -> DataFrame:
    """Return the ``cell_size`` per ``source_key`` and ``shares_met``, with the source's size and ``target``."""
    strata = keep(
        word_counts.groupBy("source_key", "shares_met").agg(
            F.sum("words").alias("cell_size")
        )
    )
    sources = keep(
        strata.unionByName(
            weights.select(null_safe_key("source").alias("source_key"), "weight"),
            allowMissingColumns=True,
        )
        .groupBy("source_key")
        .agg(
            F.sum("cell_size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .where("source_size IS NOT NULL")
    )
    return strata.join(
        sources.withColumn(
            "target", _allocate_capped_targets(sources, scale, cap)
        ).drop("weight"),
        "source_key",
    )


def _linearise_strata(strata: DataFrame, n_constraints: int, cap: int) -> DataFrame:
    """Add the per-stratum terms needed for a Newton step at the current ``tilt``.

    ``gap`` is the step for the source's multiplier with all other multipliers held fixed. ``centred`` is the
    sensitivity of the stratum's tilt to each share multiplier after the source's multiplier has compensated.
    """
    source_window = Window.partitionBy("source_key")
    # Once all of a source's strata are capped, the dual has zero curvature and a larger tilt cannot improve it.
    strata = strata.withColumn(
        "tilt",
        col("tilt")
        - greatest(F.min("tilt").over(source_window) - math.log(cap), lit(0.0)),
    )
    mass = col("cell_size") * least(exp("tilt"), lit(cap))
    curvature = when(col("tilt") <= math.log(cap) + TOLERANCE, mass).otherwise(0.0)
    indicators = [
        getbit("shares_met", lit(i)).cast("double") for i in range(n_constraints)
    ]
    centred = [
        flag
        - F.sum(curvature * flag).over(source_window)
        / F.sum(curvature).over(source_window)
        for flag in indicators
    ]
    return strata.withColumns(
        {
            "mass": mass,
            "curvature": curvature,
            "gap": (col("target") - F.sum(mass).over(source_window))
            / F.sum(curvature).over(source_window),
            "met": array(*indicators).cast("array<double>"),
            "centred": array(*centred).cast("array<double>"),
        }
    )


def _dot(vector_col: str, factors: np.ndarray) -> Column:
    return sum(
        (col(vector_col)[i] * factor for i, factor in enumerate(factors.tolist())),
        lit(0.0),
    )


def _compute_dual_derivatives(
    strata: DataFrame, multipliers: np.ndarray, cap: int
) -> Row:
    """Aggregate linearised strata into the ``dual`` and the share constraints' reduced gradient and ``hessian``."""
    indices = range(len(multipliers))
    tilt, mass, curvature, gap, centred = map(
        col, ("tilt", "mass", "curvature", "gap", "centred")
    )
    expected_mass = mass + curvature * gap
    integral = mass * (1 + greatest(tilt - math.log(cap), lit(0.0)))
    source_term = (tilt - _dot("met", multipliers)) * expr(
        "target * cell_size / source_size"
    )
    return strata.agg(
        F.sum(integral - source_term).alias("dual"),
        F.max(F.abs(gap)).alias("widest_gap"),
        F.sum(expected_mass).alias("total"),
        array(*(F.sum(expected_mass * col("met")[i]) for i in indices)).alias(
            "reached"
        ),
        array(
            *(
                F.sum(curvature * centred[i] * centred[j])
                for i in indices
                for j in indices
            )
        ).alias("hessian"),
    ).first()


def _balance_strata(
    strata: DataFrame, fractions: np.ndarray, cap: int, keep: MaterialiseFn
) -> DataFrame:
    """Solve for the per-stratum ``tilt`` that meets all targets. Strata must have words and a positive target.

    Steps are clipped to unit length, beyond which the linear approximation of an exponential is unreliable. The cap
    makes the gradient non-smooth, so the solver backtracks and halves any step that increases the dual.
    """
    trial = strata.withColumn("tilt", lit(0.0))
    best_dual = math.inf
    step_size = 1.0
    multipliers = direction = np.zeros(len(fractions))
    for _ in range(MAX_ITERATIONS):
        trial = keep(_linearise_strata(trial, len(fractions), cap))
        trial_multipliers = multipliers + step_size * direction
        stats = _compute_dual_derivatives(trial, trial_multipliers, cap)
        if stats.total is None:
            return trial
        residual = fractions - np.array(stats.reached) / stats.total
        if np.abs(residual).max(initial=stats.widest_gap) < TOLERANCE:
            return trial

        dual = stats.dual / stats.total - trial_multipliers @ fractions
        if dual > best_dual + TOLERANCE:
            step_size /= 2
        else:
            strata = trial
            multipliers = trial_multipliers
            best_dual = dual
            step_size = 1.0
            # Ridge regularisation keeps the system solvable when constraints overlap or capped strata have no curvature.
            ridge = TOLERANCE * np.eye(len(fractions))
            direction = np.linalg.solve(
                np.reshape(stats.hessian, ridge.shape) / stats.total + ridge, residual
            )
            direction /= max(1.0, np.abs(direction).sum())
        tilt_delta = expr("gap / greatest(abs(gap), 1)") + _dot("centred", direction)
        trial = strata.withColumn("tilt", col("tilt") + step_size * tilt_delta)
    raise ValueError(
        "The shares cannot be met together with the sources' weights and the limit on repeats"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[ShareConstraint] = (),
    scale: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and the integer number of ``copies`` to include in the mix.

    Sizes are counts of words separated by ASCII whitespace; null text counts as 0. A budget of ``scale`` times the
    corpus word count is allocated by ``weights`` (``source``, ``weight``). No document is sampled more than
    ``max_repeats`` times, and a source's shortfall is redistributed to the others. Rates are rounded up for the first
    documents in each stratum, in an order derived from their ids and texts, so each stratum's sampled word count is
    within half a document of what its rate implies.

    Null is treated as a regular source. Sources with no words or no positive weight get no copies. Rows with the same
    id, text and stratum are all counted and rounded the same way. Raises ValueError if the shares are infeasible.
    """
    if len(shares) > MAX_SHARES:
        raise ValueError(f"At most {MAX_SHARES} shares can be balanced at once")
    shares_mask = sum(
        (when(share.condition, 1 << i).otherwise(0) for i, share in enumerate(shares)),
        lit(0),
    )
    stratum_key = {"source_key": null_safe_key("source"), "shares_met": shares_mask}
    join_key = row_key_columns() | stratum_key

    with workspace() as keep:
        word_counts = docs.select(
            *join_key.values(), size(split_words(col("text"))).cast("long")
        ).toDF(*join_key, "size")
        word_counts = keep(
            word_counts.groupBy(*join_key).agg(
                F.max("size").alias("size"), F.sum("size").alias("words")
            )
        )
        strata = _build_strata(word_counts, weights, scale, max_repeats, keep)
        fractions = np.array([share.fraction for share in shares])
        tilts = _balance_strata(
            strata.where("cell_size > 0 AND target > 0"), fractions, max_repeats, keep
        )
        rates = tilts.select(
            *stratum_key,
            F.round(least(exp("tilt"), lit(max_repeats)), 12).alias("rate"),
        )
        strata = keep(
            strata.join(rates, list(stratum_key), "left").fillna({"rate": 0.0})
        )

        doc_rates = lookup_join(
            with_cumulative_weight(
                word_counts, "words", list(stratum_key), list(row_key_columns())
            ),
            strata,
            list(stratum_key),
            list(row_key_columns()),
        )
        rounded_up = expr("ahead + words / 2 < (rate - floor(rate)) * cell_size")
        copies = (floor("rate") + rounded_up.cast("long")).cast("int").alias("copies")
        return left_join_lookup(
            docs,
            persist_result(
                doc_rates.select(
                    *join_key, "size", "source_size", "target", "rate", copies
                )
            ),
            join_key,
        )


def replicate_rows(mix_plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of the ``plan_mix`` output ``copies`` times."""
    temp_col = generate_temp_name()
    return mix_plan.withColumn(
        temp_col, explode(array_repeat(lit(0), col("copies")))
    ).drop(temp_col)
