import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm import mixing
from skyledger.llm.mixing import (
    ShareConstraint,
    assign_cyclic_weights,
    plan_mix,
    replicate_rows,
)
from skyledger.session import create_small_dataframe
from tests.llm.corpora import documents, validate_and_collect

SCHEMA = "doc_id long, text string, source string, lang string"


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    counts = {"B": 10, "a": 100, "void": 0, "é": 490, None: 400}
    rows = [
        (n, "w " * (9 + n % 2 * 2), source, "en")
        for source, count in counts.items()
        for n in range(count - 2)
    ]
    rows += [
        (None, "w " * 10, source, "en") for source, count in counts.items() if count
    ] * 2
    rows += [(1, None, "void", None), (2, "", "a", None)]
    docs = documents(spark, rows, SCHEMA).withColumn("size", lit("replaced"))
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    results = validate_and_collect(plan_df, rows)

    # The weights are 5, 2, 1, 5, 2. B is capped at 300 words and void at 0, leaving 9700 words for a total weight of 9.
    targets = {
        "B": 300,
        "a": 9700 * 2 / 9,
        "void": 0,
        "é": 9700 * 5 / 9,
        None: 9700 * 2 / 9,
    }
    for row in results:
        assert (row.source_size, row.target) == (
            10 * counts[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.rate * row.source_size == pytest.approx(row.target)
            and abs(row.copies - row.rate) < 1
        )
    for source, target in targets.items():
        assert (
            abs(
                sum(row.size * row.copies for row in results if row.source == source)
                - target
            )
            <= 10
        )
    assert replicate_rows(plan_df).count() == sum(row.copies for row in results)

    repartitioned_df = documents(spark, rows[::-1], SCHEMA).repartition(5)
    assert (
        validate_and_collect(
            plan_mix(
                repartitioned_df, assign_cyclic_weights(repartitioned_df, (5, 2, 1))
            ),
            rows,
        )
        == results
    )


def build_two_by_two_mixture(spark):
    counts = {
        ("web", "en"): 80,
        ("web", "de"): 20,
        ("books", "en"): 30,
        ("books", "de"): 20,
        ("spam", "en"): 10,
    }
    rows = [
        (n, "w w", *stratum) for stratum, count in counts.items() for n in range(count)
    ]
    weights = create_small_dataframe(
        spark,
        [("web", 1.0), ("books", 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    return documents(spark, rows, SCHEMA), weights


def test_multiplicative_rates_satisfy_overlapping_constraints(spark):
    plan_df = plan_mix(
        *build_two_by_two_mixture(spark), [ShareConstraint(col("lang") == "de", 0.45)]
    )
    rates = {(row.source, row.lang): row.rate for row in plan_df.collect()}

    assert 80 * rates["web", "en"] + 20 * rates["web", "de"] == pytest.approx(80)
    assert 20 * rates["web", "de"] + 20 * rates["books", "de"] == pytest.approx(
        0.45 * 160
    )
    assert rates["web", "de"] / rates["web", "en"] == pytest.approx(
        rates["books", "de"] / rates["books", "en"]
    )
    assert rates["spam", "en"] == 0


def test_rejects_infeasible_share_constraint(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_ITERATIONS", 6)
    with pytest.raises(ValueError, match="cannot be met"):
        plan_mix(
            *build_two_by_two_mixture(spark),
            [ShareConstraint(col("lang") == "de", 0.9)]
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SCHEMA)
    assert (
        replicate_rows(plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )
