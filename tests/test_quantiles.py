"""Check quartiles and IQR fences against sort-based references, on values that need multiple histogram passes."""

import math
import random
import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.operators import quantiles
from skyledger.operators.outliers import fit_fences
from skyledger.operators.quantiles import Bin, Histogram
from skyledger.queries.catalogue import QUERIES
from skyledger.schema import CONTINUOUS_MEASURES
from skyledger.sources.inputs import read_observations
from tests import samples
from tests.comparison import (
    assert_same_table,
    is_approx_quantile,
    run_sql,
    load_reference_sql,
)


@pytest.fixture(scope="module")
def unrounded_dir(tmp_path_factory):
    rng = random.Random(3)
    samplers = [
        lambda: rng.gauss(30, 5),
        lambda: rng.paretovariate(0.7),
        lambda: -rng.lognormvariate(20, 10),
        lambda: 1 + rng.randrange(9) * sys.float_info.epsilon,
        lambda: rng.randrange(-9, 9) * 5e-324,
        lambda: rng.uniform(-1, 1) * sys.float_info.max,
        lambda: rng.choice([0.0, -0.0, 0.0, 0.0, rng.random()]),
        lambda: rng.choice([None, math.nan, math.inf]),
    ]
    rows = [
        {
            "row_id": row_id,
            **{name: sampler() for name, sampler in zip(CONTINUOUS_MEASURES, samplers)},
        }
        for row_id in range(1501)
    ]
    return samples.write_inputs(tmp_path_factory.mktemp("unrounded"), observations=rows)


@pytest.mark.parametrize(
    "name", ["exact_fences", "outlier_recount", "trim_until_stable"]
)
def test_fences_match_reference_sql_exactly(spark, unrounded_dir, name):
    actual = QUERIES[name](spark, unrounded_dir).toArrow().sort_by("measure")
    assert (
        actual.to_pylist()
        == run_sql(load_reference_sql(name), unrounded_dir)
        .sort_by("measure")
        .to_pylist()
    )


def test_cap_outliers_matches_reference_sql_on_unrounded_values(spark, unrounded_dir):
    capped_df = QUERIES["cap_outliers"](spark, unrounded_dir)
    assert_same_table(
        capped_df.toArrow(), run_sql(load_reference_sql("cap_outliers"), unrounded_dir)
    )


@pytest.mark.parametrize("data", ["unrounded_dir", "odd_dir", "medium_dir"])
def test_approx_fences_have_bounded_rank_error_and_exact_outlier_counts(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    for fence in QUERIES["outlier_fences"](spark, data_dir).collect():
        finite_table = run_sql(
            f"SELECT {fence.measure} FROM observations WHERE isfinite({fence.measure})",
            data_dir,
        )
        values = sorted(finite_table[0].to_pylist())
        assert fence.value_count == len(values)
        assert fence.outliers == sum(
            not fence.lower_fence <= value <= fence.upper_fence for value in values
        )
        if values:
            assert is_approx_quantile(values, fence.q1, 0.25) and is_approx_quantile(
                values, fence.q3, 0.75
            )
            assert fence.upper_fence == fence.q3 + 1.5 * (fence.q3 - fence.q1)


def test_fit_fences_scans_sensor_readings_once(spark, medium_dir, monkeypatch):
    scan_calls = []
    original_scan = quantiles._count_into_bins
    monkeypatch.setattr(
        quantiles,
        "_count_into_bins",
        lambda *args: scan_calls.append(args) or original_scan(*args),
    )
    fit_fences(read_observations(spark, medium_dir), CONTINUOUS_MEASURES)
    assert len(scan_calls) == 1


@given(
    st.lists(st.integers(-30, 30), min_size=1),
    st.integers(1, 9),
    st.integers(-31, 31),
    st.data(),
)
def test_histogram_is_exact_when_no_bins_need_refinement(
    values, bin_width, threshold, data
):
    groups = [
        [value for value in values if value // bin_width == key]
        for key in {value // bin_width for value in values}
    ]
    histogram = Histogram(Bin(min(group), max(group), len(group)) for group in groups)
    rank = data.draw(st.integers(1, len(values)))
    actual = (
        histogram.value_at(rank),
        histogram.count_below(threshold),
        histogram.count_above(threshold),
    )
    expected = (
        sorted(values)[rank - 1],
        sum(value < threshold for value in values),
        sum(value > threshold for value in values),
    )
    assert histogram.doubts or actual == expected
