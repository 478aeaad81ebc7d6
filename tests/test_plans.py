"""Check physical plan properties that matter at scale, such as column pruning, pushdown and shuffle counts."""

import re

import pytest

from skyledger.queries.catalogue import QUERIES
from skyledger.sources.tables import Table
from tests.comparison import get_physical_plan

REUSED_EXCHANGE_PATTERN = r"ReusedExchange .*, Exchange hashpartitioning\(city"


@pytest.mark.parametrize(
    "name, shuffles, columns_read",
    [
        ("calendar_rain_features", 0, 5),
        ("cap_outliers", 0, 9),
        ("quality_gate", 1, 4),
        ("null_profile", 1, 12),
        ("yearly_summary", 1, 7),
        ("weekly_summary", 1, 7),
        ("seasonal_rainfall", 1, 3),
        ("seasonal_wind", 1, 4),
        ("date_gaps", 1, 2),
        ("lag_rolling_features", 1, 4),
        ("day_lag_features", 2, 4),
        ("smoothed_temperature", 2, 4),
        ("heat_waves", 2, 4),
        ("city_lag_models", 2, 4),
    ],
)
def test_plan_has_single_pruned_scan_and_expected_shuffles(
    spark, odd_dir, short_slices, name, shuffles, columns_read
):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert [
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [columns_read]


def test_outlier_filters_are_pushed_down(spark, odd_dir):
    plan = get_physical_plan(QUERIES["outlier_rows"](spark, odd_dir))
    assert re.search(r"PushedFilters: .*Or\(LessThan\(temperature_2m_max,", plan)


def test_feature_ranges_and_vectors_reuse_exchange(spark, odd_dir, short_slices):
    vectors_df = QUERIES["feature_vectors"](spark, odd_dir)
    vectors_df.toArrow()
    assert re.search(REUSED_EXCHANGE_PATTERN, get_physical_plan(vectors_df))


def test_preprocess_history_reuses_exchange(spark, odd_dir, short_slices, monkeypatch):
    plans, original_draft = [], Table.draft

    def capture_plan(table, df, *args, **kwargs):
        if table.path.endswith("/processed"):
            df.collect()
            plans.append(get_physical_plan(df))
        return original_draft(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "draft", capture_plan)
    QUERIES["preprocess_history"](spark, odd_dir)
    assert re.search(REUSED_EXCHANGE_PATTERN, plans[0])


@pytest.mark.parametrize(
    "name", ["feature_vectors", "cap_outliers", "weekly_summary", "fetch_to_day_file"]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, odd_dir, short_slices, name):
    """The JVM does not JIT-compile methods over 8000 bytes, and interpreting them makes a stage several times slower."""
    result_df = QUERIES[name](spark, odd_dir)
    result_df.toArrow()
    stages = result_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        <= 8000
    )
