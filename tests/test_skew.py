"""Check that sliced windows and salted joins match native Spark results and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, spark_partition_id

from skyledger.operators import skew
from skyledger.operators.ranking import with_global_row_number
from skyledger.operators.series import SLICE_COLUMN, SlicedSeries
from skyledger.operators.sieve import bloom_filter_join
from tests.comparison import assert_same_rows, get_physical_plan

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Simulate large tables by lowering the minimum slice size and disabling AQE partition coalescing."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 200)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one (key, day) pair and another third have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "if(id % 3 = 0, 7, id % 11) AS day",
        "nullif(hash(id) % 100, 0) AS value",
    )


@pytest.fixture
def facts(spark):
    return spark.range(400).selectExpr(
        "if(id < 2, 'hot', string(id)) AS key", "id AS fact"
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / NUM_ROWS


def lags(window):
    return {"back_1": lag("value").over(window), "back_2": lag("value", 2).over(window)}


def test_lags_across_slice_boundaries(rows):
    keyed_df = rows.dropna(subset="key")
    lagged_df = (
        SlicedSeries(rows, ["key"], ["day", "id"])
        .look_back(keyed_df, lags)
        .drop(SLICE_COLUMN)
    )
    assert_same_rows(
        lagged_df,
        keyed_df.withColumns(lags(Window.partitionBy("key").orderBy("day", "id"))),
    )
    assert get_max_partition_fraction(lagged_df.where("back_1 IS NOT NULL")) < 0.2


def test_running_maximum_across_slice_boundaries(rows):
    keyed_df = rows.dropna(subset="key").withColumn("value", expr("value + id DIV 50"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = SlicedSeries(keyed_df, ["key"], ["id"]).with_earlier_max(
        keyed_df, "value", "record"
    )
    assert_same_rows(
        result_df, keyed_df.withColumn("record", F.max("value").over(preceding_window))
    )


def test_small_tables_are_not_sliced(rows):
    assert not SlicedSeries(rows.where("id < 150"), ["key"], ["id"]).is_cut


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join_and_limits_skew(rows, facts, how):
    joined_df = skew.salted_join(rows, facts, ["key"], ["id"], how)
    assert_same_rows(joined_df, rows.join(facts, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.3


def test_lookup_join_broadcasts_only_within_size_threshold(rows, facts, monkeypatch):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        skew.lookup_join(rows, facts, ["key"], ["id"])
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    assert "SortMergeJoin" in get_physical_plan(
        skew.lookup_join(rows, facts, ["key"], ["id"])
    )


def test_global_row_numbers_are_consecutive_across_partitions(rows):
    numbered_df = with_global_row_number(rows, [desc("id")])
    assert numbered_df.where(f"position = {NUM_ROWS} - id").count() == NUM_ROWS
    assert get_max_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_native_join(rows, facts, how, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    assert_same_rows(
        bloom_filter_join(rows, facts, ["key"], ["id"], how),
        rows.join(facts, "key", how),
    )
    int_key_df = facts.selectExpr("int(fact) AS id", "fact")
    assert_same_rows(
        bloom_filter_join(rows, int_key_df, ["id"], how=how),
        rows.join(int_key_df, "id", how),
    )
