"""Dashboard datasets: selector options, plus tables and chart series for batches of requests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, row_number

from skyledger.functions.calendar import season_rank
from skyledger.operators.ranking import with_global_row_number
from skyledger.operators.skew import lookup_join
from skyledger.operators.summaries import PUBLISHED_SUMMARIES
from skyledger.session import materialize, get_shuffle_partitions

STACKED_METRIC_TYPES = {
    "avg_max_temp": "double",
    "avg_min_temp": "double",
    "highest_temp": "double",
    "lowest_temp": "double",
    "temp_range": "double",
    "heat_stress": "double",
    "heat_stress_type": "string",
    "rainfall": "double",
    "rainy_days": "bigint",
    "avg_wind_speed": "double",
    "max_wind_gust": "double",
}

_PAGE_KEY = ["analysis", "city", "page_year"]
_CHART_VALUES = (
    """CASE analysis WHEN 'seasonal_rainfall' THEN rainfall WHEN 'seasonal_wind' THEN avg_wind_speed
                     ELSE avg_max_temp END AS value_1""",
    "CASE analysis WHEN 'seasonal_wind' THEN max_wind_gust ELSE avg_min_temp END AS value_2",
)


def union_summaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named published summaries into one table keyed by ``analysis``, city, year and ``period``.

    Missing metrics are filled with null, and each summary's rain total is renamed to ``rainfall``.
    """
    aligned_dfs = []
    for analysis, table in tables.items():
        summary = PUBLISHED_SUMMARIES[analysis]
        period = f"string({summary.period[1]})" if len(summary.period) > 1 else "'all'"
        metrics = [
            name if name in summary.figures else f"{dtype}(NULL) AS {name}"
            for name, dtype in STACKED_METRIC_TYPES.items()
        ]
        renamed = table.withColumnRenamed(summary.rainfall_name, "rainfall")
        aligned_dfs.append(
            renamed.selectExpr(
                f"'{analysis}' AS analysis",
                "city",
                "year",
                f"{period} AS period",
                *metrics,
            )
        )
    return reduce(DataFrame.unionByName, aligned_dfs)


def _with_page_year(df: DataFrame, narrowed_to_year: str) -> DataFrame:
    """Add the ``page_year`` join key: the year where the ``narrowed_to_year`` predicate holds, otherwise 'every'."""
    return df.withColumn(
        "page_year", expr(f"if({narrowed_to_year}, string(year), 'every')")
    )


def _get_requested_pages(
    requests: DataFrame, summaries: DataFrame, narrowed_to_year: str
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with their page keys, and the summary rows matching those keys."""
    keyed_requests = _with_page_year(requests, narrowed_to_year).select(
        "request_id", *_PAGE_KEY
    )
    return keyed_requests, _with_page_year(summaries, narrowed_to_year).join(
        keyed_requests.select(*_PAGE_KEY).distinct(), _PAGE_KEY
    )


def _join_requests_to_pages(keyed_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicate requests and join each to the rows of its page.

    The join output is far larger than its input, so requests are repartitioned by ID into a fixed number of
    partitions instead of being coalesced by size.
    """
    distinct_requests = keyed_requests.repartition(
        get_shuffle_partitions(keyed_requests.sparkSession), "request_id"
    ).distinct()
    return lookup_join(distinct_requests, materialize(pages), _PAGE_KEY, ["request_id"])


def build_page_tables(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the summary rows for each request's analysis and city. Only the monthly page is filtered by year."""
    keyed_requests, pages = _get_requested_pages(
        requests, summaries, narrowed_to_year="analysis = 'monthly'"
    )
    return _join_requests_to_pages(keyed_requests, pages).select(
        "request_id", *summaries.columns
    )


def build_chart_series(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the chart points for each request, numbered in display order. The yearly chart spans all years."""
    keyed_requests, pages = _get_requested_pages(
        requests, summaries, narrowed_to_year="analysis != 'yearly'"
    )
    points = pages.selectExpr(
        *_PAGE_KEY,
        "if(analysis = 'yearly', string(year), period) AS label",
        *_CHART_VALUES,
    )
    page_window = Window.partitionBy(*_PAGE_KEY).orderBy(
        coalesce(season_rank("label"), col("label").cast("int"))
    )
    series = _join_requests_to_pages(
        keyed_requests, points.withColumn("position", row_number().over(page_window))
    )
    return series.select(
        "request_id", "position", "analysis", "city", "label", "value_1", "value_2"
    )


def build_selector_options(df: DataFrame) -> DataFrame:
    """Return the distinct cities and years, each numbered from 1 in ascending order. Expects both to be non-null."""
    options = df.selectExpr(
        "stack(2, 'city', city, NULL, 'year', NULL, year) AS (selector, name, year)"
    ).distinct()
    numbered = with_global_row_number(options, ["selector", "name", "year"])
    start_positions = numbered.groupBy("selector").agg(F.min("position").alias("first"))
    return numbered.join(broadcast(start_positions), "selector").selectExpr(
        "selector",
        "int(position - first + 1) AS position",
        "coalesce(name, string(year)) AS choice",
    )
