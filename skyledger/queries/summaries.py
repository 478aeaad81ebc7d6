"""Queries that summarise the raw observations per city and period."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import summaries
from skyledger.operators.summaries import summarise
from skyledger.plans.maintain import MonthlySummaryStore
from skyledger.session import scratch_folder
from skyledger.sources.inputs import read_input, read_observations


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, heat stress, rainfall and wind gusts by city and year."""
    return summarise(read_observations(spark, data_dir), summaries.YEARLY)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, heat stress, rainfall and wind gusts by city and month."""
    return summarise(read_observations(spark, data_dir), summaries.MONTHLY)


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, heat stress, rainfall and wind gusts by city, calendar year and week number."""
    return summarise(read_observations(spark, data_dir), summaries.WEEKLY)


def iso_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly metrics by ISO year, so Monday-to-Sunday weeks are not split at year boundaries."""
    return summarise(read_observations(spark, data_dir), summaries.ISO_WEEKLY)


def yearly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rainfall, mean daily rainfall and rainy day counts by city and year."""
    return summarise(read_observations(spark, data_dir), summaries.YEARLY_RAINFALL)


def seasonal_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rainfall and rainy day counts by city, year and season."""
    return summarise(read_observations(spark, data_dir), summaries.SEASONAL_RAINFALL)


def seasonal_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean maximum and minimum temperatures by city, year and season."""
    return summarise(read_observations(spark, data_dir), summaries.SEASONAL_TEMPERATURE)


def seasonal_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean wind speed and maximum gust by city, year and season."""
    return summarise(read_observations(spark, data_dir), summaries.SEASONAL_WIND)


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics from city, year and season to a grand total, with consistent subtotals at each level."""
    return summaries.build_rollup(read_observations(spark, data_dir))


def season_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten cities by temperature, rainfall and wind gust for each year and season."""
    return summaries.rank_top_cities(read_observations(spark, data_dir))


def city_season_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each city's maximum temperature, per season and across all seasons."""
    return summaries.compute_season_quantiles(read_observations(spark, data_dir))


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store historical monthly aggregates, then refresh only the months affected by new observations."""
    metrics = (
        "days",
        "avg_max_temp",
        "avg_min_temp",
        "highest_temp",
        "lowest_temp",
        "rainfall",
    )
    store = MonthlySummaryStore(
        spark, output_dir or scratch_folder(spark, "months"), metrics
    )
    store.replace_days(read_observations(spark, data_dir), label="history")
    store.replace_days(read_input(spark, data_dir, "new_observations"), label="new")
    return store.read_with_refreshed("new")
