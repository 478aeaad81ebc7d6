"""Queries for per-city climate statistics and regional weather patterns."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, regional
from skyledger.operators.days import get_daily_temperatures
from skyledger.sources.inputs import read_input, read_observations


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's seasonally adjusted temperature trend per decade."""
    return climate.compute_temperature_trend(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's temperature anomaly against its monthly normal, and the year-over-year change."""
    return climate.compute_monthly_anomalies(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def daily_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's normal maximum temperature and hot threshold for every day of the year."""
    return climate.compute_daily_normals(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days that broke a city's previous record high for that calendar month."""
    return climate.find_record_highs(
        get_daily_temperatures(read_observations(spark, data_dir))
    )


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of three or more consecutive very hot days."""
    return climate.heat_waves(read_observations(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest wet and dry spells per city and year."""
    return climate.summarise_rain_spells(read_observations(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and average speed by direction, per city and season."""
    return climate.compute_wind_rose(read_observations(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily maximum with the three nearest cities to distinguish bad readings from real extremes."""
    daily_df = get_daily_temperatures(read_observations(spark, data_dir))
    return regional.with_neighbour_readings(
        daily_df, read_input(spark, data_dir, "cities")
    )


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hot days across nearby cities and consecutive dates into events, with their extent and peak."""
    return regional.detect_heat_events(
        read_observations(spark, data_dir), read_input(spark, data_dir, "cities")
    )
