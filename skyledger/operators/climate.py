"""Climate statistics per city: trends, normals, records, spells and winds.

Functions that take ``days`` expect the output of ``get_daily_temperatures``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lag,
    max_by,
    month,
    regr_sxx,
    regr_sxy,
    unix_date,
)

from skyledger.functions.calendar import calendar_parts, day_number
from skyledger.functions.geo import compass_sector
from skyledger.functions.numeric import is_finite_non_negative, snapped_to_zero
from skyledger.operators.days import (
    get_latest_daily_records,
    get_daily_rainfall,
    with_run_id,
)
from skyledger.schema import (
    DAY_KEY,
    MAX_PLAUSIBLE_TEMP,
    MAX_TEMP,
    RAIN,
    WIND,
    WIND_DIRECTION,
)

DAYS_PER_DECADE = 3652.5

# Inclusive lower bound on a hot day's maximum temperature, in degrees Celsius.
HOT_DAY_THRESHOLD = 40


def find_hot_days(observations: DataFrame) -> DataFrame:
    """Return ``row_id``, city, date and maximum temperature for days whose latest reading is hot and plausible."""
    return get_latest_daily_records(observations, [MAX_TEMP]).where(
        col(MAX_TEMP).between(HOT_DAY_THRESHOLD, MAX_PLAUSIBLE_TEMP)
    )


def compute_temperature_trend(days: DataFrame) -> DataFrame:
    """Compute the seasonally adjusted trend per decade for each city with more than 365 days of data.

    With a separate intercept per calendar month, the least-squares slope is the pooled within-month slope.
    """
    monthly_stats = days.groupBy("city", month("date")).agg(
        count("*").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        regr_sxy(MAX_TEMP, unix_date("date")).alias("sxy"),
        regr_sxx(MAX_TEMP, unix_date("date")).alias("sxx"),
    )
    return (
        monthly_stats.groupBy("city")
        .agg(
            F.sum("days").alias("days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            snapped_to_zero(
                f"try_divide(sum(sxy), sum(sxx)) * {DAYS_PER_DECADE}D"
            ).alias("trend_per_decade"),
        )
        .where("days > 365")
    )


def compute_monthly_anomalies(days: DataFrame) -> DataFrame:
    """Compare each month's mean maximum temperature with the city's monthly normal and the previous year's value."""
    monthly_stats = (
        days.withColumns(calendar_parts("year", "month"))
        .groupBy("city", "year", "month")
        .agg(count("*").alias("days"), avg(MAX_TEMP).alias("avg_max_temp"))
    )
    month_window = Window.partitionBy("city", "month")
    with_baselines = monthly_stats.withColumns(
        {
            "year_before": F.max("avg_max_temp").over(
                month_window.orderBy("year").rangeBetween(-1, -1)
            ),
            "normal": avg("avg_max_temp").over(month_window),
        }
    )
    return with_baselines.select(
        *monthly_stats.columns,
        "normal",
        snapped_to_zero("avg_max_temp - normal").alias("anomaly"),
        snapped_to_zero("avg_max_temp - year_before").alias("change_from_last_year"),
    )


def compute_daily_normals(days: DataFrame, half_window: int = 7) -> DataFrame:
    """Compute the mean and 90th percentile per day of year, pooling all years within ``half_window`` days.

    Days near the year boundary are duplicated across it so that the window wraps around. Each pool holds
    about 2 * ``half_window`` + 1 values per year.
    """
    wrapped_days = f"""CASE WHEN day_number <= {half_window} THEN array(day_number, day_number + 365)
                      WHEN day_number > {365 - half_window} THEN array(day_number, day_number - 365)
                      ELSE array(day_number) END"""
    window = (
        Window.partitionBy("city")
        .orderBy("place")
        .rangeBetween(-half_window, half_window)
    )
    return (
        days.repartition("city")
        .groupBy("city", day_number().alias("day_number"))
        .agg(collect_list(MAX_TEMP).alias("readings"), F.sum(MAX_TEMP).alias("total"))
        .withColumn("place", explode(expr(wrapped_days)))
        .withColumns(
            {
                "pool": flatten(collect_list("readings").over(window)),
                "total": F.sum("total").over(window),
            }
        )
        .where("place = day_number")
        .selectExpr(
            "city",
            "day_number",
            "bigint(size(pool)) AS pool_size",
            "total / size(pool) AS normal",
            "element_at(sort_array(pool), int((9 * size(pool) + 9) DIV 10)) AS hot_threshold",
        )
    )


def find_record_highs(days: DataFrame) -> DataFrame:
    """Return days that set a new record high for their city and calendar month, with the previous record."""
    month_window = Window.partitionBy("city", "month").orderBy("date")
    previous_record = F.max(MAX_TEMP).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        days.withColumns(calendar_parts("month"))
        .withColumn("previous_record", previous_record)
        .where(f"previous_record IS NULL OR {MAX_TEMP} > previous_record")
        .withColumn("previous_record_date", lag("date").over(month_window))
        .where("previous_record IS NOT NULL")
        .select(*DAY_KEY, MAX_TEMP, "previous_record", "previous_record_date")
    )


def heat_waves(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each city's runs of at least ``min_days`` consecutive hot days."""
    return (
        with_run_id(find_hot_days(observations), ["city"])
        .groupBy("city", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.max(MAX_TEMP).alias("peak_temp"),
            expr(f"min_by(date, struct(-{MAX_TEMP}, date)) AS peak_date"),
            avg(MAX_TEMP).alias("mean_temp"),
        )
        .where(f"days >= {min_days}")
        .drop("run")
    )


def summarise_rain_spells(observations: DataFrame) -> DataFrame:
    """Count wet and dry spells per city and year and report the longest of each, breaking ties by earliest start."""
    group_keys = ["city", "year", "kind"]
    days = get_daily_rainfall(observations).selectExpr(
        "*", "year(date) AS year", f"if({RAIN} > 0, 'wet', 'dry') AS kind"
    )
    spells = (
        with_run_id(days, group_keys)
        .groupBy(*group_keys, "run")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("start"),
            F.sum(RAIN).alias("rainfall"),
        )
    )
    sort_key = expr("struct(days, -run)")
    return spells.groupBy(*group_keys).agg(
        count("*").alias("spells"),
        F.sum("days").alias("total_days"),
        F.max("days").cast("int").alias("longest_days"),
        max_by("start", sort_key).alias("longest_start"),
        max_by("rainfall", sort_key).alias("longest_rainfall"),
    )


def compute_wind_rose(observations: DataFrame) -> DataFrame:
    """Compute the day count, share of days and mean wind speed per city, season and compass sector."""
    sectors = (
        get_latest_daily_records(observations, [WIND, WIND_DIRECTION])
        .where(col(WIND_DIRECTION).between(0, 360) & is_finite_non_negative(WIND))
        .withColumns(
            {**calendar_parts("season"), "sector": compass_sector(WIND_DIRECTION)}
        )
        .groupBy("city", "season", "sector")
        .agg(count("*").alias("days"), avg(WIND).alias("avg_wind_speed"))
    )
    share = col("days") / F.sum("days").over(Window.partitionBy("city", "season"))
    return sectors.select(
        "city", "season", "sector", "days", share.alias("share"), "avg_wind_speed"
    )
