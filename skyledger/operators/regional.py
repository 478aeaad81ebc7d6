"""Neighbour comparisons and regional heat event detection across nearby cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_distinct,
    expr,
    map_from_entries,
    min_by,
    struct,
    trunc,
)

from skyledger.functions.numeric import mean_ignoring_nulls
from skyledger.operators.climate import find_hot_days
from skyledger.operators.components import connected_components
from skyledger.operators.days import with_run_id
from skyledger.operators.nearest import find_nearest_cities
from skyledger.operators.skew import HotKeys, salted_join
from skyledger.schema import DAY_KEY, MAX_TEMP
from skyledger.session import run_concurrently, materialize

CELLS_PER_DEGREE = 2
_CELL_KEY = ["cell_lat", "cell_lon"]

# Adjacency is symmetric, so only four of a cell's eight neighbours need checking.
_FORWARD_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_neighbour_readings(
    daily_temps: DataFrame, cities: DataFrame, k: int = 3
) -> DataFrame:
    """Enrich the output of ``get_daily_temperatures`` with same-date readings from each city's ``k`` nearest cities.

    Only cities listed in ``cities`` are returned. Readings are packed into monthly maps before the joins, which
    shuffles about 1/30 of the rows. Cities that are a neighbour of many others are hot keys and are salted.
    """
    packed = daily_temps.groupBy("city", trunc("date", "month").alias("month")).agg(
        map_from_entries(collect_list(struct("date", MAX_TEMP))).alias("readings")
    )
    monthly_readings, nearest = run_concurrently(
        daily_temps.sparkSession,
        lambda: materialize(packed),
        lambda: materialize(find_nearest_cities(cities, k)),
    )
    ranks = range(k)
    neighbours = nearest.selectExpr(
        "city", *[f"get(neighbours, {n}) AS city_{n}" for n in ranks]
    )
    joined = with_neighbours = materialize(monthly_readings.join(neighbours, "city"))
    for n in ranks:
        readings = monthly_readings.toDF(f"city_{n}", "month", f"readings_{n}")
        joined = HotKeys(with_neighbours, [f"city_{n}", "month"]).join(
            joined, readings, ["city"], "left"
        )

    neighbour_temps = {f"temp_{n}": expr(f"readings_{n}[date]") for n in ranks}
    return (
        joined.selectExpr("*", f"explode(readings) AS (date, {MAX_TEMP})")
        .withColumns(neighbour_temps)
        .select(
            *DAY_KEY,
            MAX_TEMP,
            expr(
                " + ".join(f"int({name} IS NOT NULL)" for name in neighbour_temps)
            ).alias("neighbours_reporting"),
            mean_ignoring_nulls(*neighbour_temps).alias("neighbour_mean"),
            coalesce(*[expr(f"nvl2(temp_{n}, city_{n}, NULL)") for n in ranks]).alias(
                "nearest_reporting"
            ),
        )
    )


def detect_heat_events(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Detect regional heat events: very hot days connected through adjacent grid cells and consecutive dates.

    Consecutive hot dates in a cell are first collapsed into one hot spell. Spells are the graph's nodes, so its
    size depends on the number of cells and dates, not on the number of cities per cell.
    """
    cells = cities.selectExpr(
        "city",
        f"floor({CELLS_PER_DEGREE} * lat) AS cell_lat",
        f"floor({CELLS_PER_DEGREE} * lon) AS cell_lon",
    )
    hot_days = materialize(find_hot_days(observations).join(cells, "city"))
    cell_days = hot_days.groupBy(*_CELL_KEY, "date").agg(
        F.min("row_id").alias("row_id")
    )
    spells = materialize(
        with_run_id(cell_days, _CELL_KEY).select(
            *_CELL_KEY,
            "date",
            F.min("row_id").over(Window.partitionBy(*_CELL_KEY, "run")).alias("node"),
        )
    )
    coords = ", ".join(
        f"cell_lat + {lat_offset}, cell_lon + {lon_offset}"
        for lat_offset, lon_offset in _FORWARD_OFFSETS
    )
    adjacent = spells.selectExpr(
        "date",
        "node AS a",
        f"stack({len(_FORWARD_OFFSETS)}, {coords}) AS (cell_lat, cell_lon)",
    )
    edges = adjacent.join(spells.withColumnRenamed("node", "b"), [*_CELL_KEY, "date"])
    events = spells.join(connected_components(edges), "node", "left").selectExpr(
        *_CELL_KEY, "date", "coalesce(component, node) AS event"
    )
    per_city = (
        salted_join(hot_days, events, [*_CELL_KEY, "date"], ["row_id"])
        .groupBy("event", *_CELL_KEY, "city")
        .agg(
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            count("*").alias("days"),
            F.max(MAX_TEMP).alias("peak"),
        )
    )
    return (
        per_city.groupBy("event")
        .agg(
            F.min("first").alias("start_date"),
            min_by("city", struct("first", "city")).alias("first_city"),
            F.max("last").alias("end_date"),
            F.sum("days").alias("city_days"),
            count("*").alias("city_count"),
            count_distinct(*_CELL_KEY).alias("cell_count"),
            F.max("peak").alias("peak_temp"),
        )
        .drop("event")
    )
