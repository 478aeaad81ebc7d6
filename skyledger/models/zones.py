"""Climate zones: k-means clustering of cities by seasonal temperature and rainfall."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from skyledger.functions.calendar import SEASONS, calendar_parts
from skyledger.functions.numeric import is_finite_non_negative, is_plausible_temperature
from skyledger.operators.days import get_latest_daily_records
from skyledger.schema import MAX_TEMP, RAIN
from skyledger.session import materialize


def build_seasonal_profiles(observations: DataFrame) -> DataFrame:
    """Build each city's ``profile``: four seasonal mean maximum temperatures, then four wet-day fractions.

    Cities without data for every season are dropped.
    """
    mean_exprs = ", ".join(
        f"avg({metric}) FILTER (WHERE season = '{season}')"
        for metric in (MAX_TEMP, f"double({RAIN} > 0)")
        for season in SEASONS
    )
    return (
        get_latest_daily_records(observations, [MAX_TEMP, RAIN])
        .where(is_plausible_temperature(MAX_TEMP) & is_finite_non_negative(RAIN))
        .withColumns(calendar_parts("season"))
        .groupBy("city")
        .agg(expr(f"array({mean_exprs}) AS profile"))
        .where("forall(profile, mean -> mean IS NOT NULL)")
    )


def with_zone(profiles: DataFrame, num_zones: int = 4) -> DataFrame:
    """Add ``zone``, a zero-based cluster ID. Features are min-max scaled so that temperatures do not dominate."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("zone", lit(0))
    vectors = profiles.withColumn("unscaled", array_to_vector("profile"))
    scaled = (
        MinMaxScaler(inputCol="unscaled", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    # The default block solver fails when there are fewer distinct profiles than zones.
    model = KMeans(
        k=num_zones, maxIter=100, tol=1e-3, seed=0, solver="row", predictionCol="zone"
    ).fit(scaled)
    return model.transform(scaled).select(*profiles.columns, "zone")
