"""Column names, column groups and the declared schemas of the input tables."""

from collections.abc import Mapping

MAX_TEMP = "temperature_2m_max"
MIN_TEMP = "temperature_2m_min"
APPARENT_MAX = "apparent_temperature_max"
APPARENT_MIN = "apparent_temperature_min"
PRECIPITATION = "precipitation_sum"
RAIN = "rain_sum"
WEATHER_CODE = "weather_code"
WIND = "wind_speed_10m_max"
GUST = "wind_gusts_10m_max"
WIND_DIRECTION = "wind_direction_10m_dominant"

# The ten measures in file order. Day files have no header, so fields are mapped by position.
MEASURE_TYPES = {
    MAX_TEMP: "double",
    MIN_TEMP: "double",
    APPARENT_MAX: "double",
    APPARENT_MIN: "double",
    PRECIPITATION: "double",
    RAIN: "double",
    WEATHER_CODE: "int",
    WIND: "double",
    GUST: "double",
    WIND_DIRECTION: "int",
}
DAY_TYPES = {"city": "string", "date": "date", **MEASURE_TYPES}

DAY_KEY = ["city", "date"]
DAY_COLUMNS = list(DAY_TYPES)
MEASURES = list(MEASURE_TYPES)
CONTINUOUS_MEASURES = [
    name for name, dtype in MEASURE_TYPES.items() if dtype == "double"
]

# Rainfall is mostly zero, so IQR fences would clip every rainy day; it is log-transformed instead.
CAPPED_MEASURES = [
    name for name in CONTINUOUS_MEASURES if name not in (PRECIPITATION, RAIN)
]
LAG_FEATURES = ["temp_lag_1", "temp_lag_2", "temp_rolling_3"]
FEATURES = [*CAPPED_MEASURES, "rain_sum_log", *LAG_FEATURES]

# Air temperatures outside this range (degrees Celsius) are treated as invalid readings.
MIN_PLAUSIBLE_TEMP = -10
MAX_PLAUSIBLE_TEMP = 60

_OBSERVATION_TYPES = {"row_id": "bigint", **DAY_TYPES, "ingested_at": "timestamp"}

INPUT_TYPES = {
    "observations": _OBSERVATION_TYPES,
    "new_observations": _OBSERVATION_TYPES,
    "day_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "line": "string",
    },
    "api_responses": {
        "response_id": "bigint",
        "city": "string",
        "start_date": "date",
        "end_date": "date",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "cities": {"city": "string", "lat": "double", "lon": "double"},
    "dashboard_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "analysis": "string",
        "city": "string",
        "year": "int",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
