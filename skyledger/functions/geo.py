"""Coordinate, distance and bearing expressions on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_METRES = 6_371_000

# Compass sectors clockwise from north, 45 degrees apart.
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def great_circle_distance_metres(origin: str, destination: str) -> Column:
    """Return the great-circle distance in whole metres between two structs with ``lat`` and ``lon`` fields."""
    haversine = (
        f"pow(sin(radians({destination}.lat - {origin}.lat) / 2), 2)"
        f" + cos(radians({origin}.lat)) * cos(radians({destination}.lat))"
        f" * pow(sin(radians({destination}.lon - {origin}.lon) / 2), 2)"
    )
    return expr(
        f"floor({2 * EARTH_RADIUS_METRES} * asin(sqrt(greatest(0D, least(1D, {haversine})))) + 0.5D)"
    )


def to_cartesian(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return Cartesian x, y and z in metres from a corner of the Earth's bounding cube.

    The coordinates are non-negative and need no special handling at the poles or the antimeridian.
    """
    unit_vector = {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
    return {
        axis: expr(f"{EARTH_RADIUS_METRES} * (1 + {component})")
        for axis, component in unit_vector.items()
    }


def compass_sector(degrees: str) -> Column:
    """Return the compass sector nearest to a bearing from 0 to 360 degrees."""
    return expr(
        f"array{COMPASS_SECTORS}[int(pmod(floor({degrees} / 45 + 0.5D), {len(COMPASS_SECTORS)}))]"
    )
