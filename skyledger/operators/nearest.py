"""Exact k-nearest-neighbour search over cities, without a cross join.

Space is partitioned into nested grids of cubic cells, 2**level metres wide. For each site, the smallest enclosing
cell with enough cities is found first; the farthest of those bounds the distance to the true neighbours. Only
cells within that radius are then searched. Dense clusters therefore use a fine grid and isolated cities a
coarse one, and at each level a city is a candidate for a bounded number of sites.

Distances are whole metres, so cities less than half a metre apart tie at 0 and are ordered by name. Such co-located
sites take only the first names in each cell, and refine only the cells that the half-metre boundary intersects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from skyledger.functions.geo import (
    EARTH_RADIUS_METRES,
    to_cartesian,
    great_circle_distance_metres,
)
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.skew import salted_join
from skyledger.session import materialize, materialize_to_parquet

# A cell at this level is large enough to contain the whole Earth.
_TOP_LEVEL = (2 * EARTH_RADIUS_METRES).bit_length()
# All distances within a cell at this level round to 0 metres.
_TIE_LEVEL = -2
# Grid levels for searching co-located points, down to cells as small as floating-point rounding error.
_CROWD_LEVELS = range(0, -28, -3)
_ROUNDING_METRES = 1e-7
_CUBE = ["level", "cube_x", "cube_y", "cube_z"]


def _with_grid_cell(points_df: DataFrame, point_column: str) -> DataFrame:
    return points_df.withColumns(
        {
            f"cube_{axis}": expr(f"floor({point_column}.{axis} / pow(2, level))")
            for axis in "xyz"
        }
    )


def _explode_grid_levels(points_df: DataFrame, lowest: int) -> DataFrame:
    return _with_grid_cell(
        points_df.selectExpr(
            "point", f"explode(sequence({lowest}, {_TOP_LEVEL})) AS level"
        ),
        "point",
    )


def _compute_search_radii(points_df: DataFrame, num_candidates: int) -> DataFrame:
    """Compute a ``radius`` in whole metres per ``site`` that covers ``num_candidates`` points, or all if fewer."""
    cells_df = materialize(
        top_n_per_group(
            _explode_grid_levels(points_df, _TIE_LEVEL),
            _CUBE,
            ["point.city"],
            num_candidates,
        )
        .groupBy(*_CUBE)
        .agg(collect_list("point").alias("members"))
    )
    sparse_cells_df = cells_df.where(
        f"size(members) < {num_candidates} AND level < {_TOP_LEVEL}"
    )
    site_levels_df = materialize(
        sparse_cells_df.selectExpr("explode(members) AS site", "level + 1 AS level")
        .unionByName(points_df.selectExpr("point AS site", f"{_TIE_LEVEL} AS level"))
        .where("site.position = 1")
        .groupBy("site")
        .agg(F.max("level").alias("level"))
    )
    return (
        salted_join(
            _with_grid_cell(site_levels_df, "site"), cells_df, _CUBE, ["site.city"]
        )
        .selectExpr("site", "explode(members) AS point")
        .groupBy("site")
        .agg(F.max(great_circle_distance_metres("site", "point")).alias("radius"))
    )


def _find_cells_in_radius(radii_df: DataFrame) -> DataFrame:
    """Return the grid cells that cover each site's search radius, at most three along each axis."""
    probes_df = radii_df.selectExpr(
        "*", f"least(int(ceil(log2(radius + 1))), {_TOP_LEVEL}) AS level"
    )
    for axis in "xyz":
        min_cell, max_cell = (
            f"shiftright(floor(site.{axis}) {sign} (radius + 1), level)"
            for sign in "-+"
        )
        probes_df = probes_df.withColumn(
            f"cube_{axis}", expr(f"explode(sequence({min_cell}, {max_cell}))")
        )
    return probes_df


def _summarise_cells(
    points_df: DataFrame, level: int, num_candidates: int
) -> DataFrame:
    """Return each cell at a level with its ``size``, first ``members`` by name, bounding box and subcells (``parts``)."""
    subcells_df = _with_grid_cell(
        points_df.withColumn("level", lit(level + _CROWD_LEVELS.step)), "point"
    )
    cell_points_df = _with_grid_cell(
        subcells_df.select(
            "point", struct(*_CUBE).alias("part"), lit(level).alias("level")
        ),
        "point",
    )
    bbox_exprs = [
        expr(f"{bound}(point.{axis}) AS {bound}_{axis}")
        for axis in "xyz"
        for bound in ("min", "max")
    ]
    top_points_by_cell = top_n_per_group(
        cell_points_df, _CUBE, ["point.city"], num_candidates
    ).groupBy(*_CUBE)
    cell_stats_df = cell_points_df.groupBy(*_CUBE).agg(
        count("*").alias("size"), collect_set("part").alias("parts"), *bbox_exprs
    )
    return cell_stats_df.join(
        top_points_by_cell.agg(collect_list("point").alias("members")), _CUBE
    )


def _find_colocated_pairs(
    radii_df: DataFrame, points_df: DataFrame, num_candidates: int
) -> DataFrame:
    """Return ``site``/``point`` pairs that include each site's first ``num_candidates`` cities by name at 0 metres."""
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{axis} - site.{axis}, site.{axis} - max_{axis}, 0), 2)"
        for axis in "xyz"
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(max_{axis} - site.{axis}, site.{axis} - min_{axis}), 2)"
        for axis in "xyz"
    )
    crosses_boundary = f"sqrt({min_dist_sq}) < {0.5 + _ROUNDING_METRES} AND sqrt({max_dist_sq}) > {0.5 - _ROUNDING_METRES}"

    probes_df = _find_cells_in_radius(radii_df).drop("radius")
    top_pairs_df = radii_df.selectExpr("site", "site AS point", "0 AS position").limit(
        0
    )
    for level in _CROWD_LEVELS[:-1]:
        if probes_df.isEmpty():
            return top_pairs_df.drop("position")
        visited_cells_df = materialize(
            salted_join(
                probes_df,
                _summarise_cells(points_df, level, num_candidates),
                _CUBE,
                ["site.city"],
            )
        )
        colocated_df = visited_cells_df.selectExpr(
            "site", "explode(members) AS point"
        ).where(great_circle_distance_metres("site", "point") == 0)
        pairs_df = top_pairs_df.drop("position").unionByName(colocated_df).distinct()
        top_pairs_df = materialize_to_parquet(
            top_n_per_group(pairs_df, ["site.city"], ["point.city"], num_candidates)
        )
        cutoffs_df = top_pairs_df.where(col("position") == num_candidates).selectExpr(
            "site", "point.city AS name_to_beat"
        )
        boundary_cells_df = visited_cells_df.where(
            f"size > {num_candidates} AND {crosses_boundary}"
        ).join(cutoffs_df, "site", "left")
        cells_to_refine_df = boundary_cells_df.where(
            "name_to_beat IS NULL OR array_max(members.city) < name_to_beat"
        )
        probes_df = materialize_to_parquet(
            cells_to_refine_df.select("site", inline("parts"))
        )
    remaining_df = probes_df.join(
        _with_grid_cell(points_df.withColumn("level", lit(_CROWD_LEVELS[-1])), "point"),
        _CUBE,
    )
    return top_pairs_df.drop("position").unionByName(
        remaining_df.select("site", "point")
    )


def find_nearest_cities(cities: DataFrame, k: int) -> DataFrame:
    """Return each ``city`` with the list of its ``k`` nearest ``neighbours``, or all other cities if fewer.

    Uses great-circle distance in whole metres, with ties broken by ascending name. Cities with identical coordinates
    form one site, which is queried once; only its first ``k + 1`` cities by name are neighbour candidates.
    """
    num_candidates = k + 1
    points_df = materialize(
        top_n_per_group(cities, ["lat", "lon"], ["city"], num_candidates)
        .withColumns(to_cartesian())
        .select(struct("city", "lat", "lon", "x", "y", "z", "position").alias("point"))
    )
    radii_df = materialize(_compute_search_radii(points_df, num_candidates))
    probes_df = _find_cells_in_radius(radii_df.where("radius > 0"))
    candidates_df = (
        salted_join(
            _explode_grid_levels(points_df, 0), probes_df, _CUBE, ["point.city"]
        )
        .select("site", "point", "radius")
        .unionByName(
            _find_colocated_pairs(
                radii_df.where("radius = 0"), points_df, num_candidates
            ).withColumn("radius", lit(0))
        )
        .withColumn("metres", great_circle_distance_metres("site", "point"))
        .where("metres <= radius")
        .select("site.lat", "site.lon", "metres", "point.city")
    )
    nearest_df = (
        top_n_per_group(
            candidates_df, ["lat", "lon"], ["metres", "city"], num_candidates
        )
        .groupBy("lat", "lon")
        .agg(sort_array(collect_list(struct("position", "city"))).alias("closest"))
    )
    return salted_join(cities, nearest_df, ["lat", "lon"], ["city"]).selectExpr(
        "city", f"slice(array_remove(closest.city, city), 1, {k}) AS neighbours"
    )
