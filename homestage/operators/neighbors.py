"""Exact geospatial k-nearest-neighbor search whose cost per query point doesn't grow with point density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    col,
    collect_list,
    cos,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from homestage.operators.dedupe import top_per_group
from homestage.operators.joins import lookup, union_all
from homestage.runtime import checkpoint

EARTH_RADIUS_M = 6_371_000
PLACES_PER_CELL = 48

_AXES = ("x", "y", "z")
_CELL_SPLIT_FACTOR = 4
# At double precision, points this close together are equidistant from any other point.
_SMALLEST_CELL_M = 1e-8


def _to_cartesian(points: DataFrame) -> DataFrame:
    """Replace ``lat`` and ``lon`` with Earth-centered coordinates in meters, avoiding pole and date line edge cases."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return points.withColumns(
        {axis: EARTH_RADIUS_M * coord for axis, coord in zip(_AXES, unit_vector)}
    ).drop("lat", "lon")


def _arc_length(offsets: Sequence[Column]) -> Column:
    """Return the great-circle distance between two points, given their per-axis ``offsets``."""
    chord = sqrt(sum(offset * offset for offset in offsets))
    return 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))


def _grid_cell(cell_size: float) -> Column:
    return struct(*(floor(col(axis) / cell_size).alias(axis) for axis in _AXES))


def _explode_search_cells(
    queries: DataFrame, cell_size: float, radius_m: float
) -> DataFrame:
    """Explode each query point into one row per grid cell (``parent``) that its search radius may overlap."""
    for axis in _AXES:
        low, high = (
            floor((col(axis) + offset) / cell_size) for offset in (-radius_m, radius_m)
        )
        queries = queries.withColumn(f"_{axis}", explode(sequence(low, high)))
    return queries.withColumn(
        "parent", struct(*(col(f"_{axis}").alias(axis) for axis in _AXES))
    )


def _summarize_cells(
    candidates: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Return each ``cell`` with its bounding box, its first ``capacity`` candidates by id and an overflow flag."""
    cell_keys = [*keys, "cell"]
    bounding_boxes = candidates.groupBy(*cell_keys).agg(
        (count("*") > capacity).alias("crowded"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )
    top_by_cell = top_per_group(candidates, cell_keys, ["id"], capacity).groupBy(
        *cell_keys
    )
    points = collect_list(struct("id", *_AXES, "value")).alias("places")
    return bounding_boxes.join(
        top_by_cell.agg(
            points, F.min("id").alias("first_id"), F.max("id").alias("last_id")
        ),
        cell_keys,
    )


def _rank_key(distance: Column, neighbor_id: Column) -> Column:
    return struct(
        floor(distance + 0.5).alias("distance_m"), neighbor_id.alias("neighbor_id")
    )


def _search_cells(query_cells: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Find the ``nearest`` indexed points for each query-cell pair, and record overflowing cells in ``more``."""
    box_offsets = [
        greatest(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}"), lit(0.0))
        for a in _AXES
    ]
    cells_in_radius = query_cells.withColumn("gap", _arc_length(box_offsets)).where(
        col("gap") <= radius_m
    )
    candidate_cells = cells_in_radius.where(
        _is_within_rank_bound(_rank_key(col("gap"), col("first_id")))
    )

    def with_distance(point: Column) -> Column:
        distance = _arc_length([point[axis] - col(axis) for axis in _AXES])
        return struct(
            distance.alias("distance"),
            point["id"].alias("id"),
            point["value"].alias("value"),
        )

    points_in_radius = F.filter(
        transform("places", with_distance), lambda point: point["distance"] <= radius_m
    )
    ranked = transform(
        points_in_radius,
        lambda p: struct(
            _rank_key(p["distance"], p["id"]).alias("rank"), p["value"].alias("value")
        ),
    )
    overflow_cell = when(
        col("crowded"),
        struct("cell", _rank_key(col("gap"), col("last_id")).alias("bound")),
    )
    return candidate_cells.withColumns(
        {"nearest": F.slice(sort_array(ranked), 1, k), "more": overflow_cell}
    )


def _is_within_rank_bound(rank: Column) -> Column:
    return col("worst").isNull() | (rank < col("worst"))


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    k: int,
    radius_m: float,
) -> DataFrame:
    """For each query point, find the ``k`` nearest candidates with matching ``keys`` within ``radius_m``.

    Both inputs have ``id``, ``lat``, ``lon`` and the keys; candidates also have a ``value``. The result has ``id``,
    ``place`` (1-based rank), ``neighbor_id``, ``distance_m`` and ``value``, ranked by rounded meters, then id.

    Space is divided into cubic grid cells, each indexing only its first few candidates by id. A query searches
    the surrounding cells. An overflowing cell is subdivided, but only for queries whose result its remaining
    candidates could still change. A dense area therefore costs a few extra levels, not an all-pairs comparison.
    """
    query_cols = ["id", *keys, *_AXES]
    candidates = _to_cartesian(candidates)
    cell_size = parent_size = 2.0 * radius_m
    frontier = _explode_search_cells(
        _to_cartesian(queries), cell_size, radius_m
    ).withColumn("worst", lit(None))
    partial_results: list[DataFrame] = []
    final_results: list[DataFrame] = []
    while True:
        candidates = candidates.withColumn("cell", _grid_cell(cell_size))
        parent_cell = struct(
            *(floor(col(f"min_{axis}") / parent_size).alias(axis) for axis in _AXES)
        )
        cells = _summarize_cells(candidates, keys, max(k, PLACES_PER_CELL)).withColumn(
            "parent", parent_cell
        )
        cell_results = _search_cells(
            lookup(frontier, cells, [*keys, "parent"], "inner"), k, radius_m
        )

        nearest = F.slice(
            sort_array(array_distinct(flatten(collect_list("nearest")))), 1, k
        )
        cells_to_split = F.filter(
            "more",
            lambda cell: _is_within_rank_bound(cell["bound"])
            & lit(cell_size > _SMALLEST_CELL_M),
        )
        state = checkpoint(
            union_all(
                [cell_results.select(*query_cols, "nearest", "more"), *partial_results]
            )
            .groupBy(*query_cols)
            .agg(nearest.alias("nearest"), collect_list("more").alias("more"))
            .withColumn("worst", get("nearest", k - 1)["rank"])
            .withColumn("more", cells_to_split["cell"])
        )
        final_results.append(state.where(size("more") == 0))
        pending = state.where(size("more") > 0)
        if pending.isEmpty():
            break

        partial_results = [
            pending.select(*query_cols, "nearest", lit(None).alias("more"))
        ]
        frontier = pending.select(*query_cols, "worst", explode("more").alias("parent"))
        frontier_cells = frontier.select(*keys, col("parent").alias("cell")).distinct()
        candidates = checkpoint(
            lookup(candidates, frontier_cells, [*keys, "cell"], "left_semi")
        )
        cell_size, parent_size = cell_size / _CELL_SPLIT_FACTOR, cell_size

    neighbors = union_all(final_results).select(
        "id", posexplode("nearest").alias("index", "neighbor")
    )
    return neighbors.selectExpr(
        "id",
        "index + 1 AS place",
        "neighbor.rank.neighbor_id",
        "neighbor.rank.distance_m",
        "neighbor.value",
    )
