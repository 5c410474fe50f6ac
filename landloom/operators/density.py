"""Exact density-based clustering (DBSCAN) that avoids all-pairs comparisons in dense regions.

Grid cells are small enough that all points in a cell are neighbours (Gan and Tao, "DBSCAN
revisited", SIGMOD 2015). Every point in a dense cell is therefore a core point without a neighbour
count, and one pair within the radius is enough to connect two dense cells. Only the few points in
sparse cells need a neighbour search.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom.functions import shapes
from landloom.functions.edges import SNAP_M
from landloom.operators.components import with_component_id, with_component_aggregates
from landloom.operators.lookup import Lookup
from landloom.workspace import materialize, materialize_with, run_concurrently

_CELLS_PER_RADIUS = 1.5
_NEIGHBOUR_CELL_RANGE = 2
_SPLITS_PER_SIDE = 8


def _grid_cell_id(cell_size: float, dx: str = "0", dy: str = "0") -> str:
    """Build SQL for the ID of the grid cell containing ``x, y``, optionally offset by ``dx`` and ``dy`` cells."""
    return f"concat_ws(',', try_add(floor(x / {cell_size}D), {dx}), try_add(floor(y / {cell_size}D), {dy}))"


def _explode_neighbour_cells(df: DataFrame, cell_size: float) -> DataFrame:
    """Explode each location into one row per ``other_cell`` that could contain a neighbour."""
    for axis in ("east", "north"):
        df = df.selectExpr(
            "*",
            f"explode(sequence(-{_NEIGHBOUR_CELL_RANGE}, {_NEIGHBOUR_CELL_RANGE})) AS {axis}",
        )
    return df.selectExpr(
        "*", f"{_grid_cell_id(cell_size, 'east', 'north')} AS other_cell"
    ).drop("east", "north")


def _summarize_subcells(dense_df: DataFrame, size: float, parent_size: float) -> Lookup:
    """Return the non-empty subcells of the given size, each with its points' bounding box and a sample point."""
    summary = """named_struct('square', square, 'cell', min(cell), 'sample', min(struct(x, y)),
        'min_x', min(x), 'min_y', min(y), 'max_x', max(x), 'max_y', max(y)) AS patch"""
    subcells = dense_df.selectExpr(
        "*",
        f"{_grid_cell_id(parent_size)} AS parent",
        f"{_grid_cell_id(size)} AS square",
    )
    return Lookup.of(
        subcells.groupBy("parent", "square").agg(expr(summary)).drop("square")
    )


def _find_dense_cell_edges(
    dense_df: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return edges between dense cells ``a`` and ``b`` that have a pair of points within the radius.

    A pair of subcells is accepted if their sample points are within the radius, and pruned if their bounding
    boxes are not. Unresolved pairs are subdivided repeatedly, down to single points if necessary.
    """
    gaps = (
        f"greatest(0D, a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis})"
        for axis in "xy"
    )
    is_candidate = f"{shapes.norm(*gaps)} <= {radius}D"
    is_match = f"{shapes.distance('a.sample', 'b.sample')} <= {radius}D"

    subcells = _summarize_subcells(dense_df, cell_size, cell_size)
    probes = _explode_neighbour_cells(
        subcells.rows.selectExpr("patch AS a", "patch.sample.*"), cell_size
    )
    pairs = subcells.narrowed("parent", "patch AS b").join(
        probes, {"parent": "other_cell"}, where="a.cell < b.cell"
    )
    edges = None
    while True:
        candidates, metrics = materialize_with(
            pairs.where(is_candidate).select("a", "b"),
            in_doubt=f"count_if(NOT {is_match})",
        )
        new_edges = (
            candidates.where(is_match)
            .selectExpr("a.cell AS a", "b.cell AS b")
            .distinct()
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        if not metrics["in_doubt"]:
            return edges
        unresolved = Lookup.of(new_edges).join(
            candidates, {"a": "a.cell", "b": "b.cell"}, "anti"
        )
        subcells = _summarize_subcells(
            dense_df, cell_size / _SPLITS_PER_SIDE, cell_size
        )
        cell_size /= _SPLITS_PER_SIDE
        pairs = unresolved.selectExpr("a.square AS a_parent", "b.square AS b_parent")
        for side in "ab":
            pairs = subcells.narrowed("parent", f"patch AS {side}").join(
                pairs, {"parent": f"{side}_parent"}
            )


def _find_neighbours(
    sparse_df: DataFrame, locations: Lookup, cell_size: float, radius: float
) -> DataFrame:
    """Join each location in a sparse cell to every ``other`` location within the radius, including itself."""
    candidates = locations.narrowed(
        "cell AS other_cell", "struct(x, y, weight) AS other"
    )
    within_radius = f"{shapes.norm('x - other.x', 'y - other.y')} <= {radius}D"
    return materialize(
        candidates.join(
            _explode_neighbour_cells(sparse_df, cell_size),
            "other_cell",
            where=within_radius,
        )
    )


def _build_cell_cluster_lookup(cores: DataFrame, edges: DataFrame) -> Lookup:
    core_cells = cores.groupBy("cell").agg(expr("min(first_key) AS first_key"))
    labelled = with_component_aggregates(
        with_component_id(core_cells, "cell", edges), "min(first_key) AS cluster_id"
    )
    return Lookup.of(labelled.select("cell", "cluster_id"))


def cluster_by_density(
    points: DataFrame, key: str, radius: float, min_neighbours: int
) -> DataFrame:
    """Assign a DBSCAN ``role`` and ``cluster_id`` to each point (``key``, ``x``, ``y``).

    A 'core' point has at least ``min_neighbours`` other points within the radius. A cluster is a connected
    component of core points, identified by its lowest key. A 'border' point gets the lowest cluster ID
    among its core neighbours. All other points are 'noise'. Points with equal coordinates count separately.
    """
    radius += SNAP_M
    cell_size = radius / _CELLS_PER_RADIUS
    is_dense = f"crowd > {min_neighbours}"

    points = materialize(points.select(key, "x", "y"))
    deduplicated = points.groupBy("x", "y").agg(
        expr("count(*) AS weight"), expr(f"min({key}) AS first_key")
    )
    locations = Lookup.of(
        deduplicated.selectExpr("*", f"{_grid_cell_id(cell_size)} AS cell")
    )
    dense_cells = Lookup.of(
        locations.rows.groupBy("cell").agg(expr("sum(weight) AS crowd")).where(is_dense)
    )
    dense_df, sparse_df = (
        dense_cells.join(locations.rows, "cell", how) for how in ("semi", "anti")
    )
    neighbours, dense_edges = run_concurrently(
        points.sparkSession,
        lambda: _find_neighbours(sparse_df, locations, cell_size, radius),
        lambda: _find_dense_cell_edges(dense_df, cell_size, radius),
    )

    location_columns = ["x", "y", "cell", "first_key"]
    sparse_cores = (
        neighbours.groupBy(*location_columns)
        .agg(expr("sum(other.weight) AS crowd"))
        .where(is_dense)
    )
    cores = Lookup.of(
        dense_df.select(*location_columns).unionByName(
            sparse_cores.select(*location_columns)
        )
    )
    core_locations = cores.narrowed("x", "y")
    core_neighbours = core_locations.join(
        neighbours, {"x": "other.x", "y": "other.y"}, "semi"
    )
    sparse_edges = core_locations.join(core_neighbours, ["x", "y"], "semi").selectExpr(
        "cell AS a", "other_cell AS b"
    )
    clusters = _build_cell_cluster_lookup(
        cores.rows, sparse_edges.where("a != b").distinct().unionByName(dense_edges)
    )

    core_roles = cores.rows.selectExpr("x", "y", "cell", "'core' AS role")
    border_candidates = core_neighbours.selectExpr(
        "x", "y", "other_cell AS cell", "'border' AS role"
    )
    roles = (
        clusters.join(core_roles.unionByName(border_candidates), "cell")
        .groupBy("x", "y")
        .agg(
            expr("max_by(role, role = 'core') AS role"),
            expr("min(cluster_id) AS cluster_id"),
        )
    )
    return (
        Lookup.of(roles)
        .join(points, ["x", "y"], "left")
        .select(key, "role", "cluster_id")
        .fillna({"role": "noise"})
    )
