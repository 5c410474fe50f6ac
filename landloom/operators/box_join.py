"""Spatial joins of large layers on their bounding boxes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom.functions import shapes
from landloom.operators.lookup import Lookup, estimate_row_bytes
from landloom.workspace import materialize, materialize_with

# A cell with more rows than this is treated as skewed.
CROWD = 200

# Cell sizes are powers of this, in metres. A box's own level is the finest at which it spans at
# most two cell widths, so it covers few cells there and fewer at coarser levels, regardless of its size.
_LEVEL_STEP = 8.0
_OWN_CELLS, _COARSER_CELLS = 9, 4
_HALF_EXTENT = (
    "greatest(box.max_x / 2D - box.min_x / 2D, box.max_y / 2D - box.min_y / 2D, 1D)"
)
_OWN_LEVEL = f"int(ceil(log({_LEVEL_STEP}D, {_HALF_EXTENT})))"
_CELL_KEYS = ["_level", "_column", "_row"]
_SALTED_CELL_KEYS = [*_CELL_KEYS, "_lane"]


class BoxLayer:
    """A materialized DataFrame with a non-null ``box`` column, plus its estimated size and occupied grid levels."""

    def __init__(self, rows: DataFrame):
        aggs = {
            "levels": f"collect_set({_OWN_LEVEL})",
            "size_bytes": f"coalesce(sum({estimate_row_bytes(rows)}), 0L)",
        }
        self.rows, metrics = materialize_with(rows, **aggs)
        self.size_bytes = metrics["size_bytes"]
        self.levels = sorted(metrics["levels"])


def _step(coordinate: str) -> str:
    return f"floor({coordinate} / pow({_LEVEL_STEP}D, _level))"


def _explode_to_cells(rows: DataFrame, side: str, other: BoxLayer) -> DataFrame:
    """Explode each row into the grid cells it covers, at its own level and at the other layer's coarser levels.

    ``_host`` names the side whose own level is used, so two rows that were both promoted to a coarser
    level never match there. Boxes of equal level match with side 'a' as ``_host``.
    """
    other_side, comparison = {"a": ("b", ">"), "b": ("a", ">=")}[side]
    other_levels = f"CAST(array({', '.join(map(str, other.levels))}) AS array<int>)"
    probe_levels = f"filter({other_levels}, _to -> _to {comparison} {_OWN_LEVEL})"
    assignments = f"""array_append(transform({probe_levels}, _to -> named_struct('_host', '{other_side}', '_level', _to)),
        named_struct('_host', '{side}', '_level', {_OWN_LEVEL}))"""
    return (
        rows.selectExpr(f"struct(*) AS {side}", f"inline({assignments})")
        .selectExpr(
            "*",
            f"explode(sequence({_step(f'{side}.box.min_x')}, {_step(f'{side}.box.max_x')})) AS _column",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_step(f'{side}.box.min_y')}, {_step(f'{side}.box.max_y')})) AS _row",
        )
    )


def _estimate_exploded_bytes(layer: BoxLayer, other: BoxLayer) -> int:
    return (2 * _OWN_CELLS + _COARSER_CELLS * len(other.levels)) * layer.size_bytes


def _join_cells(
    a_cells: DataFrame, b_cells: Lookup, join_keys: list[str], where: str
) -> DataFrame:
    is_reference_cell = f"""_column = {_step("greatest(a.box.min_x, b.box.min_x)")}
        AND _row = {_step("greatest(a.box.min_y, b.box.min_y)")}"""
    condition = f"{shapes.bboxes_intersect('a.box', 'b.box')} AND {is_reference_cell} AND ({where})"
    return b_cells.join(a_cells, join_keys, where=condition)


def box_join(a: BoxLayer, b: BoxLayer, where: str = "true") -> DataFrame:
    """Join rows whose boxes intersect and that satisfy ``where``, returning each pair once as structs ``a`` and ``b``.

    Two boxes are compared at the grid level of the larger one, so cell size tracks feature size:
    small features don't pile up in one cell, and a very large feature isn't replicated to thousands.
    A pair is emitted only in the cell containing the lower-left corner of its intersection, which
    avoids a deduplication pass. ``b`` should be the smaller layer.
    """
    b_cells = Lookup(_explode_to_cells(b.rows, "b", a), _estimate_exploded_bytes(b, a))
    return _join_cells(
        _explode_to_cells(a.rows, "a", b), b_cells, ["_host", *_CELL_KEYS], where
    ).select("a", "b")


class SelfJoinResult(NamedTuple):
    """Result of :func:`box_self_join`: matched ``pairs``, and ``followers`` mapping each ``a`` to its leader ``b``."""

    pairs: DataFrame
    followers: DataFrame


def _salt_cells(
    rows: DataFrame, cells: DataFrame, key: str, is_follower: Callable[[str, str], str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Salt skewed cells so followers don't join to each other. Return the probe side, build side and followers."""
    cell_stats = cells.groupBy(*_CELL_KEYS).agg(
        expr("count(*) AS _crowd"), expr(f"min(a.{key}) AS {key}")
    )
    skewed_cells = Lookup.of(cell_stats.where(f"_crowd > {CROWD}").drop("_crowd"))
    if not skewed_cells.size_bytes:
        probe_df = cells.selectExpr("*", "false AS _lane")
        return (
            probe_df,
            probe_df.where("_host = 'a'"),
            cells.where("false").selectExpr("a", "a AS b"),
        )

    leaders = Lookup.of(
        skewed_cells.join(rows.selectExpr(key, "struct(*) AS leader"), key).drop(key)
    )
    leader_expr = f"IF(leader IS NOT NULL AND ({is_follower('a', 'leader')}), leader, NULL) AS leader"
    cells = materialize(
        leaders.join(cells, _CELL_KEYS, "left").selectExpr(
            *cells.columns, "leader IS NOT NULL AS _crowded", leader_expr
        )
    )
    # Build-side followers get a separate salt value, which only non-followers on the probe side are replicated to.
    salts = "IF(_crowded AND leader IS NULL, array(false, true), array(false))"
    probe_df = cells.selectExpr("a", "_host", *_CELL_KEYS, f"explode({salts}) AS _lane")
    build_df = cells.where("_host = 'a'").selectExpr(
        "a", *_CELL_KEYS, "leader IS NOT NULL AS _lane"
    )
    return (
        probe_df,
        build_df,
        cells.where("leader IS NOT NULL").selectExpr("a", "leader AS b"),
    )


def box_self_join(
    layer: BoxLayer,
    key: str,
    where: str,
    is_follower: Callable[[str, str], str],
    bulky: tuple[str, ...] = (),
) -> SelfJoinResult:
    """Self-join a layer as in :func:`box_join`, avoiding a quadratic number of pairs for co-located features.

    Each pair is returned once, in either order, so ``where`` must be symmetric. Self-pairs are included.

    In a skewed cell, the row with the lowest unique ``key`` is the leader. Rows that satisfy the SQL
    predicate ``is_follower(row, leader)`` are never paired with each other in that cell, so the caller
    must not depend on those pairs.

    ``bulky`` lists large columns that neither predicate references. The join first runs without them,
    then they are joined back only for the cells where a row has a match. ``followers`` omits them.
    """

    def join_pairs(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
        lookup = Lookup(
            build_df.selectExpr("a AS b", *_SALTED_CELL_KEYS),
            _estimate_exploded_bytes(layer, layer),
        )
        # Rows at the same level match in both directions, so keep only one ordering.
        return _join_cells(
            probe_df,
            lookup,
            _SALTED_CELL_KEYS,
            f"(_host = 'b' OR a.{key} <= b.{key}) AND ({where})",
        )

    rows = materialize(layer.rows.drop(*bulky)) if bulky else layer.rows
    probe_df, build_df, followers = _salt_cells(
        rows, _explode_to_cells(rows, "a", layer), key, is_follower
    )
    if bulky:
        unpivot_expr = f"stack(2, a.{key}, _host, false, b.{key}, 'a', true) AS ({key}, _host, _hosting)"
        # Materialize first so that no task holds both the join's sort buffer and the hash table for distinct().
        matches = materialize(
            join_pairs(probe_df, build_df).selectExpr(unpivot_expr, *_SALTED_CELL_KEYS)
        ).distinct()
        full_rows = materialize(
            matches.join(
                layer.rows.selectExpr(key, "struct(*) AS a").hint("merge"), key
            )
        )
        probe_df, build_df = full_rows.where("NOT _hosting"), full_rows.where(
            "_hosting"
        )
    return SelfJoinResult(join_pairs(probe_df, build_df).select("a", "b"), followers)
