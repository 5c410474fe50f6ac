"""Douglas-Peucker simplification, vectorized over all paths in an Arrow batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from landloom.functions import shapes

_MIN_RING_POINTS = 4


def _douglas_peucker_mask(
    x: np.ndarray,
    y: np.ndarray,
    offsets: np.ndarray,
    min_points: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of vertices to keep. Path ``i`` starts at ``offsets[i]`` and keeps at least ``min_points[i]``.

    Each iteration splits all active spans at their farthest vertex.
    """
    keep_mask = np.zeros(len(x), dtype=bool)
    start = offsets[:-1]
    end = offsets[1:] - 1
    path_idx = np.arange(len(min_points))
    keep_mask[start] = keep_mask[end] = True
    points_needed = min_points - 2
    while (has_interior := end - start > 1).any():
        start = start[has_interior]
        end = end[has_interior]
        path_idx = path_idx[has_interior]
        interior_counts = end - start - 1
        span_offsets = np.cumsum(interior_counts) - interior_counts
        span_idx = np.repeat(np.arange(len(start)), interior_counts)
        vertex_idx = np.arange(len(span_idx)) + (start + 1 - span_offsets)[span_idx]
        dx = (x[end] - x[start])[span_idx]
        dy = (y[end] - y[start])[span_idx]
        px = x[vertex_idx] - x[start][span_idx]
        py = y[vertex_idx] - y[start][span_idx]
        length_squared = dx * dx + dy * dy
        fraction = np.clip(
            (px * dx + py * dy) / np.where(length_squared > 0, length_squared, 1), 0, 1
        )
        distance = np.nan_to_num(
            np.hypot(px - fraction * dx, py - fraction * dy), nan=np.inf
        )
        max_distance = np.maximum.reduceat(distance, span_offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[span_idx], vertex_idx, len(x)),
            span_offsets,
        )

        split_mask = max_distance > tolerance
        points_needed = points_needed - np.bincount(
            path_idx[split_mask], minlength=len(points_needed)
        )
        candidate_spans = np.flatnonzero(~split_mask & (points_needed[path_idx] > 0))
        paths_below_min, first_span = np.unique(
            path_idx[candidate_spans], return_index=True
        )
        split_mask[candidate_spans[first_span]] = True
        points_needed[paths_below_min] -= 1

        keep_mask[farthest[split_mask]] = True
        start = np.concatenate([start[split_mask], farthest[split_mask]])
        end = np.concatenate([farthest[split_mask], end[split_mask]])
        path_idx = np.tile(path_idx[split_mask], 2)
    return keep_mask


def _zero_based_offsets(list_array: pa.ListArray) -> np.ndarray:
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def simplify_members(shape: str, tolerance_m: float) -> Column:
    """Simplify a non-empty shape's members using Douglas-Peucker with a tolerance of ``tolerance_m``.

    Path endpoints are preserved, and each ring keeps at least four points.
    """

    def simplify_batch(members: pa.Array, is_polygon: pa.Array) -> pa.Array:
        rings = members.flatten()
        paths = rings.flatten()
        xs, ys = paths.flatten()
        x = xs.flatten().to_numpy()
        y = ys.flatten().to_numpy()
        offsets = _zero_based_offsets(xs)
        paths_per_shape = np.diff(
            _zero_based_offsets(rings)[_zero_based_offsets(members)]
        )
        min_points = np.repeat(
            np.where(is_polygon.to_numpy(zero_copy_only=False), _MIN_RING_POINTS, 0),
            paths_per_shape,
        )
        keep_mask = _douglas_peucker_mask(x, y, offsets, min_points, tolerance_m)
        simplified_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[
            offsets
        ].astype(np.int32)
        simplified_paths = pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(simplified_offsets, coords[keep_mask])
                for coords in (x, y)
            ],
            ["x", "y"],
        )
        return pa.ListArray.from_arrays(
            _zero_based_offsets(members),
            pa.ListArray.from_arrays(_zero_based_offsets(rings), simplified_paths),
        )

    return arrow_udf(simplify_batch, shapes.MEMBERS_TYPE)(
        f"{shape}.members", expr(shapes.is_polygon(shape))
    )
