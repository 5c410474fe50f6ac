"""K-means clustering of harvest shapes into compact work areas."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.plans.mapping.proximity import read_harvest_points
from landloom.workspace import materialize

AREA_COUNT = 24

# Maximum distance between a cluster centre and the mean of its points at convergence.
CONVERGENCE_TOLERANCE_M = 500.0

Centre = tuple[float, float]


def assign_areas(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the ``area_id`` (1-based), ``centre_x``, ``centre_y`` and ``squared_m2`` of each point's nearest centre."""
    xs, ys = (
        f"CAST(array({', '.join(f'{centre[axis]}D' for centre in centres)}) AS array<double>)"
        for axis in (0, 1)
    )
    squared_distances = ", ".join(
        f"(x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D)" for x, y in centres
    )
    return (
        points.selectExpr(
            "*", f"CAST(array({squared_distances}) AS array<double>) AS _squares"
        )
        .selectExpr(
            "*",
            "array_min(_squares) AS squared_m2",
            "int(array_position(_squares, array_min(_squares))) AS area_id",
        )
        .selectExpr(
            "*",
            f"element_at({xs}, area_id) AS centre_x",
            f"element_at({ys}, area_id) AS centre_y",
        )
        .drop("_squares")
    )


def fit_centres(points: DataFrame, count: int) -> list[Centre]:
    """Fit ``count`` distinct k-means centres to ``x``, ``y``, or one per distinct point if there are fewer.

    Spark's k-means may stop early or leave a cluster empty, so its centres are refined until they
    converge. Missing centres are reseeded at the points farthest from their assigned centres.
    """
    distinct_points = points.select("x", "y").distinct().limit(count + 1).collect()
    if len(distinct_points) <= count:
        return sorted(map(tuple, distinct_points))
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points
    )
    centres = [
        tuple(centre.tolist())
        for centre in KMeans(
            k=count, seed=1, maxIter=100, tol=CONVERGENCE_TOLERANCE_M / 10
        )
        .fit(features_df)
        .clusterCenters()
    ]
    while True:
        centres = sorted(set(centres))
        clusters = assign_areas(points, centres).groupBy("centre_x", "centre_y")
        cluster_stats = clusters.agg(
            expr("struct(avg(x), avg(y)) AS mean"),
            expr("max(struct(squared_m2, x, y)) AS worst"),
        ).collect()
        if len(cluster_stats) == count and all(
            math.dist(row[:2], row.mean) <= CONVERGENCE_TOLERANCE_M
            for row in cluster_stats
        ):
            return centres
        farthest_points = sorted((row.worst for row in cluster_stats), reverse=True)[
            : count - len(cluster_stats)
        ]
        centres = [tuple(row.mean) for row in cluster_stats] + [
            (point.x, point.y) for point in farthest_points
        ]


def cluster_work_areas(
    spark: SparkSession, data_dir: str, count: int = AREA_COUNT
) -> DataFrame:
    """Cluster harvest shapes into compact work areas for comparison with the existing district boundaries."""
    points = materialize(
        read_harvest_points(spark, data_dir).select("src_ord", "point.*")
    )
    return assign_areas(points, fit_centres(points, count)).drop("squared_m2")
