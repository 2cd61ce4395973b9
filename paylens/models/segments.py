"""Cluster districts by ticket size, payment intensity and engagement for offer targeting.

Segments come from k-means on standardised log features. Lloyd's algorithm is implemented as one
aggregation per iteration instead of using MLlib, because it must be initialised from equal-sized
ticket size buckets. That initialisation is independent of partitioning, and the result can only
improve on it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from paylens.functions.arithmetic import ratio
from paylens.operators.places import identified
from paylens.operators.ranking import ntile, rank_all
from paylens.operators.totals import union_by_name, sum_by
from paylens.runtime import pin
from paylens.schema import DISTRICT
from paylens.sources.warehouse import Source, read_tables

Point = tuple[float, ...]

FEATURES = {
    "avg_ticket": ("txn_amount", "txn_count"),
    "txn_per_user": ("txn_count", "registered_users"),
    "opens_per_user": ("app_opens", "registered_users"),
}
_Z_SCORE_COLUMNS = tuple(f"z_{feature}" for feature in FEATURES)
_CENTROID_EXPR = (
    f"array({', '.join(f'avg({z_col})' for z_col in _Z_SCORE_COLUMNS)}) AS mean"
)

# Stop when at most this fraction of districts would be reassigned to another segment.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_PASSES = 100
# Round means to this many decimals to mask floating-point differences from summation order.
_DECIMALS = 10


def district_segments(
    spark: SparkSession, source: Source, segments: int = 4
) -> DataFrame:
    """Return each active district's features and ``segment``, numbered by ascending ticket size."""
    measures = ("txn_amount", "txn_count", "registered_users", "app_opens")
    facts = identified(
        union_by_name(read_tables(spark, source, "map_transaction", "map_user"))
    )
    features = pin(
        sum_by(facts, DISTRICT, *measures)
        .filter(" AND ".join(f"{measure} > 0" for measure in measures))
        .select(
            *DISTRICT,
            *(ratio(*operands).alias(name) for name, operands in FEATURES.items()),
        )
        .selectExpr("*", *(f"ln({name}) AS log_{name}" for name in FEATURES))
    )
    points = _with_z_scores(features)
    centroids, means = _fit_kmeans(points, segments)
    if not centroids:
        return points.selectExpr(*DISTRICT, *FEATURES, "int(NULL) AS segment")
    segment_ids = lit([sorted(means).index(mean) + 1 for mean in means])
    return _with_nearest_centroid(points, centroids, "cluster").select(
        *DISTRICT, *FEATURES, get(segment_ids, "cluster").alias("segment")
    )


def _with_z_scores(features: DataFrame) -> DataFrame:
    """Add the z-score of each log feature, or 0 if the feature has zero variance."""
    feature_stats = features.selectExpr(
        *(f"array(avg(log_{name}), stddev_pop(log_{name}))" for name in FEATURES)
    ).first()
    z_exprs = []
    for name, z_col, stats in zip(FEATURES, _Z_SCORE_COLUMNS, feature_stats):
        mean, stddev = (round(stat or 0, _DECIMALS) for stat in stats)
        z_expr = f"(log_{name} - {mean}D) / {stddev}D" if stddev else "0D"
        z_exprs.append(f"{z_expr} AS {z_col}")
    return features.selectExpr("*", *z_exprs)


def _fit_kmeans(points: DataFrame, k: int) -> tuple[list[Point], list[Point]]:
    """Return the centroids used for the final assignment and the resulting cluster means."""
    ranked = rank_all(
        points.withColumn("cheapness", -col("avg_ticket")), "cheapness", DISTRICT
    )
    centroids = _get_centroids(
        sorted(ranked.groupBy(ntile(k)).agg(expr(_CENTROID_EXPR)).collect())
    )
    if not centroids:
        return [], []
    prev_centroids: list[Point] = []
    for _ in range(_MAX_PASSES):
        clusters = _assign_clusters(points, centroids, prev_centroids or centroids)
        num_moved, num_points = (
            sum(row[name] for row in clusters) for name in ("moved", "size")
        )
        if prev_centroids and num_moved <= _CONVERGENCE_TOLERANCE * num_points:
            return prev_centroids, centroids
        means = _get_centroids(clusters)
        # Reseed an empty cluster with the point farthest from its nearest centroid.
        seeds = _find_farthest_point(points, means) if len(means) < k else []
        prev_centroids = centroids if len(means) == len(centroids) and not seeds else []
        centroids = means + seeds
    raise RuntimeError(f"The segments had not settled after {_MAX_PASSES} passes.")


def _assign_clusters(
    points: DataFrame, centroids: list[Point], prev_centroids: list[Point]
) -> list[Row]:
    """Assign points and return each non-empty cluster's mean, size and reassignment count."""
    assigned = _with_nearest_centroid(
        _with_nearest_centroid(points, prev_centroids, "was"), centroids, "cluster"
    )
    clusters = assigned.groupBy("cluster").agg(
        expr(_CENTROID_EXPR),
        expr("count(*) AS size"),
        expr("count_if(cluster != was) AS moved"),
    )
    return sorted(clusters.collect())


def _find_farthest_point(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Return the point farthest from its nearest centroid, or ``[]`` if all lie on a centroid."""
    farthest_expr = f"max(struct(array_min({_squared_distances_sql(centroids)}), {', '.join(_Z_SCORE_COLUMNS)}))"
    squared_distance, *point = points.selectExpr(farthest_expr).first()[0]
    return [tuple(point)] if math.sqrt(squared_distance) > 10 ** (1 - _DECIMALS) else []


def _get_centroids(clusters: list[Row]) -> list[Point]:
    return [
        tuple(round(value, _DECIMALS) for value in cluster.mean) for cluster in clusters
    ]


def _with_nearest_centroid(
    points: DataFrame, centroids: list[Point], output_col: str
) -> DataFrame:
    """Add the index of each point's nearest centroid, breaking ties by lowest index."""
    return points.selectExpr(
        "*", f"{_squared_distances_sql(centroids)} AS distances"
    ).selectExpr(
        "* EXCEPT (distances)",
        f"int(array_position(distances, array_min(distances)) - 1) {output_col}",
    )


def _squared_distances_sql(centroids: list[Point]) -> str:
    """Build a SQL array expression of a point's squared distances to ``centroids``."""
    distance_exprs = (
        " + ".join(
            f"pow({z_col} - {coord}D, 2)"
            for z_col, coord in zip(_Z_SCORE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"
