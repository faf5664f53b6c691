"""Cluster creators by performance with k-means, as an alternative to their assigned tiers.

The features are heavy-tailed and a single initialization often ends in a poor local optimum, so several
k-means++ initializations run in parallel on all creators, with one aggregation per step. The one with the
lowest cost is then refined until convergence. Unlike MLlib's initialization, this gives a result that does not
depend on how the rows are partitioned.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    get,
    lit,
    log,
    min_by,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from reachledger.functions.conditions import all_not_null
from reachledger.functions.numeric import is_finite, mean
from reachledger.schemas import CREATOR
from reachledger.workspace import work_table

FEATURES = (
    "engagement_rate",
    "view_reach_ratio",
    "watch_time_index",
    "cost_per_engagement",
)

_SCALED_FEATURES = tuple(f"standard_{name}" for name in FEATURES)
_NUM_INITS = 12
_INIT_ITERATIONS = 6
_MAX_ITERATIONS = 300
_MAX_REASSIGNED_FRACTION = 0.005
_DISTANCE_TOLERANCE = 1e-12

Centroids = list[tuple[float, ...]]


def _standardize_features(facts: DataFrame) -> tuple[DataFrame, int]:
    """Return the mean ``FEATURES`` per creator and platform with z-score columns added, and the row count."""
    means = (mean(name).alias(name) for name in FEATURES)
    profiles = (
        facts.filter(all_not_null("creator_handle")).groupBy(*CREATOR).agg(*means)
    )
    for name in FEATURES:
        profiles = profiles.filter(is_finite(name))
    profiles = work_table(profiles)
    stat_aggs = (
        struct(F.avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    count, *feature_stats = profiles.agg(F.count("*"), *stat_aggs).first()
    scaled_columns = {
        scaled_name: (col(name) - avg) / stddev if has_variance else lit(0.0)
        for scaled_name, name, (avg, stddev, has_variance) in zip(
            _SCALED_FEATURES, FEATURES, feature_stats
        )
    }
    return profiles.withColumns(scaled_columns), count


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(_SCALED_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _assign_clusters_per_init(
    points: DataFrame, centroids_by_init: list[Centroids]
) -> DataFrame:
    """Return one row per point and initialization, with the ``nearest`` centroid and squared ``distance`` to it."""
    centroid_arrays = from_json(
        lit(json.dumps(centroids_by_init)), "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
    )
    distance_exprs = (
        " + ".join(
            f"pow({feature} - get(centres, {cluster_id})[{index}], 2)"
            for index, feature in enumerate(_SCALED_FEATURES)
        )
        for cluster_id in range(max(1, *map(len, centroids_by_init)))
    )
    return (
        points.select("*", posexplode(centroid_arrays).alias("seeding", "centres"))
        .withColumn("distances", expr(f"array({', '.join(distance_exprs)})"))
        .withColumn("distance", array_min("distances"))
        .withColumn("nearest", expr("array_position(distances, distance)"))
    )


def _select_initial_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> Centroids:
    """Return the centroids of the initialization with the lowest cost over all points after a few iterations."""
    centroids_by_init: list[Centroids] = [[] for _ in range(_NUM_INITS)]
    for cluster_id in range(num_segments):
        # Weighted sampling: minimizing exponential draw / weight picks a point with probability proportional to its weight.
        exp_draw = -log(
            xxhash64(lit(seed), lit(cluster_id), "seeding", *CREATOR) / 2.0**64 + 0.5
        )
        weight = coalesce("distance", lit(1.0))
        candidates = _assign_clusters_per_init(points, centroids_by_init).filter(
            weight > _DISTANCE_TOLERANCE**2
        )
        for init_id, *point in (
            candidates.groupBy("seeding")
            .agg(*(min_by(x, exp_draw / weight) for x in _SCALED_FEATURES))
            .collect()
        ):
            centroids_by_init[init_id].append(tuple(point))
    for _ in range(_INIT_ITERATIONS):
        clusters = _assign_clusters_per_init(points, centroids_by_init).groupBy(
            "seeding", "nearest"
        )
        centroids_by_init = [[] for _ in range(_NUM_INITS)]
        costs = [0.0] * _NUM_INITS
        for init_id, _, cost, *centroid in sorted(
            clusters.agg(F.sum("distance"), *map(F.avg, _SCALED_FEATURES)).collect()
        ):
            centroids_by_init[init_id].append(tuple(centroid))
            costs[init_id] += cost
    return sorted(centroids_by_init[costs.index(min(costs))])


def _update_centroids(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[Centroids, int]:
    """Return the means of the non-empty segments and the number of points reassigned since ``prev_centroids``."""
    segment = _nearest_centroid(centroids)
    rows = sorted(
        points.groupBy(segment)
        .agg(
            count_if(segment != _nearest_centroid(prev_centroids)),
            *map(F.avg, _SCALED_FEATURES),
        )
        .collect()
    )
    return [tuple(row[2:]) for row in rows], sum(row[1] for row in rows)


def _find_farthest_point(points: DataFrame, centroids: Centroids) -> Centroids:
    """Return a list with the point farthest from its nearest centroid, or an empty list if all points lie on centroids."""
    distance = sqrt(array_min(_squared_distances(centroids)))
    farthest = points.filter(distance > _DISTANCE_TOLERANCE).orderBy(
        distance.desc(), *CREATOR
    )
    return [tuple(row) for row in farthest.select(*_SCALED_FEATURES).take(1)]


def _run_kmeans(
    points: DataFrame, centroids: Centroids, num_segments: int, may_move: int
) -> tuple[Centroids, Centroids]:
    """Iterate until at most ``may_move`` points would be reassigned, then return the centroids and segment means."""
    means, _ = _update_centroids(points, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        # A segment can become empty; reinitialize it with the farthest point.
        next_centroids = (
            sorted(means + _find_farthest_point(points, means))
            if len(means) < num_segments
            else means
        )
        next_means, num_reassigned = _update_centroids(
            points, next_centroids, centroids
        )
        if num_reassigned <= may_move and len(centroids) == len(means) == len(
            next_centroids
        ):
            return centroids, means
        centroids, means = next_centroids, next_means
    raise RuntimeError(f"The segments did not settle within {_MAX_ITERATIONS} passes")


def segment_creators(
    facts: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return the mean ``FEATURES``, assigned ``segment`` and ``centre_distance`` per creator and platform.

    ``centre_distance`` is the Euclidean distance to the segment mean, with each feature scaled to unit variance.
    """
    points, count = _standardize_features(facts)
    centroids = means = [(0.0,) * len(_SCALED_FEATURES)]
    if count:
        initial_centroids = _select_initial_centroids(points, num_segments, seed)
        centroids, means = _run_kmeans(
            points,
            initial_centroids,
            num_segments,
            may_move=int(count * _MAX_REASSIGNED_FRACTION),
        )
    return (
        points.withColumn("segment", _nearest_centroid(centroids))
        .withColumn("centre_distance", sqrt(get(_squared_distances(means), "segment")))
        .drop(*_SCALED_FEATURES)
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and its centroid in the original feature units."""
    centroid_aggs = (mean(name, 5).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(
        F.count("*").alias("creators"), *centroid_aggs
    )
