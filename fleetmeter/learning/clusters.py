"""K-means clustering of taxi work patterns by session length, long shifts and short breaks.

MLlib's k-means samples its initial centroids per partition, so its clusters depend on the input partitioning.
This implementation initializes from a histogram of the taxis' features, which is independent of partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.models.overworkers import read_workloads
from fleetmeter.operators.lineage import materialize

FEATURES = ("working_hours_per_session", "long_shift_pct", "short_break_pct")
NUM_CLUSTERS = 4

_SCALED_FEATURES = [f"{feature}_z" for feature in FEATURES]
# The histogram has four cells per standard deviation, clipped at four deviations: at most 33^3 cells in total.
_CELLS_PER_STDDEV = 4
_MAX_CELL_INDEX = 16
_NUM_INITIALIZATIONS = 20
_CONVERGENCE_TOLERANCE = 0.002
_EPSILON = 1e-9


def _standardize_features(taxis: DataFrame) -> DataFrame:
    feature_stats = taxis.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return taxis.withColumns(
        {
            scaled_name: (
                (F.col(feature) - mean) / stddev
                if stddev and stddev > _EPSILON
                else F.lit(0.0)
            )
            for scaled_name, feature, (mean, stddev) in zip(
                _SCALED_FEATURES, FEATURES, feature_stats
            )
        }
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means on the histogram cells from a single k-means++ initialization."""
    centroids = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
    while len(centroids) < min(num_clusters, len(cells)):
        sampling_weights = weights * _squared_distances(cells, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    while True:
        labels = _squared_distances(cells, centroids).argmin(axis=1)
        means = np.array(
            [
                np.average(cells[labels == label], 0, weights[labels == label])
                for label in np.unique(labels)
            ]
        )
        if means.shape == centroids.shape and np.allclose(means, centroids):
            return means
        centroids = means


def _initialize_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means runs on the histogram, or the origin for empty input."""
    cell_indices = [
        F.greatest(
            F.lit(-_MAX_CELL_INDEX),
            F.least(F.lit(_MAX_CELL_INDEX), F.rint(F.col(name) * _CELLS_PER_STDDEV)),
        )
        for name in _SCALED_FEATURES
    ]
    histogram = np.array(
        sorted(
            points.groupBy(*cell_indices)
            .agg(F.count("*"), *map(F.avg, _SCALED_FEATURES))
            .collect()
        )
    )
    if not len(histogram):
        return np.zeros((1, len(_SCALED_FEATURES)))
    weights = histogram[:, len(_SCALED_FEATURES)]
    cells = histogram[:, len(_SCALED_FEATURES) + 1 :]
    rng = np.random.default_rng(seed)
    best_centroids = min(
        (
            _cluster_cells(cells, weights, num_clusters, rng)
            for _ in range(_NUM_INITIALIZATIONS)
        ),
        key=lambda centroids: round(
            np.average(
                _squared_distances(cells, centroids).min(axis=1), weights=weights
            ),
            9,
        ),
    )
    return best_centroids[np.lexsort(best_centroids.round(9).T[::-1])]


def _centroid_distances(centroids: np.ndarray) -> Column:
    def euclidean_distance(centroid: np.ndarray) -> Column:
        return F.sqrt(
            sum(
                (F.col(name) - float(value)) ** 2
                for name, value in zip(_SCALED_FEATURES, centroid)
            )
        )

    return F.array(*map(euclidean_distance, centroids))


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    distances = _centroid_distances(centroids)
    return points.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _find_farthest_point(
    points: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if every point coincides with a centroid."""
    distance, *point = points.agg(
        F.max(F.struct(F.array_min(_centroid_distances(centroids)), *_SCALED_FEATURES))
    ).first()[0]
    return point if distance > _EPSILON else None


def _refine_clusters(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> DataFrame:
    """Run Lloyd's algorithm on all points, adding each point's cluster and its distance to the cluster mean."""
    while True:
        assignments = _assign_clusters(points, centroids)
        cluster_rows = sorted(
            assignments.groupBy("cluster").agg(*map(F.avg, _SCALED_FEATURES)).collect()
        )
        means = np.array(cluster_rows)[:, 1:] if cluster_rows else centroids
        if 0 < len(cluster_rows) < num_clusters and (
            farthest_point := _find_farthest_point(points, means)
        ):
            centroids = np.vstack([means, farthest_point])
        elif (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max() < _CONVERGENCE_TOLERANCE
        ):
            return assignments.withColumn(
                "distance", _centroid_distances(means)[F.col("cluster")]
            )
        else:
            centroids = means


def work_pattern_clusters(
    workloads: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return the cluster and centroid distance, in standard deviations, for each taxi with known hours."""
    points = _standardize_features(
        materialize(workloads.select("taxi_id", *FEATURES).dropna())
    )
    return _refine_clusters(
        points, _initialize_centroids(points, num_clusters, seed), num_clusters
    ).drop(*_SCALED_FEATURES)


def run_work_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster taxis into four work patterns to help target welfare measures."""
    return work_pattern_clusters(read_workloads(spark, data_dir))
