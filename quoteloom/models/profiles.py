"""Risk-return profiles of the currently scored assets, clustered with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.errors import ConvergenceError
from quoteloom.operators.scoring import IS_SCORED
from quoteloom.session import run_concurrently
from quoteloom.sources.lake import Lake, replace
from quoteloom.sources.scratch import materialize
from quoteloom.tables import BIGINT, DOUBLE, INT, Table

Point = tuple[float, ...]

PROFILE_FEATURES = {
    "return_z": "return_90d",
    "volatility_z": "volatility_30d",
    "drawdown_z": "drawdown_252d",
}

PROFILE_CENTRES = Table(
    "profile_centres",
    {"cluster": INT, "assets": BIGINT, **dict.fromkeys(PROFILE_FEATURES, DOUBLE)},
    key=("cluster",),
)
PROFILE_SCALING = Table(
    "profile_scaling",
    {
        f"{name}_{stat}": DOUBLE
        for name in PROFILE_FEATURES.values()
        for stat in ("mean", "deviation")
    },
)

_SEEDS = (1, 2, 3)
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_PASSES = 100


def fit_profiles(
    lake: Lake, current_features: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster the scored assets and save the model. Clusters are numbered by ascending volatility."""
    assets = materialize(
        current_features.filter(IS_SCORED).select("asset", *PROFILE_FEATURES.values())
    )
    scaling = assets.selectExpr(
        *(f"avg({name}) AS {name}_mean" for name in PROFILE_FEATURES.values()),
        *(
            f"if(min({x}) < max({x}), stddev_pop({x}), 0D) AS {x}_deviation"
            for x in PROFILE_FEATURES.values()
        ),
    )
    stats = scaling.first()

    def standardize(feature: str) -> Column:
        offset = F.col(feature) - stats[f"{feature}_mean"]
        return F.coalesce(
            F.try_divide(offset, F.lit(stats[f"{feature}_deviation"])), F.lit(0.0)
        )

    points = assets.select(
        "asset",
        *(standardize(feature).alias(z) for z, feature in PROFILE_FEATURES.items()),
    )
    clustered = _assign_clusters(
        points,
        _refine_centroids(
            points, _fit_initial_centroids(points, num_clusters), num_clusters
        ),
    )
    lake.publish(
        replace(PROFILE_CENTRES, _compute_centroids(clustered)),
        replace(PROFILE_SCALING, scaling),
    )
    return clustered


def _fit_initial_centroids(points: DataFrame, num_clusters: int) -> list[Point]:
    """Run k-means with several seeds and return the centroids with the lowest training cost."""
    if points.isEmpty():
        return [(0.0,) * len(PROFILE_FEATURES)]
    vectors = VectorAssembler(
        inputCols=list(PROFILE_FEATURES), outputCol="features"
    ).transform(points)
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=_MAX_PASSES) for seed in _SEEDS
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Run Lloyd iterations until the centroids converge, reseeding any empty cluster.

    k-means may return fewer clusters than requested. The point farthest from its centroid then
    seeds a new one, unless every point already coincides with a centroid.
    """
    for _ in range(_MAX_PASSES):
        centroids = sorted(centroids, key=lambda centroid: (centroid[1], centroid))
        clustered = _assign_clusters(points, centroids)
        means = _take_points(
            _compute_centroids(clustered).orderBy("cluster"), num_clusters
        )
        if len(means) < num_clusters:
            candidates = clustered.filter(F.col("distance") > _CONVERGENCE_TOLERANCE)
            means += _take_points(
                candidates.orderBy(F.desc("distance"), *PROFILE_FEATURES), 1
            )
        shifts = (
            abs(a - b) for old, new in zip(centroids, means) for a, b in zip(old, new)
        )
        if not means or (
            len(means) == len(centroids) and max(shifts) < _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = means
    raise ConvergenceError(f"the profile centres still move after {_MAX_PASSES} passes")


def _take_points(rows: DataFrame, count: int) -> list[Point]:
    return [tuple(row) for row in rows.select(*PROFILE_FEATURES).take(count)]


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    candidates = []
    for cluster, centroid in enumerate(centroids, start=1):
        squared_distance = " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(PROFILE_FEATURES, centroid)
        )
        candidates.append(
            f"struct(sqrt({squared_distance}) AS distance, {cluster} AS cluster)"
        )
    nearest = F.expr(f"array_min(array({', '.join(candidates)}))")
    return points.withColumns(
        {"cluster": nearest["cluster"], "distance": nearest["distance"]}
    )


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    means = (F.avg(name).alias(name) for name in PROFILE_FEATURES)
    return clustered.groupBy("cluster").agg(F.count("*").alias("assets"), *means)
