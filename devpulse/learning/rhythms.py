"""K-means clustering of actors by their hourly activity profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from devpulse.functions.columns import all_not_null, evaluate_once
from devpulse.functions.dates import HOURS_PER_DAY, utc_hour
from devpulse.session import map_concurrently
from devpulse.sources.schemas import INT, LONG, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import MaterializedResult, cached

_PROFILES_PER_TASK = 50_000
# A run converges when no centroid moves more than the tolerance. MLlib also requires an iteration
# limit, which is set high enough never to be reached.
_TOLERANCE, _NO_ITERATION_LIMIT = 1e-3, 2**31 - 1


def get_centroid_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the cluster centroids."""
    schema = build_schema(cluster=INT, n_actors=LONG, centre=ArrayType(DoubleType()))
    return Table(
        spark, path, schema, description="The mean hourly profile of each cluster."
    )


def build_hourly_profiles(events: DataFrame, min_instants: int) -> DataFrame:
    """Return actor_id, n_instants and `profile`, the share of distinct timestamps per UTC hour."""
    timestamps = events.filter(all_not_null("actor_id", "created_at")).select(
        "actor_id", "created_at"
    )
    shares = (
        count_if(col("hour") == hour) / count("*") for hour in range(HOURS_PER_DAY)
    )
    return (
        timestamps.distinct()
        .withColumn("hour", utc_hour("created_at"))
        .groupBy("actor_id")
        .agg(count("*").alias("n_instants"), array(*shares).alias("profile"))
        .filter(col("n_instants") >= min_instants)
    )


def cluster_rhythms(
    events: DataFrame,
    centroid_table: Table,
    k: int = 6,
    min_instants: int = 20,
    n_init: int = 3,
) -> DataFrame:
    """Return each actor's `cluster` and `distance` to its centroid, and write the centroid table.

    Produces `k` clusters, or one per distinct profile if there are fewer than `k`.
    """
    if k < 2 or n_init < 1:
        raise ValueError("Clustering needs at least two clusters and one start")
    profiles = MaterializedResult(build_hourly_profiles(events, min_instants))
    centroids = (
        _fit_best_centroids(profiles, k, n_init)
        if profiles.count
        else [[0.0] * HOURS_PER_DAY]
    )
    assigned = _assign_clusters(
        profiles.rows, _reseed_empty_clusters(profiles.rows, centroids, k)
    )

    # Decimal sums are exact, so the centroids do not depend on row order.
    shares = (
        col("profile")[hour].cast("decimal(17, 16)") for hour in range(HOURS_PER_DAY)
    )
    mean = array(*(F.sum(share).cast("double") / count("*") for share in shares))
    clusters = assigned.groupBy("cluster")
    centroid_table.overwrite(
        clusters.agg(count("*").alias("n_actors"), mean.alias("centre"))
    )
    distance = sqrt(_squared_distance(col("centre"))).alias("distance")
    with_centroids = assigned.join(centroid_table.read(), "cluster")
    return with_centroids.select("actor_id", "n_instants", "cluster", distance)


def _fit_best_centroids(
    profiles: MaterializedResult, k: int, n_init: int
) -> list[list[float]]:
    """Run k-means `n_init` times and return the lowest-cost run's centroids, sorted by peak hour.

    MLlib samples initial centroids per partition, so rows are partitioned and sorted
    deterministically first.
    """
    n_partitions = 1 + profiles.count // _PROFILES_PER_TASK
    partitioned = profiles.rows.repartition(
        n_partitions, "actor_id"
    ).sortWithinPartitions("actor_id")
    estimators = [
        KMeans(k=k, seed=n, tol=_TOLERANCE, maxIter=_NO_ITERATION_LIMIT)
        for n in range(n_init)
    ]
    with cached(
        partitioned.select(array_to_vector("profile").alias("features"))
    ) as features:
        models = map_concurrently(
            features.sparkSession, lambda kmeans: kmeans.fit(features), estimators
        )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    centroids = sorted(
        best_model.clusterCenters(), key=lambda centroid: centroid.argmax()
    )
    return [centroid.round(12).tolist() for centroid in centroids]


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Reseed empty clusters one at a time with the profile farthest from its centroid.

    Only clusters with multiple distinct profiles supply candidates.
    """
    farthest = F.max(struct("squared_distance", "profile")).alias("outermost")
    is_mixed = (F.min("profile") != F.max("profile")).alias("is_mixed")
    while True:
        clusters = (
            _assign_clusters(profiles, centroids)
            .groupBy("cluster")
            .agg(farthest, is_mixed)
            .collect()
        )
        centroids = [
            centroids[i] for i in sorted(c.cluster for c in clusters)
        ] or centroids
        candidates = [cluster.outermost for cluster in clusters if cluster.is_mixed]
        if len(centroids) == k or not candidates:
            return centroids
        centroids.append(max(candidates).profile)


def _assign_clusters(
    profiles: DataFrame, centroids: Sequence[list[float]]
) -> DataFrame:
    distances = transform(array(*map(lit, centroids)), _squared_distance)
    nearest = array_position("distances", array_min("distances")) - 1
    return (
        profiles.withColumn("distances", evaluate_once(distances))
        .withColumn("cluster", nearest.cast("int"))
        .withColumn("squared_distance", array_min("distances"))
    )


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centre, lambda share, mean: (share - mean) * (share - mean)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
