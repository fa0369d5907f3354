"""Driving-pattern clusters: k-means (MLlib) on the scaled vehicle statistics."""

from __future__ import annotations

import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpulse.config import CLUSTERS, ClusterSettings


POINTS_PER_PARTITION = 200_000


def _distance(centre: list[float], features: tuple[str, ...]) -> Column:
    return F.sqrt(sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(features, centre)), F.lit(0.0)))


def vehicle_clusters(scaled: DataFrame, s: ClusterSettings = CLUSTERS) -> DataFrame:
    """Assign each vehicle to one of ``k = min(s.k, vehicles)`` clusters.

    The best of ``s.restarts`` k-means runs (lowest within-cluster sum of squares)
    wins. Cluster numbers are then ordered by centre, comparing coordinates in
    feature order, so they do not depend on the seed. ``distance`` is to the
    member mean of the cluster. Warns if the best run stopped at ``s.max_iter`` iterations.
    """
    feats = s.features
    points = scaled.select("vehicle_id", *feats).checkpoint()
    n = points.count()
    # k-means cannot place more centres than there are distinct points; with fewer
    # distinct points than k, each distinct point becomes its own cluster.
    k = min(s.k, n, points.select(*feats).distinct().limit(s.k).count())
    # One k-means iteration is a job per restart over this table; size its partitions to
    # the number of vehicles so that small fleets do not pay for empty tasks.
    points = points.repartition(max(1, -(-n // POINTS_PER_PARTITION)))
    if k <= 1:
        one = points.select("vehicle_id", *feats, F.lit(0).alias("cluster"))
    else:
        assembled = VectorAssembler(inputCols=list(feats), outputCol="_features").transform(points).persist()

        def fit(i: int):
            model = KMeans(k=k, seed=s.seed + i, maxIter=s.max_iter, tol=1e-9, featuresCol="_features",
                           predictionCol="_cluster", initMode="k-means||").fit(assembled)
            return model.summary.trainingCost, i, model

        # Restarts are independent small jobs over the per-vehicle table; submitting them
        # together lets the scheduler run them side by side. The lowest cost wins, ties by seed.
        with ThreadPoolExecutor(max_workers=min(s.restarts, 8)) as pool:
            fits = list(pool.map(fit, range(s.restarts)))
        assembled.unpersist()
        best = min(fits, key=lambda f: (f[0], f[1]))
        best = (best[0], best[2])
        model = best[1]
        if model.summary.numIter >= s.max_iter:
            warnings.warn(f"k-means stopped after {s.max_iter} iterations without settling; raise max_iter", stacklevel=2)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        order = sorted(range(len(centres)), key=lambda i: centres[i])
        renumber = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
        one = model.transform(assembled).select("vehicle_id", *feats, renumber[F.col("_cluster")].alias("cluster"))
    means = one.groupBy("cluster").agg(*[F.avg(c).alias(f"_m_{c}") for c in feats])
    out = one.join(F.broadcast(means), "cluster").select(
        "vehicle_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.sqrt(sum(((F.col(c) - F.col(f"_m_{c}")) ** 2 for c in feats), F.lit(0.0))).alias("distance"),
    )
    return out


def cluster_centers(scaled: DataFrame, clusters: DataFrame, s: ClusterSettings = CLUSTERS) -> DataFrame:
    """Mean of each scaled feature over a cluster's members, and the member count."""
    return (
        scaled.join(clusters.select("vehicle_id", "cluster"), "vehicle_id")
        .groupBy("cluster")
        .agg(*[F.avg(c).alias(c) for c in s.features], F.count("*").alias("vehicles"))
    )


def nearest_centre_violations(scaled: DataFrame, clusters: DataFrame, s: ClusterSettings = CLUSTERS) -> DataFrame:
    """Vehicles nearer another centre than their own (an empty result is the k-means law)."""
    centres = cluster_centers(scaled, clusters, s).orderBy("cluster").collect()
    joined = scaled.join(clusters, "vehicle_id")
    own = F.col("distance")
    nearer = [(_distance([r[c] for c in s.features], s.features) < own - 1e-9) for r in centres]
    return joined.where(F.greatest(*nearer) if len(nearer) > 1 else nearer[0]) if nearer else joined.limit(0)

