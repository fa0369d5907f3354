"""Driving-pattern clusters: the k-means laws on built points and on the sample tables."""

from __future__ import annotations

import os
import warnings
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from evpulse.config import CLUSTERS
from evpulse.operators import clustering
from evpulse.plans import profiles

FEATURES = CLUSTERS.features


def _points(spark, rows):
    return spark.createDataFrame(rows, ["vehicle_id", *FEATURES])


def test_well_separated_groups_are_recovered(spark):
    rng = np.random.default_rng(3)
    centres = [0.05, 0.35, 0.65, 0.95]
    rows, truth = [], {}
    for g, c in enumerate(centres):
        for i in range(12):
            vid = f"EV-{g}-{i:02d}"
            rows.append((vid, *[float(c + rng.normal(0, 0.01)) for _ in FEATURES]))
            truth[vid] = g
    got = {r["vehicle_id"]: r["cluster"] for r in clustering.vehicle_clusters(_points(spark, rows)).collect()}
    # Groups are numbered by centre, so the lowest group is cluster 0 and so on.
    assert got == truth


def test_warns_when_stopped_before_it_settled(spark):
    random = np.random.default_rng(5)
    points = _points(spark, [(f"EV-{i}", *map(float, random.random(len(FEATURES)))) for i in range(300)])
    with pytest.warns(UserWarning, match="max_iter"):
        clustering.vehicle_clusters(points, replace(CLUSTERS, max_iter=1, restarts=1))
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        clustering.vehicle_clusters(points, replace(CLUSTERS, restarts=1))


def test_one_vehicle_is_cluster_zero(spark):
    got = clustering.vehicle_clusters(_points(spark, [("EV-1", *[0.5] * len(FEATURES))])).collect()
    assert [(r["vehicle_id"], r["cluster"], r["distance"]) for r in got] == [("EV-1", 0, 0.0)]


def test_fewer_vehicles_than_k(spark):
    rows = [("EV-1", *[0.0] * len(FEATURES)), ("EV-2", *[1.0] * len(FEATURES)), ("EV-3", *[1.0] * len(FEATURES))]
    got = {r["vehicle_id"]: r["cluster"] for r in clustering.vehicle_clusters(_points(spark, rows)).collect()}
    assert got["EV-2"] == got["EV-3"] != got["EV-1"]
    assert set(got.values()) <= {0, 1, 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_laws_on_tables(spark, data_dir, folder):
    scaled = profiles.scaled_features(spark, os.path.join(data_dir, folder)).persist()
    clusters = clustering.vehicle_clusters(scaled).persist()
    n = scaled.count()
    distinct_points = scaled.select(*FEATURES).distinct().count()
    k = min(CLUSTERS.k, n)
    assert clusters.count() == n
    assert clusters.select("vehicle_id").distinct().count() == n
    # Every vehicle is at least as near its own centre (the mean of its members) as to any other.
    assert clustering.nearest_centre_violations(scaled, clusters).count() == 0
    centres = clustering.cluster_centers(scaled, clusters).orderBy("cluster").collect()
    if distinct_points >= k:
        assert [r["cluster"] for r in centres] == list(range(k))
    # Cluster numbers follow the centres compared coordinate by coordinate.
    keys = [tuple(r[c] for c in FEATURES) for r in centres]
    assert keys == sorted(keys)
    joined = scaled.join(clusters, "vehicle_id")
    own = [(F.col(c) - F.col(f"m_{c}")) ** 2 for c in FEATURES]
    means = joined.groupBy("cluster").agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES])
    check = joined.join(means, "cluster").select(
        (F.abs(F.sqrt(sum(own, F.lit(0.0))) - F.col("distance")) < 1e-9).alias("ok"))
    assert check.where(~F.col("ok")).count() == 0
