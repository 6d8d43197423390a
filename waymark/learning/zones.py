"""Cluster sites into compact geographic zones."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.columns import conform_to_schema
from waymark.runtime import concurrently, materialize_with_metrics
from waymark.schemas import INT, LONG, DOUBLE, struct_of

SITE_ZONE_SCHEMA = struct_of(
    site_id=LONG, zone=INT, centre_latitude=DOUBLE, centre_longitude=DOUBLE
)


def _fit_centroids(
    sites: DataFrame, k: int, restarts: int
) -> list[tuple[float, float]]:
    """Return the centroids of the lowest-cost k-means run. A single run can merge two regions into one cluster."""
    weighted = sites.groupBy("latitude", "longitude").agg(
        F.count("*").cast("double").alias("weight")
    )
    positions, metrics = materialize_with_metrics(weighted, n_positions=F.count("*"))
    if metrics["n_positions"] <= k:
        return sorted((row.latitude, row.longitude) for row in positions.take(k))
    points = positions.select(
        array_to_vector(F.array("latitude", "longitude")).alias("features"), "weight"
    )
    runs = {
        str(seed): partial(KMeans(k=k, weightCol="weight", seed=seed).fit, points)
        for seed in range(restarts)
    }
    best_model = min(
        concurrently(sites.sparkSession, runs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())


def assign_tourist_zones(sites: DataFrame, k: int = 20, restarts: int = 4) -> DataFrame:
    """Assign each geolocated site to the nearest of ``k`` fitted centroids, by Euclidean distance in degrees.

    Zones are numbered from south to north.
    """
    centroids = _fit_centroids(sites, k, restarts)
    if not centroids:
        return conform_to_schema(sites, SITE_ZONE_SCHEMA)
    candidates = [
        F.struct(
            (
                F.pow(F.col("latitude") - latitude, 2)
                + F.pow(F.col("longitude") - longitude, 2)
            ).alias("distance"),
            F.lit(zone).alias("zone"),
            F.lit(latitude).alias("centre_latitude"),
            F.lit(longitude).alias("centre_longitude"),
        )
        for zone, (latitude, longitude) in enumerate(centroids)
    ]
    nearest = sites.select(
        "site_id", F.array_min(F.array(*candidates)).alias("nearest")
    )
    return nearest.select("site_id", "nearest.*").select(*SITE_ZONE_SCHEMA.names)
