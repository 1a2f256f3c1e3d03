"""Centroid clustering of whole-number vectors with lookup tables.

Squared differences are tabulated for each dimension, occurring value and
centroid.  The distance of a vector is then a sum of table entries: no arithmetic
on whole vectors, and exact results.  Each worker tabulates the values of the batch
in hand, so tables stay small whatever the range of the data.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.storage import stored
from sublife.llm.vectors import matrix, whole_numbers, whole_vectors, within_range

LENGTH, SCALE = 64, 64


def first_centroids(points: DataFrame, k: int, seed: int = 1) -> np.ndarray:
    """``k`` points in the order of a hash of seed and vec_id; fewer if there are fewer points."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["point"] for r in points.orderBy(order, "point").select("point").limit(k).collect()], np.int64)


def improved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of the points nearest to each centroid; a centroid without points stays."""
    def sums(batches):
        for batch in batches:
            values = matrix(batch.column("point"), np.int64)
            nearest, _ = assign(values, centroids)
            found, which = np.unique(nearest, return_inverse=True)
            totals = np.zeros((len(found), centroids.shape[1]), np.int64)
            np.add.at(totals, which, values)
            places = np.arange(centroids.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found, len(places)).astype(np.int32)), pa.array(np.tile(places, len(found))),
                 pa.array(np.repeat(np.bincount(which, minlength=len(found)), len(places))), pa.array(totals.ravel())],
                ["cluster", "place", "n", "total"])

    means = (points.select("point").mapInArrow(sums, "cluster int, place int, n long, total long")
             .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow())
    cluster, place, n, total = (means.column(c).to_numpy() for c in means.column_names)
    moved = centroids.copy()
    moved[cluster, place] = total // n
    return moved


def assign(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point: the nearest centroid, the first one on ties, and the squared distance."""
    distances = np.zeros((len(points), len(centroids)), np.int64)
    for column, centres in zip(points.T, centroids.T, strict=True):
        values, place = np.unique(column, return_inverse=True)
        table = (values[:, None] - centres) ** 2
        distances += table[place]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(points)), nearest]


def clustered(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every row of ``points`` (vec_id, point array<long>)."""
    def place(batches):
        for batch in batches:
            if len(batch):
                nearest, distance = assign(matrix(batch.column("point"), np.int64), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])
    return points.select("vec_id", "point").mapInArrow(place, "vec_id long, cluster int, distance long")


def embedding_clusters(spark: SparkSession, root: str, k: int = 16, rounds: int = 3) -> DataFrame:
    """Cluster of every vector of ``embeddings`` after so many rounds, with the inertia of its cluster and of all.

    Takes vectors of 64 components in steps of 1/64; those with null, infinite or
    far too large (2**21) components are left out.  Repeated rows count as often as
    they occur.  ``centroid_sha256`` identifies the cluster's final centroid.
    """
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), LENGTH)
    points = stored(vectors.where(within_range(F.col("embedding"), SCALE))
                    .select("vec_id", whole_numbers(F.col("embedding"), SCALE).alias("point")), "points")
    centroids = first_centroids(points, k)
    for _ in range(rounds if len(centroids) else 0):
        centroids = improved(points, centroids)
    found = clustered(points, centroids)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
