"""Clusters of vectors around integer centroids, found by an equal-average equal-variance search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole components up to this size keep every squared distance of up to 64 of them within a long.
LARGEST = 2 ** 28


def whole_vectors(vectors: DataFrame, dims: int = 64, scale: int = 64) -> DataFrame:
    """vec_id and the whole components floor(scale * x) of every usable row of ``vectors`` (vec_id, embedding).

    Usable vectors have exactly ``dims`` components, none of them null, infinite or NaN, and none
    whose whole value exceeds ``LARGEST``. Other columns are ignored, repeated rows stay.
    """
    usable = F.expr(f"size(embedding) = {dims} AND NOT exists(embedding, x -> x IS NULL OR isnan(x)"
                    f" OR abs(CAST(x AS DOUBLE)) > {LARGEST / scale})")
    return vectors.where("embedding IS NOT NULL").where(usable).select(
        "vec_id", F.expr(f"transform(embedding, x -> floor({scale} * CAST(x AS DOUBLE)))").alias("point"))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every point and the squared distance; the smaller number wins ties.

    A centroid is at least as far away as its mean and its deviation are. Every point meets the
    centroids outwards from its own mean: once the mean alone puts one too far away the rest are too,
    and the deviation rules out others. What remains is measured in whole numbers.
    """
    dims = points.shape[1]

    def moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = rows.mean(axis=1)
        return mean, np.sqrt(np.square(rows - mean[:, None]).sum(axis=1))

    (means, deviations), (centre_means, centre_deviations) = moments(points), moments(centroids)
    outwards = np.argsort(np.abs(means[:, None] - centre_means), axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), len(centroids))
    open_rows = np.arange(len(points))
    for step in range(len(centroids)):
        tried = outwards[open_rows, step]
        by_mean = dims * np.square(means[open_rows] - centre_means[tried])
        # Bounds are rounded, so they only count when they exceed the best distance clearly.
        slack = 1e-9 * (np.square(deviations[open_rows]) + np.square(centre_deviations[tried]) + by_mean) + 1e-6
        near = by_mean - slack <= best[open_rows]
        by_both = by_mean + np.square(deviations[open_rows] - centre_deviations[tried]) - slack
        measured = near & (by_both <= best[open_rows])
        rows, centres = open_rows[measured], tried[measured]
        distance = np.square(points[rows] - centroids[centres]).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (centres < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], centres[better]
        open_rows = open_rows[near]
    return found, best


def _points(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def assign(points: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """vec_id, cluster and squared distance of every row of ``points``, which ``whole_vectors`` made."""
    schema = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    centres = np.array(centroids, dtype=np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_points(batch, centres.shape[1]), centres)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                    ["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, schema) if centroids else points.where("false").select(
        "vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))


def learn_centroids(points: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> list[list[int]]:
    """Centroids after ``rounds`` of moving each to the whole mean of the vectors nearest to it.

    They start at the vectors with the smallest SHA-256 of ``seed:vec_id`` (equal ids: the smaller
    vector). Rows without an id can't be a start but count in the means. A centroid that no vector
    is nearest to stays where it is. Fewer vectors than ``clusters`` give fewer centroids, none give
    none. Each task adds up its own rows, so only one sum per centroid and component reaches the driver.
    """
    starts = points.where("vec_id IS NOT NULL").select(
        "point", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("rank"))
    centroids = [list(row.point) for row in starts.orderBy("rank", "point").limit(clusters).collect()]

    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = np.array(centroids, dtype=np.int64)
        counts, sums = np.zeros(len(centres), dtype=np.int64), np.zeros_like(centres)
        for batch in batches:
            if batch.num_rows:
                rows = _points(batch, centres.shape[1])
                cluster, _ = nearest(rows, centres)
                counts += np.bincount(cluster, minlength=len(centres))
                np.add.at(sums, cluster, rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(centres)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            ["cluster", "members", "sums"])

    for _ in range(rounds if centroids else 0):
        totals = (points.mapInArrow(partial_sums, "cluster int, members long, sums array<long>")
                  .select("cluster", "members", F.posexplode("sums").alias("place", "part"))
                  .groupBy("cluster", "place").agg(F.sum("members").alias("members"),
                                                   F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
        moved = [list(centre) for centre in centroids]
        for row in totals.where("members > 0").collect():
            moved[row.cluster][row.place] = int(row.total) // row.members
        centroids = moved
    return centroids
