"""Centroid clustering of embedding vectors, exact and repeatable.

Components are scaled to integers, so distances, means and ties come out the same however rows are dealt. To compare a
vector with few centroids, its coordinates along the main axes of all vectors are stored beside it, with the length of
what is left. The distance of these coordinates plus the squared difference of the lengths is never above the true
distance; only centroids for which it lies below the best distance found are compared in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Larger components would take distances beyond 64 bits.
LARGEST = 1 << 17
#: Main axes whose coordinates are stored.
AXES = 16
#: Vectors compared at once.
ROWS = 20_000
#: Share of the squared lengths by which rounding may lift a lower bound.
ROUNDING = 1e-6


class Axes(NamedTuple):
    """Mean of all vectors, and their main axes as columns."""

    mean: np.ndarray
    main: np.ndarray

    def project(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates along the main axes, and the length of the rest."""
        away = points - self.mean
        lead = away @ self.main
        return lead, np.sqrt(np.maximum((away ** 2).sum(axis=1) - (lead ** 2).sum(axis=1), 0))


class Clusters(NamedTuple):
    """``assigned``: vec_id, cluster, distance of every vector; the other two by cluster number."""

    assigned: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def _rows(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(dtype)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _main_axes(points: DataFrame, width: int) -> Axes:
    """Axes of the greatest spread, from the sums of all products of two components."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.column_stack([_rows(batch["point"], width, float), np.ones(batch.num_rows)])
            sums += x.T @ x
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    cells = points.select("point").mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros((width + 1) ** 2)
    for cell, total in cells:  # one for each pair of components
        sums[cell] = total
    sums = sums.reshape(width + 1, width + 1)
    n = max(sums[-1, -1], 1)
    mean = sums[-1, :-1] / n
    return Axes(mean, np.linalg.eigh(sums[:-1, :-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :AXES])


def nearest(points: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point (the first one of several) and its exact squared distance."""
    to_lead, to_rest = axes.project(centroids)
    least = (rest[:, None] - to_rest) ** 2
    for k in range(len(centroids)):
        least[:, k] += ((lead - to_lead[k]) ** 2).sum(axis=1)
    length = np.sqrt((lead ** 2).sum(axis=1) + rest ** 2)[:, None] + np.sqrt((to_lead ** 2).sum(axis=1) + to_rest ** 2)
    least -= ROUNDING * length ** 2 + 1

    def exact(rows: np.ndarray, of: np.ndarray) -> np.ndarray:
        return ((points[rows] - centroids[of]) ** 2).sum(axis=1)

    every, first = np.arange(len(points)), least.argmin(axis=1)
    known = exact(every, first)
    distances = np.full(least.shape, np.iinfo(np.int64).max)
    distances[every, first] = known
    near = least <= known[:, None]
    near[every, first] = False
    rows, of = np.nonzero(near)
    distances[rows, of] = exact(rows, of)
    found = distances.argmin(axis=1)
    return found, distances[every, found]


def cluster(vectors: DataFrame, folder: str, k: int = 8, rounds: int = 10, width: int = 64, seed: int = 0) -> Clusters:
    """Assign every vector to the nearest of ``k`` centroids, after ``rounds`` of moving these to their vectors' mean.

    ``vectors`` has the columns vec_id and embedding. Rows whose embedding hasn't exactly ``width`` components, or has one
    that is null, not finite or beyond ``LARGEST``, are left out. The first centroids are the vectors whose seeded id
    has the smallest hashes; with fewer than ``k`` vectors there are fewer. Of equally near centroids the first
    counts, means are rounded down, and a centroid without vectors stays. Prepared vectors are stored in ``folder``,
    a new folder that all executors reach; the driver gets only sums for each cluster.
    """
    fit = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    points = vectors.filter(fit).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("point"))
    axes = _main_axes(points, width)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = axes.project(_rows(batch["point"], width, np.int64))
            yield pa.record_batch({"vec_id": batch["vec_id"], "point": batch["point"], "lead": _lists(lead.astype(np.float32)), "rest": rest.astype(np.float32)})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    stored = write_table(points.mapInArrow(prepare, f"vec_id {kind}, point array<int>, lead array<float>, rest float"), f"{folder}/points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.select("point", order.alias("h")).filter("h is not null").orderBy("h", "point").limit(k).collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(-1, width)

    def compared(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows if len(centroids) else 0, ROWS):
                    part = batch.slice(at, ROWS)
                    rows = _rows(part["point"], width, np.int64)
                    yield part, rows, *nearest(rows, _rows(part["lead"], min(AXES, width), float), part["rest"].to_numpy().astype(float), centroids, axes)
        return compare

    def sums(centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
        """By cluster: number of vectors, sum of distances, sum of each component."""
        compare = compared(centroids)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 2), np.int64)
            for _, rows, found, distance in compare(batches):
                for c in np.unique(found):
                    of = found == c
                    total[c] += np.concatenate([[of.sum(), distance[of].sum()], rows[of].sum(axis=0)])
            yield pa.record_batch([pa.array(np.arange(len(total))), *map(pa.array, total.T)], names=["cluster", *names])

        names = [f"s{i}" for i in range(width + 2)]
        found = stored.mapInArrow(add_up, "cluster long, " + ", ".join(f"{n} long" for n in names))
        return {r[0]: (r[1], r[2], list(r[3:])) for r in found.groupBy("cluster").agg(*[F.sum(n) for n in names]).collect()}

    for _ in range(rounds):
        for c, (n, _, total) in sums(centroids).items():
            if n:
                centroids[c] = [x // n for x in total]
    final = sums(centroids)
    compare = compared(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, found, distance in compare(batches):
            yield pa.record_batch({"vec_id": part["vec_id"], "cluster": found.astype(np.int32), "distance": distance})

    assigned = stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
    return Clusters(assigned, centroids, [final.get(c, (0, 0))[1] for c in range(len(centroids))])


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the sums of distances and a digest of the cluster's centroid."""
    found = cluster(read_table(spark, root, "embeddings"), work_path(spark, "centroids"), k=8, rounds=10, width=64, seed=3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    by_cluster = F.array(*[F.struct(F.lit(i).cast("long").alias("inertia"), F.lit(d).alias("digest")) for i, d in zip(found.inertia, digests)])
    own = F.get(by_cluster, F.col("cluster")) if digests else F.lit(None).cast("struct<inertia: long, digest: string>")
    return found.assigned.select("vec_id", "cluster", "distance", own.inertia.alias("cluster_inertia"),
                                 F.lit(sum(found.inertia)).cast("long").alias("inertia"), own.digest.alias("centroid_sha256"))
