"""Clusters of vectors around centroids (k-means), with distances skipped where bounds allow.

Each vector keeps how far it was from its own centroid, and from the nearest other one, and the rounds
in which these were measured. All centroids of earlier rounds are kept too. A bound is loosened by how
far a centroid now is from where it was in that round: by the norm of its whole displacement, which is
never more than the sum of its steps. While the loosened bounds still tell the two apart, the vector
stays where it is without being measured. All other vectors are measured against every centroid.

Components are scaled to integers, so distances and means are exact, and equal on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.stored import Stored

#: Up to this size of scaled components, distances are exact in doubles; up to the next, in longs.
DOUBLES_TO, LONGS_TO = 1 << 22, 1 << 27
#: Bounds are rounded numbers: they must differ by more than this share to count.
MARGIN = 1e-9

BOUNDS = "cluster int, near double, near_round int, far double, far_round int, members bigint, total array<bigint>"


@dataclass
class Clusters:
    """``members`` has a row (vec_id, cluster, distance) for each vector; distances are squared."""

    members: DataFrame
    centroids: list[list[int]]


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to each centroid, exact."""
    top = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    if top > LONGS_TO:
        raise ValueError(f"scaled vector components beyond {LONGS_TO} are not supported")
    kind = np.float64 if top <= DOUBLES_TO else np.int64
    x, centroids = x.astype(kind), centroids.astype(kind)
    return (x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)


def _assigned(history: list[np.ndarray], scale: int, double: bool, last: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One round: each vector with its cluster and bounds; at the end each cluster's size and sum."""
    now, centroids = len(history) - 1, history[-1]
    k, dims = centroids.shape
    moved = np.stack([np.linalg.norm(centroids - old, axis=1) for old in history])
    # The furthest that any centroid but one has moved, for each round and each one left out.
    others = np.stack([[np.delete(row, j).max(initial=0) for j in range(k)] for row in moved])
    counts, totals = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        vectors = batch.column("embedding")
        x = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, dims) * scale)
        cluster, near_round, far_round = (batch.column(name).to_numpy().copy() for name in ("cluster", "near_round", "far_round"))
        near, far = (batch.column(name).to_numpy().copy() for name in ("near", "far"))
        apart = (far - others[far_round, cluster]) * (1 - MARGIN)
        open_ = np.flatnonzero((near + moved[near_round, cluster]) * (1 + MARGIN) >= apart)
        if last:
            open_ = np.arange(rows)
        own = np.empty(rows)
        for j in np.unique(cluster[open_]):
            some = open_[cluster[open_] == j]
            own[some] = _squared(x[some], centroids[j : j + 1])[:, 0]
        near[open_], near_round[open_] = np.sqrt(own[open_]), now
        failed = open_[near[open_] * (1 + MARGIN) >= apart[open_]]
        if len(failed):
            squared = _squared(x[failed], centroids)
            best = squared.argmin(1)
            at = np.arange(len(failed))
            cluster[failed], near[failed] = best, np.sqrt(squared[at, best])
            own[failed] = squared[at, best]
            squared = squared.astype(np.float64)
            squared[at, best] = np.inf
            far[failed], near_round[failed], far_round[failed] = np.sqrt(squared.min(1)), now, now
        if last:
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(own.astype(np.int64))], names=["vec_id", "cluster", "distance"])
            continue
        member = (cluster[:, None] == np.arange(k)).astype(np.float64)
        counts += member.sum(0).astype(np.int64)
        totals += (member.T @ x).astype(np.int64)
        yield _state(rows, double, vec_id=batch.column("vec_id"), embedding=vectors, cluster=cluster, near=near, near_round=near_round, far=far, far_round=far_round)
    if not last:
        yield _state(k, double, cluster=np.arange(k), members=counts, total=totals.tolist())


def _state(rows: int, double: bool, **columns) -> pa.RecordBatch:
    kinds = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64() if double else pa.float32()), "cluster": pa.int32(), "near": pa.float64(), "near_round": pa.int32(), "far": pa.float64(),
             "far_round": pa.int32(), "members": pa.int64(), "total": pa.list_(pa.int64())}
    arrays = [columns[name] if isinstance(columns.get(name), pa.Array) else pa.array(columns.get(name, [None] * rows), kind) for name, kind in kinds.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(kinds))


def clustered(vectors: DataFrame, clusters: int = 40, dims: int = 64, rounds: int = 5, scale: int = 256, seed: str = "2") -> Clusters | None:
    """Assigns each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    Reads ``vec_id`` and ``embedding``. Vectors with another number of components than ``dims``, or with
    one that is null or not finite, are left out. A component x counts as floor(scale * x). The first
    centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256. Of equally near centroids
    the one with the smaller number wins, and a centroid that no vector is nearest to stays where it is.
    Repeated rows count each time; without a vec_id a row is assigned too, but starts a cluster only if
    others are wanting. With fewer vectors than clusters there are fewer clusters. Without any vector
    the result is None.
    """
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.size("embedding") == dims).where(sound).select("vec_id", "embedding")
    # Single precision stays as it is, to store less.
    double = vectors.schema["embedding"].dataType.simpleString() != "array<float>"
    if double:
        kept = kept.withColumn("embedding", F.col("embedding").cast("array<double>"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = kept.orderBy(rank.asc_nulls_last(), "embedding").limit(clusters).collect()
    if not starts:
        return None
    history = [np.floor(np.array([row["embedding"] for row in starts]) * scale)]
    store = Stored(vectors.sparkSession, "vector-clusters")
    kind = f"vec_id bigint, embedding {kept.schema['embedding'].dataType.simpleString()}, {BOUNDS}"
    # Nothing is known yet: a lower bound of zero fails for every vector.
    start = {"cluster": F.lit(0), "near": F.lit(0.0), "near_round": F.lit(0), "far": F.lit(0.0), "far_round": F.lit(0)}
    state, stored = kept.withColumns(start), None
    for _ in range(rounds):
        known = list(history)
        before, stored = stored, store.keep(state.mapInArrow(lambda batches: _assigned(known, scale, double, False, batches), kind))
        store.drop(before)
        state = stored.where("members is null")
        sums = stored.where("members is not null").select("cluster", "members", F.posexplode("total").alias("place", "part"))
        sums = sums.groupBy("cluster", "place").agg(F.sum("members").alias("members"), F.sum("part").alias("total")).where("members > 0")
        moved = history[-1].copy()
        for row in sums.collect():  # one row for each component of each centroid
            moved[row["cluster"], row["place"]] = row["total"] // row["members"]
        history.append(moved)
    members = store.keep(state.mapInArrow(lambda batches: _assigned(history, scale, double, True, batches), "vec_id bigint, cluster int, distance bigint"))
    store.drop(stored)
    return Clusters(members, [[int(x) for x in centroid] for centroid in history[-1]])


def cluster_report(vectors: DataFrame, **options) -> DataFrame:
    """Each vector's cluster and distance, with the summed distances of its cluster and of all vectors,
    and the SHA-256 of its cluster's centroid, written as numbers with commas between."""
    found = clustered(vectors, **options)
    spark = vectors.sparkSession
    if found is None:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    sums = found.members.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()  # one row for each cluster
    total = sum(row["distance"] for row in sums)
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    about = [(row["cluster"], row["distance"], total, digest(found.centroids[row["cluster"]])) for row in sums]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
