"""Clusters of vectors, against every distance measured in every round."""

import hashlib
import math
import os
import random

import pytest
from helpers import data_dir

from supplystar.llm.vector_clusters import cluster_report

SCHEMA = "vec_id bigint, embedding array<float>, cluster int, distance string"


def measured(vectors, clusters, rounds):
    """Python integers throughout: (vec_id, cluster, distance, cluster's sum, sum, centroid's digest)."""
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    centroids = [p for i, p in sorted(points, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())[:clusters]]
    away = lambda p, c: sum((x - y) ** 2 for x, y in zip(p, c))
    nearest = lambda p: min(range(len(centroids)), key=lambda j: (away(p, centroids[j]), j))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, p in points:
            members[nearest(p)].append(p)
        centroids = [[sum(column) // len(some) for column in zip(*some)] if some else old for some, old in zip(members, centroids)]
    rows = [(i, j := nearest(p), away(p, centroids[j])) for i, p in points]
    sums = {j: sum(d for _, k, d in rows if k == j) for _, j, _ in rows}
    digest = lambda j: hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()
    return sorted((i, j, d, sums[j], sum(sums.values()), digest(j)) for i, j, d in rows)


def test_test_vectors(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "embeddings.parquet"))
    vectors = [(row.vec_id, row.embedding) for row in table.collect()]
    assert sorted(map(tuple, cluster_report(table, clusters=40).collect())) == measured(vectors, 40, 5)


@pytest.mark.parametrize("clusters,spread,size", [(1, 1.0, 1.0), (5, 0.05, 1.0), (12, 0.3, 60_000.0)])
def test_grouped_vectors(spark, clusters, spread, size):
    """Vectors around a few points, where bounds save most distances; also with large components."""
    pick = random.Random(clusters)
    around = [[pick.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    vectors = [(i, [size * (x + pick.gauss(0, spread)) for x in around[i % 6]]) for i in range(600)]
    table = spark.createDataFrame([(i, v, 0, "") for i, v in vectors], SCHEMA)
    vectors = [(row.vec_id, row.embedding) for row in table.collect()]
    found = cluster_report(table, clusters=clusters, dims=8).collect()
    assert sorted(map(tuple, found)) == measured(vectors, clusters, 5)


def test_odd_rows(spark):
    """Made-up rows: wrong lengths, missing and infinite components, repeats, no vec_id."""
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [5.0, 5.0]), (None, [5.0, 5.0]), (3, None), (4, [1.0]), (5, [1.0, None]), (6, [1.0, math.nan]), (7, [math.inf, 1.0])]
    table = spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA)
    found = cluster_report(table, clusters=9, dims=2).collect()
    assert sorted((row.vec_id or 0, row.distance) for row in found) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    assert cluster_report(table.limit(0), dims=2).collect() == []
    doubles = table.selectExpr("vec_id", "cast(embedding as array<double>) embedding")
    assert sorted(map(str, cluster_report(doubles, clusters=9, dims=2).collect())) == sorted(map(str, found))
