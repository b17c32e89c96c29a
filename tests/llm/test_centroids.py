"""Clusters against assigning every vector in every round."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from emporium.llm import centroids

SCHEMA = "vec_id long, point array<long>, cluster string"


def by_brute_force(points: dict[int, list[int]], clusters: int, rounds: int):
    ids = sorted(points, key=lambda key: hashlib.sha256(f"3:{key}".encode()).hexdigest())
    found = [points[key] for key in ids[:clusters]]
    rows = np.array([points[key] for key in ids])
    for _ in range(rounds):
        place = ((rows[:, None] - np.array(found)) ** 2).sum(2).argmin(1)
        found = [[total // int((place == at).sum()) for total in rows[place == at].sum(0).tolist()]
                 if (place == at).any() else old for at, old in enumerate(found)]
    distances = ((rows[:, None] - np.array(found)) ** 2).sum(2)
    return found, dict(zip(ids, zip(distances.argmin(1).tolist(), distances.min(1).tolist())))


def test_clusters_match_a_full_scan_of_every_round(spark, monkeypatch):
    monkeypatch.setattr(centroids, "SHARD_VECTORS", 150)
    rng = random.Random(8)
    points = {key: [rng.randint(-40, 40) + 60 * (key % 5 == part) for part in range(6)]
              for key in range(900)}
    points |= {key: points[0] for key in range(900, 1300)}  # Many equal vectors.
    odd = [(2000, None, "x"), (2001, [1, 2], "x"), (2002, [1, None, 3, 4, 5, 6], "x"),
           (2003, [1 << 62] * 6, "x")]
    rows = spark.createDataFrame([*((key, own, "x") for key, own in points.items()), *odd],
                                 SCHEMA).repartition(3).cache()
    found = centroids.fit_centroids(rows, "vec_id", "point", 6, clusters=7, rounds=6)
    want, places = by_brute_force(points, 7, 6)
    assert found == want
    placed = {row["vec_id"]: (row["cluster"], row["distance"])
              for row in centroids.assign_clusters(rows, "point", found).collect()}
    assert placed == places | {key: (None, None) for key, *_ in odd}


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert centroids.fit_centroids(none, "vec_id", "point", 2) == []
    assert centroids.assign_clusters(none, "point", []).columns == [
        "vec_id", "point", "cluster", "distance"]
    two = spark.createDataFrame([(None, [1, 1], ""), (5, [9, 9], "")], SCHEMA)
    assert sorted(centroids.fit_centroids(two, "vec_id", "point", 2)) == [[1, 1], [9, 9]]


def test_only_expired_vectors_are_popped():
    cluster, keys = np.array([0, 0, 0, 1, 1]), np.array([1.0, 2.0, 5.0, 1.0, 3.0])
    popped = centroids.pop_expired(cluster, keys, np.array([2.0, 0.5]))
    assert popped.tolist() == [True, True, False, False, False]
