"""Exact k-means over integer vectors that looks again only at vectors whose place is in doubt.

A vector stays with its centroid as long as that is surely nearer than all others. The gap between
the two distances shrinks at most by how far the centroids move, so each vector is kept in its
cluster's heap under its gap plus the movement that the cluster had summed up by then. After a
round, only the entries at the top of a heap that the summed movement has reached are taken out,
compared exactly with all centroids and put back. Everything else is not even read.

Vectors lie in flat files on shared storage, a bounded number in each, and the heaps of each file in
a table that every round writes anew. So a lost executor repeats its part of one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from emporium.llm.storage import open_file, stored
from emporium.session import scratch_path

SHARD_VECTORS = 1 << 16
CHUNK = 1 << 10
# Distances are irrational, so gaps this close to the movement are looked at again.
SAFE = 1e-6
HEAPS = "path string, heap_cluster binary, heap_key binary, heap_row binary"
# By how much a round changes the sum of each component of a cluster; the component after the last
# is the number of vectors.
MOVES = "moves array<struct<cluster:int,component:int,change:long>>"


def is_usable(vector: Column, dimensions: int) -> Column:
    """The vector has that many components, none NULL, and all distances fit a long integer."""
    limit = int((2 ** 63 / dimensions) ** 0.5 / 2) - 1
    return F.coalesce((F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & x.between(-limit, limit)), F.lit(False))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row per vector and one column per centroid, in exact integers."""
    found = np.empty((len(vectors), len(centroids)), np.int64)
    for at in range(0, len(vectors), CHUNK):
        for number, centroid in enumerate(centroids):
            apart = vectors[at:at + CHUNK] - centroid
            found[at:at + CHUNK, number] = np.einsum("ij,ij->i", apart, apart)
    return found


def first_centroids(rows: DataFrame, key: str, vector: str, clusters: int,
                    seed: int) -> list[list[int]]:
    """The vectors whose keys have the smallest SHA-256 of ``seed:key``: random, yet the same on
    every run. There are fewer if the table has fewer rows."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))),
                   256)
    return [list(row[0]) for row in rows.orderBy(drawn, vector).limit(clusters).select(
        vector).collect()]


def pop_expired(cluster: np.ndarray, keys: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Marks the heap entries that the movement of their cluster has reached. ``cluster`` and
    ``keys`` are sorted, so these are the first ones of each cluster."""
    expired = np.zeros(len(keys), bool)
    for number, distance in enumerate(moved):
        first, last = np.searchsorted(cluster, [number, number + 1])
        top = np.searchsorted(keys[first:last], distance * (1 + SAFE) + SAFE, "right")
        expired[first:first + top] = True
    return expired


def fit_centroids(rows: DataFrame, key: str, vector: str, dimensions: int, clusters: int = 8,
                  rounds: int = 10, seed: int = 3) -> list[list[int]]:
    """The centroids after that many rounds of assigning all vectors and averaging each cluster.

    ``vector`` is an array of whole numbers; unusable ones (see :func:`is_usable`) are left out.
    Equally near centroids: the first one wins. Averages are rounded down, and a centroid without
    vectors stays where it is. An empty table has no centroids.
    """
    spark = rows.sparkSession
    usable = rows.where(is_usable(F.col(vector), dimensions))
    centroids = first_centroids(usable, key, vector, clusters, seed)
    if not centroids:
        return []
    folder, width = scratch_path(spark, "vectors"), 8 * dimensions

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        file, path, count = None, None, 0
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().astype("<i8").reshape(-1, dimensions)
            while len(values):
                if file is None:
                    path, count = f"{folder}/{uuid.uuid4().hex}.vec", 0
                    file = open_file(path, "w")
                part = values[:SHARD_VECTORS - count]
                file.write(part.tobytes())
                count, values = count + len(part), values[len(part):]
                if count == SHARD_VECTORS:
                    file.close()
                    file = None
                    yield shard(path, count)
        if file is not None:
            file.close()
            yield shard(path, count)

    def shard(path: str, count: int) -> pa.RecordBatch:
        """A file whose vectors belong to no cluster yet; their keys have expired at any movement."""
        return heap_row(path, np.full(count, -1, np.int32), np.zeros(count),
                        np.arange(count, dtype=np.int32), [])

    def heap_row(path: str, cluster: np.ndarray, keys: np.ndarray, row: np.ndarray,
                 moves: list[dict]) -> pa.RecordBatch:
        kind = pa.list_(pa.struct([("cluster", pa.int32()), ("component", pa.int32()),
                                   ("change", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [pa.array([path]), *(pa.array([part.tobytes()]) for part in (cluster, keys, row)),
             pa.array([moves], kind)],
            names=["path", "heap_cluster", "heap_key", "heap_row", "moves"])

    def read_rows(path: str, wanted: np.ndarray) -> np.ndarray:
        """The wanted vectors, in ascending order, from the stretches of the file that hold some."""
        found = []
        with open_file(path, "r") as file:
            for chunk in np.unique(wanted // CHUNK).tolist():
                own = wanted[np.searchsorted(wanted, chunk * CHUNK):
                             np.searchsorted(wanted, (chunk + 1) * CHUNK)]
                file.seek((chunk * CHUNK + int(own[0]) % CHUNK) * width)
                body = file.read((int(own[-1]) - int(own[0]) + 1) * width)
                found.append(np.frombuffer(body, "<i8").reshape(-1, dimensions)[own - own[0]])
        return np.concatenate(found)

    def assign(centroids: np.ndarray, moved: np.ndarray):
        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, *heap in zip(*(column.to_pylist() for column in batch.columns)):
                    cluster, keys, row = map(np.frombuffer, heap, (np.int32, float, np.int32))
                    open_rows = pop_expired(cluster, keys, moved) | (cluster < 0)
                    if not open_rows.any():
                        yield heap_row(path, cluster, keys, row, [])
                        continue
                    popped = np.flatnonzero(open_rows)
                    popped = popped[np.argsort(row[popped])]
                    vectors, before = read_rows(path, row[popped]), cluster[popped]
                    distances = squared_distances(vectors, centroids)
                    now = distances.argmin(1)
                    apart = np.sqrt(distances)
                    apart.sort(1)
                    gap = apart[:, 1] - apart[:, 0] if len(centroids) > 1 else np.inf
                    counted = np.column_stack((vectors, np.ones(len(vectors), np.int64)))
                    moves = [(number, component, change) for number in range(len(centroids))
                             for component, change in enumerate((
                                 counted[(now == number) & (before != number)].sum(0) - counted[
                                     (before == number) & (now != number)].sum(0)).tolist()) if change]
                    cluster = np.concatenate((cluster[~open_rows], now.astype(np.int32)))
                    keys = np.concatenate((keys[~open_rows], gap + moved[now]))
                    row = np.concatenate((row[~open_rows], row[popped]))
                    order = np.lexsort((keys, cluster))
                    yield heap_row(path, cluster[order], keys[order], row[order], moves)

        return update

    heaps = stored(usable.select(vector).mapInArrow(write, f"{HEAPS}, {MOVES}"), "vector-files")
    totals = np.zeros((len(centroids), dimensions + 1), object)
    moved = np.zeros(len(centroids))
    for _ in range(rounds):
        heaps = stored(heaps.drop("moves").mapInArrow(
            assign(np.array(centroids), moved), f"{HEAPS}, {MOVES}"), "vector-heaps")
        for number, component, change in heaps.select(F.inline("moves")).groupBy(
                "cluster", "component").agg(F.sum("change")).collect():
            totals[number, component] += change
        new = [[total // count for total in own] if count else old
               for (*own, count), old in zip(totals.tolist(), centroids)]
        step = np.sqrt([float(sum((a - b) ** 2 for a, b in zip(*pair)))
                        for pair in zip(new, centroids)])
        others = [max(np.delete(step, number), default=0.0) for number in range(len(step))]
        moved, centroids = moved + step + others, new
    return centroids


def assign_clusters(rows: DataFrame, vector: str, centroids: Sequence[Sequence[int]]) -> DataFrame:
    """Add ``cluster``, the number of the nearest centroid, and ``distance``, the squared distance to
    it, to every row, replacing such columns. Both are NULL for unusable vectors."""
    rows = rows.drop("cluster", "distance")
    schema = StructType([*rows.schema.fields, StructField("cluster", IntegerType()),
                         StructField("distance", LongType())])
    if not centroids:
        return rows.select("*", *(F.lit(None).cast(field.dataType).alias(field.name)
                                  for field in schema.fields[-2:]))
    place, targets = len(rows.columns), np.array(centroids)
    dimensions = targets.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable = batch.column(place).to_numpy(zero_copy_only=False)
            vectors = batch.column(place + 1).filter(batch.column(place)).flatten().to_numpy()
            distances = squared_distances(vectors.reshape(-1, dimensions), targets)
            cluster, distance = np.zeros((2, batch.num_rows), np.int64)
            cluster[usable], distance[usable] = distances.argmin(1), distances.min(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:place], pa.array(cluster, pa.int32(), mask=~usable),
                 pa.array(distance, mask=~usable)], names=schema.fieldNames())

    return rows.select("*", is_usable(F.col(vector), dimensions).alias("_usable"),
                       F.col(vector).cast("array<long>").alias("_vector")).mapInArrow(
        nearest, schema)
