"""SimHash near-duplicates, found exactly with vantage-point trees over the fingerprints.

Two fingerprints at most ``k`` bits apart are at most ``k // 2`` bits apart in one of their
halves, so each half gets a tree of its own with that smaller radius. A tree node splits its
fingerprints by their distance to a vantage point. By the triangle inequality two neighbours'
distances to it differ by no more than the radius, so fingerprints within the radius beyond the
split also go to the near side; every pair of neighbours then meets in a leaf. Tree tops
are fitted to a bounded sample and only decide how evenly the leaves fill, never which pairs are
found. Leaves are compared apart, each splitting further in the same way while it is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.linking import Links
from emporium.llm.storage import stored
from emporium.operators.graph import connected_components

SAMPLE_ROWS = 1 << 17
SAMPLE_SHARE = 1 / 16
LEAF_ROWS = 4096
COMPARE_ROWS = 512
SHINGLE_BLOCK = 1 << 16
HALVES = (0, 32)


def fingerprints(rows: DataFrame, key: str, text: str, shingle_words: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (a long holding 64 bits) of every row.

    ASCII letters are lower-cased and words are separated by ASCII white space. A bit is set
    where more than half of the word shingles, repeats included, set it in their XXH64 hash with
    seed 42. A text with fewer words is one shingle; NULL and texts without words get zero.
    """

    def fingerprint(text: str, hash64) -> int:
        words = text.encode().lower().split()
        if not words:
            return 0
        n = max(1, len(words) - shingle_words + 1)
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
        ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
        counts = np.zeros(64, np.int64)
        for at in range(0, n, SHINGLE_BLOCK):
            block = slice(at, at + SHINGLE_BLOCK)
            hashes = np.array([hash64(line[a:b], 42) for a, b in zip(starts[block], ends[block])],
                              "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            found = [fingerprint(value.as_py() or "", xxhash.xxh64_intdigest)
                     for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=["key", "fingerprint"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")
                       ).mapInArrow(in_task, f"key {kind}, fingerprint long")


def near(points: np.ndarray, vantage: int, split: int, radius: int) -> tuple:
    """Which points go to the near and which to the far side of a split."""
    distance = np.bitwise_count(points ^ np.uint32(vantage))
    return distance <= split + radius, distance > split


def choose_split(points: np.ndarray, radius: int, rng: np.random.Generator) -> tuple | None:
    """Of some random vantage points and splits, those leaving the smallest sides; None where
    none makes the larger side clearly smaller than the whole."""
    best = None
    for vantage in rng.choice(points, 4):
        count = np.bincount(np.bitwise_count(points ^ vantage), minlength=33).cumsum()
        for split in range(32 - radius):
            side = max(count[split + radius], len(points) - count[split])
            if best is None or side < best[0]:
                best = (side, int(vantage), split)
    return best[1:] if best and best[0] <= 0.9 * len(points) else None


def grow_tree(points: np.ndarray, radius: int, leaf_rows: float,
              rng: np.random.Generator) -> list | None:
    """Nested ``[vantage, split, near side, far side]``; None is a leaf."""
    if len(points) <= leaf_rows or not (found := choose_split(points, radius, rng)):
        return None
    inner, outer = near(points, *found, radius)
    return [*found, grow_tree(points[inner], radius, leaf_rows, rng),
            grow_tree(points[outer], radius, leaf_rows, rng)]


def leaves(tree: list | None, points: np.ndarray, rows: np.ndarray, radius: int,
           path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The rows that reach each leaf, named by the path to it."""
    if tree is None:
        yield path, rows
    elif len(rows):
        for side, subtree, turn in zip(near(points[rows], *tree[:2], radius), tree[2:], (0, 1)):
            yield from leaves(subtree, points, rows[side], radius, 2 * path + turn)


def leaf_links(values: np.ndarray, shift: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join every pair of neighbours within a leaf, directly or over others.

    A pair that earlier links have joined adds none, so a dense group yields one link per member
    and not one per pair.
    """
    links = Links(len(values))

    def compare(rows: np.ndarray) -> None:
        for at in range(0, len(rows), COMPARE_ROWS):
            block = rows[at:at + COMPARE_ROWS]
            for to in range(at, len(rows), COMPARE_ROWS):
                others = rows[to:to + COMPARE_ROWS]
                close = np.bitwise_count(values[block][:, None] ^ values[others]) <= max_bits
                for i in np.flatnonzero(close.sum(axis=1) > (to == at)):
                    links.join(block[i], others[close[i]])

    points = (values >> np.uint64(shift)).astype(np.uint32)
    radius = max_bits // 2
    tree = grow_tree(points, radius, COMPARE_ROWS, np.random.default_rng(shift))
    for _, rows in leaves(tree, points, np.arange(len(values)), radius):
        compare(rows)
    return [(int(values[a]), int(values[b])) for a, b in links.found]


def neighbour_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct, non-null ``fingerprint`` values that join all neighbours
    at most ``max_bits`` bits apart into the same components as all their pairs would."""
    radius, total = max_bits // 2, prints.count()
    share = min(SAMPLE_SHARE, SAMPLE_ROWS / max(total, 1))
    sample = np.array([row[0] for row in prints.sample(share, 7).limit(2 * SAMPLE_ROWS).collect()],
                      np.int64).view(np.uint64)
    trees = [grow_tree((sample >> np.uint64(shift)).astype(np.uint32), radius, LEAF_ROWS * share,
                       np.random.default_rng(shift)) for shift in HALVES]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for tree, shift in zip(trees, HALVES):
                points = (values >> np.uint64(shift)).astype(np.uint32)
                for leaf, rows in leaves(tree, points, np.arange(len(values)), radius):
                    if len(rows):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), shift, np.int32)),
                             pa.array([str(leaf)] * len(rows)),
                             pa.array(values[rows].view(np.int64))],
                            names=["half", "leaf", "fingerprint"])

    def link(leaf: pa.Table) -> pa.Table:
        found = leaf_links(leaf["fingerprint"].to_numpy().view(np.uint64),
                           leaf["half"][0].as_py(), max_bits)
        ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return (prints.mapInArrow(route, "half int, leaf string, fingerprint long")
            .groupBy("half", "leaf").applyInArrow(link, "a long, b long"))


def near_duplicates(rows: DataFrame, key: str, text: str, shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component``: the smallest key reachable over links between
    fingerprints at most ``max_bits`` bits apart. One row for each of ``rows``; repeated texts
    share a fingerprint, and a component without any key is NULL.
    """
    prints = stored(fingerprints(rows, key, text, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "first-keys")
    links = stored(neighbour_links(first.select("fingerprint"), max_bits), "fingerprint-links")
    edges = links.select(F.explode(F.array("a", "b")).alias("node"),
                         F.struct("a", "b").alias("token"))
    groups = connected_components(edges.select("node").distinct(), edges, "node", "token")
    members = first.join(groups, F.col("fingerprint") == F.col("node"))
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    joined = members.join(smallest, "component").select(
        F.col("fingerprint").alias("_print"), "smallest")
    # Written first, so that the join can split a fingerprint that many rows share.
    component = stored(first.join(joined, F.col("fingerprint") == F.col("_print"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("smallest", "first").alias("component")),
        "fingerprint-components")
    return prints.join(component, F.col("fingerprint") == F.col("_print")).select(
        F.col("key").alias(key), "fingerprint", "component")
