"""The trie of conversation beginnings: which conversations share their first turns.

Every turn has a 128-bit id, so a conversation is a row of ids and the table of them, padded to equal
width, a matrix. Sorted by its columns, the conversations below one node of the trie stand next to
each other; a node starts where any column up to its depth changes. One pass of sums between the
starts per depth then gives all nodes.

Spark deals the conversations out by ranges of their ids, so most nodes lie within one part. Those that
reach the edge of a part are summed up over the parts afterwards. However many conversations share a
beginning, or are equal, no task holds more than a part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored
from emporium.operators.indexing import range_partitions
from emporium.session import materialize

# Turns of a block at most, padding included; a longer conversation is a block of its own.
BLOCK_TURNS = 1 << 19
# Sorts after every id, so that of equal beginnings the longer conversation comes first.
PAD = np.uint64(2 ** 64 - 1)
# Members listed per row where a node's own conversations are passed on.
LISTED = 512
NO_ENDS = hashlib.sha256().hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ("key binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>")


def turn_id(role: Column, text: Column) -> Column:
    """128 bits that tell turns of different role or text apart; NULL counts as empty."""
    return F.unhex(F.md5(F.concat(F.md5(F.coalesce(role, F.lit(""))), F.coalesce(text, F.lit("")))))


def conversation_rows(turns: DataFrame, conversation: str, turn: str, role: str, text: str,
                      members: DataFrame) -> DataFrame:
    """One row per conversation: ``member``, ``path`` (the ids of its turns in hexadecimal digits and a
    closing ``~``, which sorts after them) and the number of ``words`` of each turn."""
    content = F.coalesce(F.col(text), F.lit(""))
    parts = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("member"), F.struct(
            F.col(turn).alias("turn"), turn_id(F.col(role), F.col(text)).alias("id"),
            F.regexp_count(content, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("part"))
    rows = parts.groupBy("member").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    everyone = members.toDF("member").where("member is not null").select(
        F.col("member").cast("long")).distinct()
    return everyone.join(rows, "member", "left").select(
        "member", F.concat(F.coalesce(F.array_join(F.transform("parts.id", F.hex), ""), F.lit("")),
                           F.lit("~")).alias("path"),
        F.coalesce("parts.words", F.array().cast("array<int>")).alias("words"))


def as_ids(path: str) -> np.ndarray:
    """Two numbers per turn, which sort like the path."""
    return np.frombuffer(bytes.fromhex(path[:-1]), ">u8").astype(np.uint64).reshape(-1, 2)


def shared_turns(first: np.ndarray, second: np.ndarray) -> int:
    """How many turns two paths have in common from the start."""
    n = min(len(first), len(second))
    apart = np.flatnonzero((first[:n] != second[:n]).any(1))
    return int(apart[0]) if len(apart) else n


def node_keys(path: np.ndarray) -> list[bytes]:
    """A key for each node along a path, the root first."""
    digest, keys = hashlib.md5(), []
    for turn in [b"", *(own.tobytes() for own in path)]:
        digest.update(turn)
        keys.append(digest.copy().digest())
    return keys


def scan_block(members: np.ndarray, paths: list[np.ndarray], words: list[np.ndarray],
               previous: np.ndarray | None) -> list[tuple]:
    """The nodes of a block of conversations, as rows of ``NODE``.

    ``previous`` is the path before the block. What starts there isn't counted again. Nodes of the first and
    the last conversation may go on in other blocks, so they have a key and hand on their members.
    """
    lengths = np.array([len(path) for path in paths])
    depth = int(lengths.max())
    ids = np.full((len(paths), depth, 2), PAD)
    tokens = np.zeros((len(paths), depth + 1), np.int64)
    for row, (path, own) in enumerate(zip(paths, words)):
        ids[row, :len(path)], tokens[row, 1:len(path) + 1] = path, own
    columns = ids.reshape(len(paths), -1).T
    order = np.lexsort((members, *columns[::-1]))
    members, lengths, ids, tokens = members[order], lengths[order], ids[order], tokens[order]

    # Whether a row starts a node of each depth: any column so far differs from the row before.
    starts = np.zeros((len(paths), depth + 1), bool)
    starts[1:, 1:] = np.logical_or.accumulate((ids[1:] != ids[:-1]).any(2), axis=1)
    ends_of = [ids[at, :lengths[at]] for at in (0, -1)]
    starts[0, 1 + shared_turns(ends_of[0], previous) if previous is not None else 0:] = True
    inside = np.arange(depth + 1) <= lengths[:, None]
    starts &= inside
    # A node costs its words once; all its other members save them. Summed from the deepest turn up.
    saved = np.cumsum((tokens * (inside & ~starts))[:, ::-1], axis=1)[:, ::-1]
    is_leaf = starts[np.arange(len(paths)), lengths]
    keys = [node_keys(own) for own in ends_of]
    starts = np.pad(starts, ((0, 0), (0, 1)))

    nodes, rows, last = [], np.arange(len(paths)), len(paths) - 1
    above: tuple = (np.zeros(1, int), [None], [None])
    for level in range(depth + 1):
        rows = rows[lengths[rows] >= level]
        changed = starts[rows, level]
        changed[0] = True
        first = np.flatnonzero(changed)
        ending = lengths[rows] == level
        smallest = np.minimum.reduceat(members[rows], first).tolist()
        sums = [np.add.reduceat(values.astype(np.int64), first).tolist() for values in (
            np.ones(len(rows)), starts[rows, level + 1], is_leaf[rows], saved[rows, level], ending)]
        open_keys = [None] * len(first)
        for side, row in ((0, 0), (-1, last)):
            if rows[side] == row:
                open_keys[side] = keys[side][level]
        parents = np.searchsorted(above[0], rows[first], "right") - 1
        stops = np.append(first[1:], len(rows)).tolist()
        for key, parent, least, stop, *own, n_ends in zip(
                open_keys, parents.tolist(), smallest, stops, *sums):
            # Conversations that end here come after the longer ones.
            ends = members[rows[stop - n_ends:stop]].tolist()
            parent_key = above[2][parent]
            parent_conv = None if parent_key else above[1][parent]
            if key is None:
                digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
                nodes.append((None, parent_key, level, least, parent_conv, *own, digest, None))
            else:
                nodes.append((key, parent_key, level, least, None, *own, None, None))
                nodes += [(key, None, level, None, None, 0, 0, 0, 0, None, ends[at:at + LISTED])
                          for at in range(0, n_ends, LISTED)]
        above = rows[first], smallest, open_keys
    return nodes


def scan_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations, block by block."""
    names = [field.split()[0] for field in NODE.split(", ")]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.list_(pa.int64())]
    previous = None

    def nodes_of(block: list[tuple]) -> pa.RecordBatch:
        members, paths, words = zip(*block)
        columns = zip(*scan_block(np.array(members), list(paths), list(words), previous))
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, kinds)], names=names)

    for batch in batches:
        block, longest = [], 0
        for member, path, words, before in zip(*(column.to_pylist() for column in batch.columns)):
            if before is not None:
                previous = as_ids(before)
            ids = as_ids(path)
            if block and max(longest, len(ids)) * (len(block) + 1) > BLOCK_TURNS:
                yield nodes_of(block)
                previous, block, longest = block[-1][1], [], 0
            block.append((member, ids, words))
            longest = max(longest, len(ids))
        if block:
            yield nodes_of(block)
            previous = block[-1][1]


def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's numbers joined by commas; its lists come in order, one after another."""
    key, digest = None, None
    for batch in batches:
        done = []
        for own, numbers in zip(*(column.to_pylist() for column in batch.columns)):
            if own != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, numbers)).encode())
        if done:
            yield as_hashes(done)
    if digest:
        yield as_hashes([(key, digest.hexdigest())])


def as_hashes(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    keys, hashes = zip(*done)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(hashes)],
                                      names=["_key", "_hash"])


def prefix_trie(turns: DataFrame, conversation: str, turn: str, role: str, text: str,
                members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` holds one row per turn; NULL turn numbers come first and equal ones in a repeatable order.
    NULL roles and texts count as empty, turns without a conversation are left out. ``members`` may
    list all conversations in its one column, to count those without any turn. A conversation must fit
    in one row.

    Columns: ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (beginnings below that no
    conversation continues), ``saved_tokens`` (words that needn't be processed again where
    conversations share turns, in the whole subtree) and ``ends_sha256`` (of the ascending ids of
    the conversations that end here). Without conversations there are no rows.
    """
    members = turns.select(conversation) if members is None else members
    rows = conversation_rows(turns, conversation, turn, role, text, members)
    order = ["path", "member"]
    # Written once, so that the parts stay the same while each gets the path before it.
    parts = materialize(rows.repartitionByRange(range_partitions(rows), *order)
                        .sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    before = parts.groupBy("part").agg(F.max("path").alias("before")).select(
        "part", F.lag("before").over(Window.orderBy("part")).alias("before"))
    is_first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    nodes = stored(parts.withColumn("is_first", is_first).join(
        F.broadcast(before), "part", "left").select(
        "member", "path", "words", F.when(F.col("is_first"), F.col("before"))).mapInArrow(
        scan_part, NODE), "trie-parts")

    open_nodes = nodes.where("key is not null")
    hashes = open_nodes.where("ends is not null").select("key", "ends").repartition(
        "key").sortWithinPartitions("key", F.col("ends")[0]).mapInArrow(
        hash_lists, "_key binary, _hash string")
    whole = stored(open_nodes.groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in SUMS)).join(
        hashes, F.col("key") == F.col("_key"), "left").withColumn(
        "ends_sha256", F.coalesce("_hash", F.lit(NO_ENDS))).drop("_key", "_hash"), "trie-edges")
    parents = whole.select(F.col("key").alias("_key"), F.col("conv_id").alias("_conv"))
    found = nodes.where("key is null").unionByName(whole, allowMissingColumns=True).join(
        parents, F.col("parent") == F.col("_key"), "left")
    return found.select("conv_id", "depth", F.coalesce("parent_conv_id", "_conv").alias(
        "parent_conv_id"), *SUMS, "ends_sha256")
