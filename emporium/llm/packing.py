"""Packing token streams into fixed-length training sequences by minimum bin slack.

A text longer than a sequence fills whole sequences first. What remains of each text is
gathered in a pool and packed window by window: the longest remainder goes in, and a subset-sum
over the other lengths, held as the bits of one integer, finds the set of lengths that comes
closest to the free space. Walking the sums back gives how many of each length to take. The few
remainders for which no set fits well are cut: into full sequences, and the last of them into
sequences of a power of two, which need no padding either.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.records import small_slices
from emporium.llm.tokens import text_encoder

# Tokens pooled before packing: large enough for close fits, 16 MB of ids.
POOL_TOKENS = 4 << 20
SEQUENCE_BITS = 33
PIECE_SCHEMA = ("start long, length long, tokens long, sequence_id long, `offset` long, "
                "ids binary")


def closest_fill(lengths: list[int], counts: dict[int, int], space: int) -> dict[int, int]:
    """How many of each length to take so that they fill ``space`` as closely as they can.

    ``lengths`` are the distinct lengths in ascending order, ``counts`` how many there are.
    """
    reach, goal, steps = 1, 1 << space, []
    for length in reversed(lengths[:bisect_right(lengths, space)]):
        left, take = min(counts[length], space // length), 1
        while left and not reach & goal:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= reach << length * take & (goal << 1) - 1
            left, take = left - take, take * 2
        if reach & goal:
            break
    used: dict[int, int] = {}
    total = reach.bit_length() - 1
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def pack_lengths(pool: list[int], size: int, slack: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(item, start, length)`` over the pooled items' lengths.

    Windows left with at most ``slack`` free places are taken whole; the items that no such
    window holds are cut.
    """
    held = defaultdict(list)
    for item, length in enumerate(pool):
        held[length].append(item)
    lengths, counts = sorted(held), {length: len(items) for length, items in held.items()}

    def take(length: int, n: int) -> list[tuple[int, int, int]]:
        counts[length] -= n
        if not counts[length]:
            lengths.remove(length)
        return [(held[length].pop(), 0, length) for _ in range(n)]

    while lengths:
        longest = lengths[-1]
        window = take(longest, 1)
        for length, n in closest_fill(lengths, counts, size - longest).items():
            window += take(length, n)
        if size - sum(length for _, _, length in window) > slack:
            rest = window + [(item, 0, length) for length in lengths for item in held[length]]
            yield from cut(rest, size)
            return
        yield window


def cut(pieces: list[tuple[int, int, int]], size: int) -> Iterator[list[tuple[int, int, int]]]:
    """Fill whole sequences by cutting pieces, then sequences of falling powers of two."""
    left, sequence = sum(length for _, _, length in pieces), []
    room = space = size if left >= size else 1 << left.bit_length() - 1
    for item, start, length in pieces:
        while length:
            part = min(length, room)
            sequence.append((item, start, part))
            start, length, room, left = start + part, length - part, room - part, left - part
            if not room:
                yield sequence
                sequence = []
                room = space = min(space, size if left >= size else 1 << max(
                    left.bit_length() - 1, 0))


def pack_texts(rows: DataFrame, key: str, text: str, tokenizer_path: str, end_id: int,
               size: int = 4096, slack: int = 40) -> DataFrame:
    """Pack every text's token ids, ``end_id`` appended, into sequences of at most ``size``.

    One row per piece: the key, ``start`` (ids of its text before it), ``length``, ``tokens``
    (ids of its text), ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit integers). Every id lies in exactly one piece. NULL counts as
    the empty text, which still has its end id. Texts are packed where they are read, without
    a shuffle, in pools of bounded size; a sequence mixes texts of one input partition, so
    shuffle rows beforehand where these are alike.
    """
    encoder = text_encoder(rows.sparkSession, tokenizer_path)
    key_type = rows.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from array import array

        from pyspark import TaskContext

        encode, end = encoder(), array("I", [end_id]).tobytes()
        names, sequence = None, TaskContext.get().partitionId() << SEQUENCE_BITS
        out, pool, pooled = [], [], 0

        def emit(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for row_key, ids, tokens, start, length in pieces:
                out.append((row_key, start, length, tokens, sequence, offset, ids))
                offset += length
            sequence += 1

        def pack_pool() -> None:
            for window in pack_lengths([len(ids) // 4 for _, ids, _, _ in pool], size, slack):
                emit([(pool[item][0], pool[item][1][4 * start:4 * (start + length)],
                       pool[item][2], pool[item][3] + start, length)
                      for item, start, length in window])

        def flush() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(out), 4096):
                columns = zip(*out[at:at + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                    columns, [names, *[pa.int64()] * 5, pa.binary()])],
                    names=["key", "start", "length", "tokens", "sequence_id", "offset", "ids"])
            out.clear()

        for batch in batches:
            names = batch.schema.field(0).type
            for keys, texts in small_slices(batch):
                for row_key, ids in zip(keys, encode(texts)):
                    ids += end
                    tokens, whole = len(ids) // 4, 0
                    while tokens - whole >= size:
                        emit([(row_key, ids[4 * whole:4 * (whole + size)], tokens, whole, size)])
                        whole += size
                    if whole < tokens:
                        pool.append((row_key, ids[4 * whole:], tokens, whole))
                        pooled += tokens - whole
                if pooled >= POOL_TOKENS:
                    pack_pool()
                    pool, pooled = [], 0
                yield from flush()
        pack_pool()
        yield from flush()

    body = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return body.mapInArrow(pack, f"key {key_type}, {PIECE_SCHEMA}").withColumnRenamed("key", key)
