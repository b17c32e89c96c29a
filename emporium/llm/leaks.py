"""Benchmark items inside documents, by MinHash containment.

A test item is short and a document may be long, so what counts is the share of the item's word
shingles that the document contains, not how alike the two are. Items are partitioned by
size, and each partition sets how many minimum hashes its items are sketched by: one more than the
shingles an item may lack. A document that holds enough of an item therefore always holds a
shingle of its sketch, and is then compared with the item's full shingle set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from emporium.llm.storage import stored

WORD = re.compile(r"\w+")
BLOCK_BYTES = 32 << 20


def shingles(words: list[str], numbers: dict[str, int], size: int) -> set[bytes]:
    """The distinct word shingles whose words all have a number, as the bytes of their numbers."""
    ids = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
    known = np.concatenate(([0], np.cumsum(ids >= 0)))
    whole = np.flatnonzero(known[size:] - known[:-size] == size)
    data = ids.tobytes()
    return {data[4 * at:4 * (at + size)] for at in whole.tolist()}


def sketch(items: dict[int, set[bytes]], containment: float) -> dict[bytes, list[int]]:
    """From each shingle of a sketch to the items it stands for. Sizes are partitioned by
    powers of two; the largest size of a partition sets the sketch length of all its items."""
    import xxhash

    found: dict[bytes, list[int]] = {}
    largest: dict[int, int] = {}
    for own in items.values():
        part = len(own).bit_length()
        largest[part] = max(largest.get(part, 0), len(own))
    for item, own in items.items():
        may_lack = int(largest[len(own).bit_length()] * (1 - containment) + 1e-9)
        for shingle in sorted(own, key=xxhash.xxh64_intdigest)[:may_lack + 1]:
            found.setdefault(shingle, []).append(item)
    return found


def find_leaks(rows: DataFrame, text: str, items: DataFrame, item: str, item_text: str,
               containment: float = 0.8, shingle_words: int = 5, into: str = "leaks") -> DataFrame:
    """Add ``into`` to every row: the items it contains, as ``item`` and ``containment``.

    Words are runs of letters and digits in lower case. An item with fewer words than a shingle
    is found where a document holds exactly these words in a row. NULL items and items without
    words are never found; repeated items are each reported. Rows are not shuffled. Items are
    held in memory one block of bounded size at a time: a benchmark of several blocks adds passes
    over the rows, which are stored in between.
    """
    rows = rows.drop(into)
    kind = items.schema[item].dataType.simpleString()
    items = items.select(F.col(item), F.col(item_text)).where(F.col(item_text).isNotNull())
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = rows.withColumn(into, F.lit(None).cast(f"array<struct<item: {kind}, "
                                                   "containment: double>>"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == block).collect()
        found = _add_leaks(found, text, part, containment, shingle_words, into, kind)
        if block < blocks - 1:
            found = stored(found, "leaks")
    return found.withColumn(into, F.coalesce(into, F.array()))


def _add_leaks(rows: DataFrame, text: str, items: list, containment: float, size: int, into: str,
               kind: str) -> DataFrame:
    numbers: dict[str, int] = {}
    own, lengths = {}, set()
    for at, (_, item_text) in enumerate(items):
        words = WORD.findall(item_text.lower())
        for word in words:
            numbers.setdefault(word, len(numbers))
        if words:
            lengths.add(min(len(words), size))
            own[at] = shingles(words, numbers, min(len(words), size))
    shared = rows.sparkSession.sparkContext.broadcast(
        (numbers, own, lengths, sketch(own, containment), [row[0] for row in items]))
    place = rows.columns.index(text)
    schema = StructType([*rows.schema.fields[:-1], StructField(into, _parse_datatype_string(
        f"array<struct<item: {kind}, containment: double>>"))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, own, lengths, sketches, names = shared.value
        for batch in batches:
            leaks = []
            for value, earlier in zip(batch.column(place), batch.column(batch.num_columns - 1)):
                words = WORD.findall((value.as_py() or "").lower())
                held = set().union(*(shingles(words, numbers, length) for length in lengths))
                candidates = {at for shingle in sketches.keys() & held for at in sketches[shingle]}
                shares = {at: len(own[at] & held) / len(own[at]) for at in sorted(candidates)}
                leaks.append((earlier.as_py() or []) + [
                    {"item": names[at], "containment": share} for at, share in shares.items()
                    if share >= containment])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(leaks, batch.schema.field(into).type)],
                names=batch.schema.names)

    return rows.mapInArrow(search, schema)
