"""Tokenised texts as length-delimited binary records with an offset index.

A data file is a run of records, each framed as

    length (8 bytes) | masked CRC-32 of the length (4) | payload | masked CRC-32 of it (4)

with all numbers little-endian. A payload holds the row's key (8 bytes, signed), the bytes per
token id (1 byte, 2 or 4) and the ids. The index file beside it lists the 8-byte offset of every
record, so a loader can read records in any order without scanning. Files follow each other in key
order. Masking rotates the checksum right by 15 bits and adds a constant, so that a checksum stored
in data that is itself checksummed does no harm.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import open_file, stored
from emporium.llm.tokens import text_encoder

MASK_DELTA = 0xA282EAD8
NO_KEY = -(1 << 63)
BATCH_BYTES = 8 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload))))


def read_frame(file) -> bytes:
    """The next record's payload; a record that is cut short or damaged raises an error."""
    head = file.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    length = struct.unpack("<Q", head[:8])[0]
    body = file.read(length + 4)
    if len(body) < length + 4 or struct.unpack("<I", body[length:])[0] != masked_crc(
            body[:length]):
        raise ValueError("damaged record")
    return body[:length]


def write_token_files(rows: DataFrame, key: str, text: str, tokenizer_path: str, folder: str,
                      end_id: int) -> DataFrame:
    """Write every text's token ids, ``end_id`` appended, in ascending order of ``key``.

    NULL counts as the empty text, and rows without a key come first. Returns one row per file:
    ``part`` (files in key order), ``path``, ``index_path``, ``records`` and ``tokens``. File
    names are unique to an attempt and only files of finished tasks are listed, so retried or
    duplicated tasks leave no double records.
    """
    encoder = text_encoder(rows.sparkSession, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyspark import TaskContext

        encode, part = encoder(), TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.rec"
        data = index = None
        records = tokens = offset = 0
        for batch in batches:
            for keys, texts in small_slices(batch):
                if data is None:
                    data, index = open_file(path, "w"), open_file(path + ".idx", "w")
                for row_key, ids in zip(keys, encode(texts)):
                    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                    width = 2 if ids.max() < 1 << 16 else 4
                    record = frame(struct.pack("<qB", NO_KEY if row_key is None else row_key,
                                               width) + ids.astype(f"<u{width}").tobytes())
                    data.write(record)
                    index.write(struct.pack("<Q", offset))
                    offset, records, tokens = (offset + len(record), records + 1,
                                               tokens + len(ids))
        if data is not None:
            data.close()
            index.close()
            yield pa.RecordBatch.from_pydict({
                "part": [part], "path": [path], "index_path": [path + ".idx"],
                "records": [records], "tokens": [tokens]})

    body = rows.select(F.col(key).cast("long").alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = body.repartitionByRange(F.asc("key")).sortWithinPartitions("key")
    return stored(ordered.mapInArrow(
        write, "part long, path string, index_path string, records long, tokens long"),
        "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the listed files back: ``key``, ``start`` (ids of all records before) and ``ids``
    (little-endian unsigned 32-bit integers). One task reads a file as a stream."""
    count = max(files.count(), 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", "index_path", F.coalesce(
        F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, found, held = row["start"], [], 0
                with open_file(row["index_path"], "r") as index:
                    offsets = np.frombuffer(index.read(), "<u8")
                with open_file(row["path"], "r") as data:
                    for offset in offsets:
                        if data.tell() != offset:
                            data.seek(int(offset))
                        payload = read_frame(data)
                        key, width = struct.unpack_from("<qB", payload)
                        ids = np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4")
                        found.append((None if key == NO_KEY else key, start, ids.tobytes()))
                        start, held = start + len(ids), held + 4 * len(ids)
                        if held > BATCH_BYTES:
                            yield as_batch(found)
                            found, held = [], 0
                if found:
                    yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        keys, starts, ids = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
            names=["key", "start", "ids"])

    return placed.repartitionByRange(count, "part").mapInArrow(
        read, "key long, start long, ids binary")


def small_slices(batch: pa.RecordBatch) -> Iterator[list[list]]:
    """The columns of a batch as lists, cut so that the last one, the texts, stays small."""
    size = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, size):
        yield [column.to_pylist() for column in batch.slice(at, size).columns]
