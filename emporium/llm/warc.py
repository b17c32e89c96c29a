"""Web pages to WARC archives and back, with segmented records and repeated payloads.

Writing gives each page a ``response`` record, or a ``revisit`` record where an earlier page has
the same payload. Payloads go out in chunked transfer framing, as servers send them, and a record
longer than a segment continues in ``continuation`` records. Reading groups the continuations
by the record they belong to, orders them by segment number, checks the stated total length and
only then decodes the chunks.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.copies import mark_copies
from emporium.llm.records import BATCH_BYTES, small_slices
from emporium.llm.storage import open_file, stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD_SCHEMA = ("record_id string, type string, uri string, refers_to string, digest string, "
                 "segment int, total_length long, block binary")


def mark_revisits(pages: DataFrame, key: str, html: str, least_bytes: int = 100) -> DataFrame:
    """Add ``record_type`` (``response`` or ``revisit``) and ``refers_to`` to every page.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest key is
    the response the others refer to. Shorter payloads are always responses.
    """
    marked = mark_copies(pages.drop("record_type", "refers_to"), key, html, keep_largest=False)
    revisit = ~F.col("kept") & (F.octet_length(html) >= least_bytes)
    return marked.withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("keep_id"))}).drop("keep_id", "group_size", "kept")


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as its own gzip member; headers without a value are left out."""
    lines = [f"{name}: {str(value).replace(chr(13), ' ').replace(chr(10), ' ')}"
             for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def chunked(payload: bytes, size: int = 8192) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for at in range(0, len(payload), size)
             if (part := payload[at:at + size])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """Decode chunked transfer framing; raises an error where a chunk is cut short."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk cut short")
        parts.append(body[line + 2:at])
        at += 2


def write_archives(pages: DataFrame, key: str, url: str, html: str, folder: str,
                   segment_bytes: int = 16384) -> DataFrame:
    """Write one archive per task from pages marked by ``mark_revisits``; returns their paths.

    NULL html is an empty payload. A record's id holds the page's key and its payload's digest, so
    different pages may share a key or lack one. Equal rows with a payload too short for revisits
    get equal records. Names are unique to an attempt and only archives of finished tasks are
    listed. ``segment_bytes`` of less than 1024 is refused.
    """
    if segment_bytes < 1024:
        raise ValueError("a segment must hold 1024 bytes or more")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        import uuid
        from urllib.parse import quote

        def name(digest: str, page: str | None) -> str:
            return f"<urn:page:{digest}{'' if page is None else ':' + quote(page, safe='')}>"

        path, file = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for columns in small_slices(batch):
                file = file or open_file(path, "w")
                for row_key, uri, kind, refers_to, text in zip(*columns):
                    payload = text.encode()
                    digest = hashlib.sha256(payload).hexdigest()
                    own = name(digest, row_key)
                    if kind == "revisit":
                        own = name(f"{digest}-{uuid.uuid4().hex}", row_key)
                        block = f"{HTTP}Content-Length: {len(payload)}\r\n\r\n".encode()
                    else:
                        block = f"{HTTP}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(
                            payload)
                    whole = len(block) <= segment_bytes
                    file.write(record({
                        "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Target-URI": uri,
                        "WARC-Date": "1970-01-01T00:00:00Z",
                        "WARC-Payload-Digest": f"sha256:{digest}",
                        "WARC-Refers-To": name(digest, refers_to) if kind == "revisit" else None,
                        "WARC-Profile": PROFILE if kind == "revisit" else None,
                        "WARC-Segment-Number": None if whole else 1,
                        "Content-Type": "application/http; msgtype=response"},
                        block[:segment_bytes]))
                    for n, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
                        last = at + segment_bytes >= len(block)
                        file.write(record({
                            "WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{n}>",
                            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Number": n,
                            "WARC-Segment-Origin-ID": own,
                            "WARC-Segment-Total-Length": len(block) if last else None},
                            block[at:at + segment_bytes]))
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    rows = pages.select(F.col(key).cast("string"), F.col(url).cast("string"), "record_type",
                        F.col("refers_to").cast("string"), F.coalesce(F.col(html), F.lit("")))
    return stored(rows.toDF("key", "url", "kind", "refers_to", "html").mapInArrow(
        write, "path string"), "archives")


def read_records(archives: DataFrame) -> DataFrame:
    """The records of the listed archives as stored, one task streaming each archive."""

    def parse(file) -> Iterator[tuple]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError("no record where one should start")
            found = {}
            while (line := file.readline().strip()):
                name, _, value = line.decode().partition(":")
                found[name.lower()] = value.strip()
            block = file.read(int(found["content-length"]))
            file.read(4)
            total = found.get("warc-segment-total-length")
            yield (found.get("warc-segment-origin-id", found["warc-record-id"]),
                   found["warc-type"], found.get("warc-target-uri"),
                   found.get("warc-refers-to"), found.get("warc-payload-digest"),
                   int(found.get("warc-segment-number", 0)), total and int(total), block)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.string()] * 5, pa.int32(), pa.int64(), pa.binary()]
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_file(path, "r") as raw, gzip.open(raw) as file:
                    for row in parse(file):
                        rows.append(row)
                        held += len(row[-1])
                        if held > BATCH_BYTES:
                            yield as_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    return archives.repartitionByRange(max(archives.count(), 1), "path").mapInArrow(
        read, RECORD_SCHEMA)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records from segments: ``record_id``, ``type``, ``uri``, ``refers_to``, ``digest``,
    ``block`` and ``complete``.

    Records that were never segmented pass straight through. A segmented one is complete when
    its segments run from 1 without gaps and add up to the total length the last one states.
    """
    columns = ["record_id", "type", "uri", "refers_to", "digest"]
    whole = records.where("segment = 0").select(*columns, "block", F.lit(True).alias("complete"))
    first = [F.max_by(name, F.col("segment") == 1).alias(name) for name in columns[1:]]
    joined = records.where("segment > 0").groupBy("record_id").agg(
        *first, F.max("total_length").alias("total"), F.max("segment").alias("last"),
        F.count("segment").alias("parts"),
        F.expr("listagg(block) within group (order by segment)").alias("block"))
    return whole.unionByName(joined.select(*columns, "block", F.coalesce(
        (F.col("parts") == F.col("last")) & (F.octet_length("block") == F.col("total")),
        F.lit(False)).alias("complete")))


def read_pages(records: DataFrame) -> DataFrame:
    """Payloads of reassembled records: ``page`` (its key as text, NULL where it has none),
    ``record_type``, ``refers_to`` (likewise), ``payload`` (NULL for revisits), ``payload_bytes``
    and ``payload_digest``, both of the full payload. An incomplete record raises an error."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record_id, complete, block in zip(*(batch.column(i).to_pylist() for i in (0, 4, 5))):
                if not complete:
                    raise ValueError(f"{record_id} lacks segments")
                head, _, body = block.partition(b"\r\n\r\n")
                fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
                length = fields.get(b"content-length")
                payload = unchunked(body) if b"transfer-encoding" in fields else None
                rows.append((payload, int(length) if payload is None else len(payload)))
            payloads, sizes = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64())],
                names=["page", "record_type", "refers_to", "digest", "payload", "payload_bytes"])

    def page(name: str) -> Column:
        own = r"^<urn:page:[^:]*:(.*)>$"
        return F.when(F.col(name).rlike(own), F.url_decode(F.regexp_extract(name, own, 1)))

    parts = records.select(
        page("record_id").alias("page"), "type", page("refers_to").alias("refers_to"), "digest",
        "complete", "block")
    decoded = parts.mapInArrow(decode, "page string, record_type string, refers_to string, "
                                       "digest string, payload binary, payload_bytes long")
    return decoded.withColumn("payload_digest", F.coalesce(
        F.sha2("payload", 256), F.regexp_extract("digest", "sha256:(.*)", 1))).drop("digest")
