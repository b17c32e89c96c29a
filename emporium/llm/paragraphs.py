"""Paragraphs that repeat across documents, found by MinHash banding.

Copied passages rarely keep their line breaks, so paragraphs are chosen by content. All have the
same number of words and may overlap: of as many neighbouring places as a paragraph has words, one
starts at the place whose following words have the lowest hash. Those are the same in every copy
of a passage, so one that is nearly twice as long as a paragraph always holds a common one,
whatever surrounds it. Paragraphs that agree in the minimum hashes of a band collide;
the number of bands is tuned to the wanted recall. Bands of one hash need the fewest for it. Colliding paragraphs that share a rare shingle are
verified by the exact Jaccard similarity of their shingle sets, and connected components of the verified
links form the groups of which one document keeps its paragraph.

Similar sets can only differ in few shingles. So in any fixed order of all shingles, the first few of
one set and those of the other have one in common. This spares most comparisons within a band, and it
deals the paragraphs of a crowded band out to many tasks without losing a pair.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.bitfilter import flag_possible, key_bits
from emporium.llm.storage import stored
from emporium.operators.graph import connected_components

SHINGLE = 5
BAND_ROWS = 1
TEXT_BLOCK = 64
# Paragraphs that one task compares at most, as it holds about 2 KB for each. A larger band is dealt out
# by shingles as well, which stores each of its paragraphs several times.
CROWDED = 100_000
ODD = np.random.default_rng(3).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def bands_for(similarity: float, recall: float) -> int:
    """Bands needed for a pair of that similarity to collide with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** BAND_ROWS))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD[0]
    return values ^ (values >> np.uint64(29))


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """From the codes of words, along the last axis, to those of their shingles."""
    n = codes.shape[-1] - SHINGLE + 1
    return mixed(sum(codes[..., k:k + n] * ODD[k + 1] for k in range(SHINGLE)))


def slide(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The lowest or highest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = reduce(values[:-step], values[step:])
        done += step
    return values


def cut_paragraphs(text: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words and shingles of a text, and the first word of each paragraph of ``size`` words.

    Words are separated by ASCII white space and compared in lower case. The first and the last
    words of a text are paragraphs too. A text shorter than a paragraph has none.
    """
    words = text.lower().encode().split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    if len(words) < size:
        return codes, codes[:0], np.zeros(0, np.int64)
    hashes = shingle_hashes(codes)
    n = len(words) - size + 1
    parts = [*range(0, size - SHINGLE, SHINGLE), size - SHINGLE]
    whole = np.zeros(n, np.uint64)
    for part in parts:
        whole = mixed(whole + hashes[part:part + n])
    width = min(size, n)
    edge = np.zeros(width - 1, np.uint64)
    lowest = slide(np.maximum, np.concatenate(
        (edge, slide(np.minimum, whole, width), edge)), width) == whole
    lowest[[0, -1]] = True
    starts = np.flatnonzero(lowest)
    # A line repeated over and over gives equal paragraphs; some of them cover it.
    own, place = whole[starts], starts // (size // 2)
    fresh = (own[1:] != own[:-1]) | (place[1:] != place[:-1])
    return codes, hashes, starts[np.concatenate(([True], fresh))]


def over_paragraphs(reduce: np.ufunc, values: np.ndarray, starts: np.ndarray,
                    size: int) -> np.ndarray:
    """Reduce the hashes of the shingles that lie wholly inside each paragraph."""
    places = np.column_stack((starts, starts + size - SHINGLE + 1)).ravel()
    return reduce.reduceat(np.append(values, values[-1]), places)[::2]


def telling_count(shingles: int, similarity: float) -> int:
    """Of sets that similar, this many first shingles in any fixed order always share one."""
    return shingles - math.ceil(similarity * shingles) + 1


def telling_shingles(hashes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` lowest different hashes of each row; a row with fewer repeats its lowest."""
    ordered = np.sort(hashes, axis=1)
    again = np.zeros(ordered.shape, bool)
    again[:, 1:] = ordered[:, 1:] == ordered[:, :-1]
    places = np.argsort(again, axis=1, kind="stable")[:, :count]
    lowest = np.take_along_axis(ordered, places, 1)
    return np.where(np.take_along_axis(again, places, 1), ordered[:, :1], lowest)


def similar_links(sets: Sequence[frozenset], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity is at least ``similarity``.

    Each set is compared with those that share one of its rarest shingles, and only until one of
    each connected group is found to be similar.
    """
    held = Counter(chain.from_iterable(sets))
    group, links = list(range(len(sets))), []
    index: defaultdict[int, dict[int, list[int]]] = defaultdict(dict)

    def find(row: int) -> int:
        while group[row] != row:
            group[row] = row = group[group[row]]
        return row

    for row, own in enumerate(sets):
        rare = sorted(own, key=lambda shingle: (held[shingle], shingle))
        for shingle in rare[:telling_count(len(own), similarity)]:
            groups = index[shingle]
            for name, rows in list(groups.items()):
                if find(name) == find(row):
                    continue
                for other in rows:
                    common = len(own & sets[other])
                    if common >= similarity * (len(own) + len(sets[other]) - common):
                        group[find(row)] = find(name)
                        links.append((row, other))
                        break
            groups.setdefault(find(row), []).append(row)
    return links


def linked_groups(links: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Every linked value with the smallest value of its connected group."""
    group: dict[int, int] = {}

    def find(value: int) -> int:
        while group.setdefault(value, value) != value:
            group[value] = value = group[group[value]]
        return value

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        group[high] = low
    return {value: find(value) for value in list(group)}


def repeated_paragraphs(rows: DataFrame, key: str, text: str, similarity: float = 0.8,
                        recall: float = 0.99, least_words: int = 25) -> DataFrame:
    """Every paragraph of ``least_words`` that another row holds too, alike in at least
    ``similarity`` of shingles.

    A passage of ``2 * least_words - 1`` words or more that rows share word for word is always
    found, a shorter one only if the same paragraph is chosen in both. Up to ``least_words - 1``
    words at either end of a passage may lie outside its paragraphs. Paragraphs of a text may
    overlap. ``least_words`` is at least 5.

    Columns: ``key``, ``start`` (its first word), ``words``, ``paragraph_id`` (its group),
    ``keep_id`` (the smallest key that holds it) and ``removed``, true in all other rows. Rows without
    a key keep a paragraph only if no row with one holds it. Rows with the same key and different
    texts are different rows; those equal in both count as one. NULL and short texts hold none;
    repeats within one text alone are not reported. ``rows`` is read twice.
    """
    bands = bands_for(similarity, recall)
    kind = rows.schema[key].dataType.simpleString()
    telling = telling_count(least_words - SHINGLE + 1, similarity)
    texts = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("key", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, value in enumerate(batch.column(1)):
                _, hashes, starts = cut_paragraphs(value.as_py(), least_words)
                if len(starts):
                    minima = [over_paragraphs(np.minimum, hashes * odd, starts, least_words)
                              for odd in ODD[8:8 + BAND_ROWS * bands]]
                    keys = [mixed(sum(minima[BAND_ROWS * b + r] * ODD[r + 1]
                                      for r in range(BAND_ROWS)) + np.uint64(b))
                            for b in range(bands)]
                    found.append((np.full(len(starts), at), starts, over_paragraphs(
                        np.add, hashes, starts, least_words), np.column_stack(keys)))
            if found:
                at, starts, ids, keys = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), batch.column(2).take(pa.array(at)),
                     pa.array(starts, pa.int32()),
                     pa.array(ids.view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(keys.ravel().view(np.int64), bands).cast(
                         pa.list_(pa.int64()))],
                    names=["key", "row", "start", "id", "bands"])

    def word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = np.arange(least_words)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXT_BLOCK):
                ids, own = [], []
                for value in batch.column(0)[at:at + TEXT_BLOCK]:
                    codes, hashes, starts = cut_paragraphs(value.as_py(), least_words)
                    if len(starts):
                        ids.append(over_paragraphs(np.add, hashes, starts, least_words))
                        own.append(codes[starts[:, None] + inside].astype(np.uint32))
                if ids:
                    ids, own = np.concatenate(ids), np.concatenate(own)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids.view(np.int64)), pa.Array.from_buffers(
                            pa.binary(4 * least_words), len(ids), [None, pa.py_buffer(own)]).cast(
                            pa.binary())], names=["id", "own"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members of crowded bands, once under each of their telling shingles."""
        for batch in batches:
            if batch.num_rows:
                bands = batch.column(0).to_numpy().view(np.uint64)
                codes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32)
                found = telling_shingles(shingle_hashes(codes.astype(np.uint64).reshape(
                    -1, least_words)), telling)
                fresh = np.ones(found.shape, bool)
                fresh[:, 1:] = found[:, 1:] != found[:, :1]
                parts = mixed(found + mixed(bands)[:, None])[fresh]
                rows = pa.array(np.nonzero(fresh)[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.view(np.int64)), batch.column(1).take(rows),
                     batch.column(2).take(rows)], names=["band", "id", "own"])

    def members_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        bands, ids, own = (column.to_pylist() for column in batch.columns)
        codes = np.frombuffer(b"".join(own), np.uint32).reshape(-1, least_words)
        return zip(bands, ids, shingle_hashes(codes.astype(np.uint64)).tolist())

    def verify_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Similar paragraphs of each band, under the smallest of their group: chains of links would
        take many more rounds to join. Bands arrive in order; the last one of a batch may go on in
        the next."""
        open_band, ids, sets = None, [], []
        for rows in chain(map(members_of, batches), [[(None, None, ())]]):
            found = []
            for band, paragraph, own in rows:
                if band != open_band:
                    found += linked_groups([(ids[a], ids[b]) for a, b in similar_links(
                        sets, similarity)]).items()
                    open_band, ids, sets = band, [], []
                ids.append(paragraph)
                sets.append(frozenset(own))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*found)], names=["node", "token"])

    spans = stored(texts.mapInArrow(
        cut, f"key {kind}, row long, start int, id long, bands array<long>"), "paragraphs")
    banded = spans.select("row", "id", F.explode("bands").alias("band"))
    # Overlapping paragraphs of one text often collide; only a band of several texts can tell.
    colliding = stored(banded.groupBy("band").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.min("row").alias("first"),
        F.max("row").alias("last")).where("low != high and first != last").select(
        F.col("band").alias("_band")), "colliding-bands")
    members = stored(flag_possible(banded, key_bits(colliding, F.col("_band")), "_open",
                                   F.col("band")).where("_open").join(
        colliding, F.col("band") == F.col("_band"), "left_semi").select("band", "id").distinct(),
        "band-members")
    sets = flag_possible(texts.select("text").mapInArrow(word_codes, "id long, own binary"),
                         key_bits(members, F.col("id")), "_open", F.col("id")).where("_open")
    sets = sets.groupBy("id").agg(F.first("own").alias("own"))
    crowded = stored(members.groupBy("band").count().where(F.col("count") > CROWDED).select("band"),
                     "crowded-bands")

    def with_sets(rows: DataFrame) -> DataFrame:
        return rows.join(sets, "id").select("band", "id", "own")

    if crowded.isEmpty():
        compared = with_sets(members)
    else:
        compared = with_sets(members.join(crowded, "band", "left_anti")).unionByName(
            with_sets(members.join(crowded, "band", "left_semi")).mapInArrow(
                deal, "band long, id long, own binary"))
    links = stored(compared.repartition("band").sortWithinPartitions("band").mapInArrow(
        verify_bands, "node long, token long"), "paragraph-links")
    groups = connected_components(links.select("node").distinct(), links, "node", "token")

    # Only paragraphs with a link take part in the join; all others are groups of their own.
    flagged = flag_possible(spans.drop("bands"), key_bits(groups, F.col("node")), "_open",
                            F.col("id"))
    grouped = flagged.where("not _open").withColumn("paragraph_id", F.col("id")).unionByName(
        flagged.where("_open").join(groups, F.col("id") == F.col("node"), "left").withColumn(
            "paragraph_id", F.coalesce("component", "id")).drop("node", "component")).drop("_open")
    holder = F.struct(F.col("key").isNull(), "key", "row")
    repeats = stored(grouped.groupBy(F.col("paragraph_id").alias("_group")).agg(
        F.min(holder).alias("_keeper"), F.min("row").alias("_first"), F.max("row").alias(
            "_last")).where("_first != _last").select(
        "_group", F.col("_keeper.key").alias("keep_id"), F.col("_keeper.row").alias("_row")),
        "repeated-paragraphs")
    found = flag_possible(grouped, key_bits(repeats, F.col("_group")), "_open",
                          F.col("paragraph_id")).where("_open").join(
        repeats, F.col("paragraph_id") == F.col("_group"))
    return found.select(
        F.col("key").alias(key), F.col("start"), F.lit(least_words).alias("words"), "paragraph_id",
        "keep_id", (F.col("row") != F.col("_row")).alias("removed"))
