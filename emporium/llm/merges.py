"""Byte-pair encoding by replaying the merges over many words at once.

The distinct words of a batch of texts form one long chain of byte tokens. An inverted index leads
from the token that a pair of neighbours would form to every place where they stand. The tokens are
taken up in rank order, each merge is applied at all its places, and only the neighbours of a merged
pair enter the index anew. However often a word occurs, it is encoded once and then remembered.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

# How byte-level vocabularies split text: contractions, letters, digits and other characters, each
# with one leading space, and white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")
# The same for Latin text, which needs no tables of all the world's letters and takes half the time.
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
LATIN_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+"
                        rf"| ?[^\s{LETTERS}{DIGITS}]+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\t-\r -~\xa0-ɏ‐-‧]")
# Words remembered per worker; beyond it the memory starts afresh.
KNOWN_WORDS = 800_000
SLICE_BYTES = 4 << 20
WORD_END, GONE = -1, -2


class Pairs(dict):
    """The token that two neighbours form, or -1, looked up once per pair."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def __missing__(self, pair: tuple[int, int]) -> int:
        first, second = pair
        found = -1 if first < 0 or second < 0 else self.ranks.get(
            self.bytes_of[first] + self.bytes_of[second], -1)
        self[pair] = found
        return found


class Merges:
    """A vocabulary of tokens with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)]
                                    for a in range(256)])
        self.pairs = Pairs(ranks)

    def replay(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers.

        Of a word's pairs the one of lowest rank merges first, the leftmost of equal ones. So when a
        merge brings up a pair of still lower rank, that one is taken up before the other places.
        """
        if not words:
            return []
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        chain = self.byte_ranks[raw]
        chain[ends] = WORD_END
        possible = np.append(self.byte_pairs[raw[:-1], raw[1:]], -1)
        possible[ends] = -1
        possible[ends[ends > 0] - 1] = -1
        places = np.flatnonzero(possible >= 0)
        places = places[np.argsort(possible[places], kind="stable")]
        ranks, firsts = np.unique(possible[places], return_index=True)
        index = {rank: found.tolist() for rank, found in zip(
            ranks.tolist(), np.split(places, firsts[1:]))}

        tokens = chain.tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        pairs = self.pairs
        if len(pairs) > KNOWN_WORDS:
            pairs.clear()
        queue = list(index)
        heapify(queue)
        while queue:
            rank = heappop(queue)
            open_places = index.pop(rank)
            open_places.sort(reverse=True)
            while open_places:
                at = open_places.pop()
                second = after[at]
                if tokens[at] < 0 or pairs[tokens[at], tokens[second]] != rank:
                    continue
                left, right = before[at], after[second]
                after[at], before[right] = right, at
                tokens[at], tokens[second] = rank, GONE
                with_left, with_right = pairs[tokens[left], rank], pairs[rank, tokens[right]]
                for new, start in ((with_left, left), (with_right, at)):
                    if new >= 0:
                        if new in index:
                            index[new].append(start)
                        else:
                            index[new] = [start]
                            heappush(queue, new)
                if open_places and (0 <= with_left < rank or 0 <= with_right < rank):
                    index[rank] = open_places
                    heappush(queue, rank)
                    break
        left = np.array(tokens)
        left = left[left != GONE]
        ends = np.flatnonzero(left == WORD_END).tolist()
        ids = left.astype("<i4").tobytes()
        return [ids[4 * start:4 * end] for start, end in zip(
            [0, *(end + 1 for end in ends)], ends)]


def stretches(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Parts of ``values``, one after another."""
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return values[shift + np.arange(len(shift))]


class Numbers(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts and remembers the ids of their words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        import regex

        self.ranks, self.merges = ranks, Merges(ranks)
        self.latin = pattern == WORD_PATTERN
        self.split = regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids = Numbers(), np.zeros(0, "<i4")
        self.starts = self.lengths = np.zeros(0, np.int64)

    def learn(self, words: list[bytes]) -> None:
        merged = iter(self.merges.replay([word for word in words if word not in self.ranks]))
        ids = [self.ranks[word].to_bytes(4, "little") if word in self.ranks else next(merged)
               for word in words]
        lengths = np.array([len(own) // 4 for own in ids], np.int64)
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(ids), "<i4")))

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        known, found = len(self.numbers), []
        for text in texts.to_pylist():
            text = text or ""
            split = LATIN_WORD.findall if self.latin and not NOT_LATIN.search(text) else self.split
            found.append(array("i", map(self.numbers.__getitem__, split(text))))
        self.learn([word.encode() for word in islice(self.numbers, known, None)])
        words = np.frombuffer(b"".join(found), np.int32)
        lengths = self.lengths[words]
        before = np.append(0, np.cumsum(lengths))
        offsets = before[np.cumsum([0, *map(len, found)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(
            stretches(self.ids, self.starts[words], lengths)))


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file: lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def add_column(rows: DataFrame, column: str, into: str, kind: DataType,
               convert: Callable[[], Callable]) -> DataFrame:
    """Add ``into``, replacing such a column. ``convert()`` is called once per task and gives a
    function from values of ``column`` to an Arrow array; it sees texts in slices of bounded size."""
    others = [name for name in rows.columns if name != into]
    schema = StructType([*(rows.schema[name] for name in others), StructField(into, kind)])
    # Numbered, so that no name of the table can clash.
    rows = rows.select(column, *others).toDF(*map(str, range(len(others) + 1)))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_array = convert()
        for batch in batches:
            source = batch.column(0)
            sizes = source.nbytes // max(len(source), 1)
            step = max(1, SLICE_BYTES // max(sizes, 1))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], to_array(part.column(0))], names=[*others, into])

    return rows.mapInArrow(extend, schema)


def encode_texts(rows: DataFrame, text: str, ranks_path: str, into: str = "ids",
                 pattern: str = WORD_PATTERN) -> DataFrame:
    """Add the token ids of every whole text as ``into``; NULL and empty texts have none.

    Each match of ``pattern`` is encoded by itself and text between matches is skipped. Names of
    special tokens are ordinary text. The vocabulary (a few MB) is read here and broadcast.
    """
    shared = rows.sparkSession.sparkContext.broadcast((read_ranks(ranks_path), {}))

    def encoder() -> Callable[[pa.Array], pa.Array]:
        # Workers keep the broadcast object between tasks, and with it the words they have seen.
        ranks, kept = shared.value
        if "encoder" not in kept:
            kept["encoder"] = Encoder(ranks, pattern)
        return kept["encoder"].encode

    return add_column(rows, text, into, ArrayType(IntegerType()), encoder)


def decode_ids(rows: DataFrame, ids: str, ranks_path: str, into: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for as ``into``; NULL counts as no ids. An id that the
    vocabulary lacks raises an error."""
    shared = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decoder() -> Callable[[pa.Array], pa.Array]:
        tokens = sorted(shared.value.items(), key=lambda item: item[1])
        letters = np.frombuffer(b"".join(token for token, _ in tokens), np.uint8)
        starts, lengths = np.zeros((2, tokens[-1][1] + 1), np.int64)
        ranks = [rank for _, rank in tokens]
        lengths[ranks] = [len(token) for token, _ in tokens]
        starts[1:] = np.cumsum(lengths)[:-1]

        def decode(lists: pa.Array) -> pa.Array:
            ids = lists.flatten().to_numpy()
            if len(ids) and not (0 <= ids.min() and ids.max() < len(lengths) and lengths[ids].all()):
                raise ValueError("an id is not in the vocabulary")
            counts = np.array([0, *pa.compute.list_value_length(lists).fill_null(0).to_pylist()])
            before = np.append(0, np.cumsum(lengths[ids]))
            text = stretches(letters, starts[ids], lengths[ids]).tobytes()
            ends = before[np.cumsum(counts)].tolist()
            return pa.array([text[a:b] for a, b in zip(ends, ends[1:])], pa.binary())

        return decode

    return add_column(rows, ids, into, BinaryType(), decoder)
