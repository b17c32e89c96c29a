"""Text quality from how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are trained, one on texts labelled good and one on texts labelled
bad. Text compresses better with the dictionary of what it resembles, so the difference between
its two compressed sizes, relative to their sum, tells good from bad. Text that shrinks to almost
nothing with either is mere repetition, so the ratio to the full size counts too; a logistic fit
turns both into a probability. Texts are compressed in blocks, as a dictionary only helps near the start
of a stream, and every block of a text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emporium.llm.calibration import fit_logistic, probability, training_rows

BLOCK = 512
DICTIONARY_BYTES = 112_640


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray


def compressed_sizes(good: bytes, bad: bytes):
    """A function from a text to the normalised difference of its compressed sizes, in per cent,
    and their mean relative to the full size. A text without content has neither."""
    import zstandard

    by_good, by_bad = (zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(data), write_content_size=False,
        write_dict_id=False) for data in (good, bad))

    def sizes(text: str) -> tuple[float, float]:
        body = text.encode()
        with_good = with_bad = 0
        for at in range(0, len(body), BLOCK):
            block = body[at:at + BLOCK]
            with_good += len(by_good.compress(block))
            with_bad += len(by_bad.compress(block))
        both = with_good + with_bad
        return (100 * (with_bad - with_good) / both, both / 2 / len(body)) if both else (0.0, 0.0)

    return sizes


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every whole text cut into blocks."""
    for batch in batches:
        blocks, labels = [], []
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            body = text.as_py().encode()
            found = [body[at:at + BLOCK] for at in range(0, len(body), BLOCK)]
            blocks += found
            labels += [label] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary()), pa.array(labels, pa.int32())],
                                         names=["block", "label"])


def fit_quality(rows: DataFrame, key: str, text: str, labels: DataFrame, limit: int = 6_000,
                blocks: int = 20_000) -> QualityModel:
    """Learn from at most ``limit`` labelled rows; ``labels`` holds the key and 1 for good.

    Half of the rows train the dictionaries, each on ``blocks`` blocks (10 MB) drawn from all over the
    texts by their hash; the other half, scored as whole texts, fits the calibration.
    """
    import zstandard

    train = training_rows(rows, key, text, labels, limit).dropDuplicates().withColumn(
        "first_half", F.xxhash64("text") % 2 == 0).cache()

    def dictionary(label: int) -> bytes:
        drawn = [bytes(row[0]) for row in train.where("first_half").where(
            F.col("label") == label).select("text", "label").mapInArrow(
            text_blocks, "block binary, label int").orderBy(F.xxhash64("block"), "block").limit(
            blocks).select("block").collect()]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, drawn, level=3).as_bytes()
        except zstandard.ZstdError:
            # Too few samples to train on: the texts themselves are the dictionary.
            return b"".join(drawn)[-DICTIONARY_BYTES:]

    try:
        good, bad = dictionary(1), dictionary(0)
        if not good or not bad:
            return QualityModel(good, bad, np.zeros(3))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = compressed_sizes(good, bad)
            for batch in batches:
                found = np.array([sizes(text.as_py()) for text in batch.column(0)]).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)],
                    names=["difference", "size", "label"])

        second = train.where("not first_half").select("text", "label").mapInArrow(
            measure, "difference double, size double, label int").toPandas()
    finally:
        train.unpersist()
    return QualityModel(good, bad, fit_logistic(
        second[["difference", "size"]].to_numpy(), second["label"].to_numpy()))


def score_quality(rows: DataFrame, text: str, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1, higher for text like the good examples) to every row, replacing
    such a column. NULL and empty texts get the score of text that shrinks to nothing."""
    rows = rows.drop("quality")
    place = rows.columns.index(text)
    shared = rows.sparkSession.sparkContext.broadcast(vars(model))
    schema = StructType([*rows.schema.fields, StructField("quality", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = QualityModel(**shared.value)
        sizes = compressed_sizes(model.good, model.bad)
        for batch in batches:
            found = np.array([sizes(value.as_py() or "") for value in batch.column(place)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(probability(found.reshape(-1, 2), model.weights))],
                names=[*batch.schema.names, "quality"])

    return rows.mapInArrow(score, schema)
