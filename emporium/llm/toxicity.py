"""Toxic passages as maximum-scoring segments of word log-odds.

Training compares how many toxic and clean texts hold each word, with a Dirichlet prior that
expects the word's share in the whole corpus, so rare words need evidence before they count.
Words the model does not know fall back to the score of their beginning. A text is scanned once,
in linear time, for every segment whose score cannot be raised by extending or shrinking it.

Random text also has its best segments. Extreme-value theory gives the chance that clean text
of the same length holds segments as good as the best few found; segments too good for chance are
reported as passages, and a logistic fit turns that chance into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, _parse_datatype_string

from emporium.llm.calibration import fit_logistic, probability, training_rows

WORD = re.compile(r"\w+")
BEGINNING = 5
PASSAGES = "array<struct<start: int, end: int, score: double>>"


@dataclass
class ToxicityModel:
    """Scores of words and, with a trailing ``*``, of word beginnings; all are positive."""

    scores: dict[str, float]
    drift: float
    scale: float
    log_k: float
    weights: np.ndarray


def hits(words: list[str], scores: dict[str, float]) -> list[tuple[int, float]]:
    """Places and scores of the words with a score."""
    get = scores.get
    return [(place, score) for place, word in enumerate(words)
            if (score := get(word) or get(word[:BEGINNING] + "*"))]


def maximal_segments(scored: Iterable[tuple[int, float]], drift: float
                     ) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, score)``, every word without a score
    counting ``-drift``. Each candidate remembers the nearest earlier one with a lower sum
    before it, so the scan takes linear time."""
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in scored:
        total -= drift * (place - last - 1)
        first, before, total, last = place, total, total + score, place
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= before:
                back = found[back][4]
            if back < 0 or found[back][3] >= total:
                break
            first, _, before, _, earlier = found[back]
            del found[back:]
            back = earlier
        found.append((first, place, before, total, back))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def surprise(segments: list[tuple[int, int, float]], words: int, model: ToxicityModel) -> float:
    """Minus the log of the chance that clean text holds segments as good as the best few.

    The sum of the ``r`` best normalised scores exceeds ``t`` with a chance of about
    ``exp(-t) t^(r-1) / (r! (r-1)!)``; the most telling ``r`` counts.
    """
    best = total = 0.0
    for r, score in enumerate(sorted((s for _, _, s in segments), reverse=True), 1):
        total += model.scale * score - model.log_k - math.log(words)
        if total <= 0:
            break
        best = max(best, total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r)
                   - math.log(r))
    return best


def word_counts(rows: DataFrame, wanted: set[str] | None = None) -> DataFrame:
    """``unit``, ``toxic``, ``clean`` (texts that hold it) and ``uses`` (in clean texts) of
    words and word beginnings, over ``text`` and ``label``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[Counter] = [Counter(), Counter()]
            uses: Counter = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = Counter(WORD.findall(text.lower()))
                units = words + Counter()
                for word, n in words.items():
                    if len(word) > BEGINNING:
                        units[word[:BEGINNING] + "*"] += n
                if wanted is not None:
                    units = Counter({unit: units[unit] for unit in wanted & units.keys()})
                texts[label].update(units.keys())
                if not label:
                    uses.update(units)
            names = list(texts[0].keys() | texts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64())
                                                 for c in (texts[1], texts[0], uses))],
                names=["unit", "toxic", "clean", "uses"])

    return rows.mapInArrow(count, "unit string, toxic long, clean long, uses long").groupBy(
        "unit").agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "uses")))


def highest_score(toxic: int, clean: int, prior: float, errors: float, steps: int = 40) -> Column:
    """No share of all rows gives a unit of these ``toxic`` and ``clean`` counts a higher score.

    The share moves the weight that both counts gain between a half and a half more than
    ``prior``. Each step takes the best value of every term within a stretch of that range.
    """
    weights = [0.5 + prior * (step / steps) ** 2 for step in range(steps + 1)]
    bounds = []
    for low, high in zip(weights, weights[1:]):
        a, b = F.col("toxic") + high, F.col("clean") + low
        bounds.append(F.log(a / (toxic + prior + 1 - a)) - F.log(b / (clean + prior + 1 - b)) -
                      errors * F.sqrt(1 / a + 1 / (F.col("clean") + high)))
    return F.greatest(*bounds)


def fit_toxicity(rows: DataFrame, key: str, text: str, labels: DataFrame, limit: int = 40_000,
                 prior: float = 20.0, errors: float = 2.0, least_score: float = 1.5) -> ToxicityModel:
    """Learn from at most ``limit`` labelled rows; ``labels`` holds the key and 1 for toxic.

    Word shares for the prior come from all ``rows``; ``prior`` is its weight in texts. They are
    counted for every unit of more than two toxic texts that any share could bring to ``least_score``. A word scores its log-odds less ``errors``
    standard errors and counts from ``least_score`` on. Words without a score cost
    twice what clean text gains per word, so that clean text loses on the whole, as the theory
    asks.
    """
    train = training_rows(rows, key, text, labels, limit).cache()
    try:
        size = {row["label"]: row["count"] for row in train.groupBy("label").count().collect()}
        toxic, clean = size.get(1, 0), size.get(0, 0)
        reachable = highest_score(toxic, clean, prior, errors) >= least_score
        seen = {row["unit"]: row for row in word_counts(train).where("toxic > 2").where(
            reachable).collect()}
        corpus = rows.select(F.coalesce(F.col(text), F.lit("")), F.lit(0))
        shares = {row["unit"]: row["clean"] for row in word_counts(corpus, set(seen)).collect()}
        total = max(rows.count(), 1)

        scores = {}
        for unit, row in seen.items():
            expected = 0.5 + prior * shares.get(unit, 0) / total
            a, b = row["toxic"] + expected, row["clean"] + expected
            odds = math.log(a / (toxic + prior + 1 - a)) - math.log(b / (clean + prior + 1 - b))
            score = odds - errors * math.sqrt(1 / a + 1 / b)
            if score >= least_score:
                scores[unit] = score
        words = max(train.where("label = 0").select(F.sum(F.size(F.split("text", " ")))).first()[0]
                    or 0, 1)
        uses = [(seen[unit]["uses"] / words, score) for unit, score in scores.items()]
        drift = max(2 * sum(share * score for share, score in uses), 0.01)
        model = ToxicityModel(scores, drift, 1.0, 0.0, np.array([0.0, -5.0]))
        texts = train.mapInArrow(_scan(model), "label int, words int, best double, "
                                               "segments array<double>").toPandas()
    finally:
        train.unpersist()
    if not scores or texts["label"].nunique() < 2:
        return model

    # The scale solves sum p(s) exp(scale s) = 1 over the scores of words in clean text.
    normal = texts[texts["label"] == 0]
    rest = max(1 - sum(share for share, _ in uses), 0.0)
    low, high = 1e-3, 5.0
    for _ in range(50):
        middle = (low + high) / 2
        mass = rest * math.exp(-middle * drift) + sum(
            share * math.exp(middle * score) for share, score in uses)
        low, high = (middle, high) if mass < 1 else (low, middle)
    model.scale = low
    some = normal[normal["best"] > 0]
    if len(some):
        # A standard Gumbel variable has the mean 0.5772.
        model.log_k = float(np.clip((low * some["best"] - np.log(some["words"])).mean() - 0.5772,
                                    -12, 0))
    found = np.array([surprise([(0, 0, s) for s in row.segments], max(row.words, 1), model)
                      for row in texts.itertuples()])
    model.weights = fit_logistic(found[:, None], texts["label"].to_numpy())
    return model


def _scan(model: ToxicityModel) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                words = WORD.findall(text.lower())
                found = [s for _, _, s in maximal_segments(hits(words, model.scores), model.drift)]
                rows.append((len(words), max(found, default=0.0), found))
            words, best, segments = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(words, pa.int32()), pa.array(best, pa.float64()),
                 pa.array(segments, pa.list_(pa.float64()))],
                names=["label", "words", "best", "segments"])

    return scan


def score_toxicity(rows: DataFrame, text: str, model: ToxicityModel,
                   least_surprise: float = 4.6) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to every row, replacing such columns.

    A passage gives its first and last word and its score; it is reported where clean text of
    that length holds one as good less than once in a hundred texts. NULL and empty texts have
    none and get the score of a text without any toxic word.
    """
    rows = rows.drop("toxicity", "toxic_passages")
    place = rows.columns.index(text)
    shared = rows.sparkSession.sparkContext.broadcast(vars(model))
    schema = StructType([*rows.schema.fields, StructField("toxicity", DoubleType()),
                         StructField("toxic_passages", _parse_datatype_string(PASSAGES))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                   ("score", pa.float64())]))
        for batch in batches:
            found, passages = [], []
            for value in batch.column(place):
                words = WORD.findall((value.as_py() or "").lower())
                segments = maximal_segments(hits(words, model.scores), model.drift)
                found.append(surprise(segments, max(len(words), 1), model))
                passages.append([
                    {"start": first, "end": last, "score": s} for first, last, s in segments
                    if surprise([(first, last, s)], len(words), model) >= least_surprise])
            scores = probability(np.array(found).reshape(-1, 1), model.weights)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(passages, kind)],
                names=[*batch.schema.names, "toxicity", "toxic_passages"])

    return rows.mapInArrow(score, schema)
