"""What the trained filters learn from. All texts and labels are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from emporium.llm import quality, toxicity
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def late_marks(spark):
    """Long texts that differ by their label only after 9,000 characters."""
    rng = random.Random(3)
    ends = ["smooth calm bright gentle river".split(), "zxq qqzx krrt vvxz wkkq".split()]
    rows = []
    for at in range(240):
        start = prose(at, 2200)
        assert len(start) > 9000
        rows.append((at, f"{start} {' '.join(rng.choices(ends[at % 2], k=400))}", at % 2))
    return spark.createDataFrame(rows, "doc_id long, text string, bad int").cache()


def test_marks_late_in_long_texts_are_learned(late_marks):
    train, held = late_marks.where("doc_id < 160"), late_marks.where("doc_id >= 160")
    toxic = toxicity.fit_toxicity(train, "doc_id", "text", train.select("doc_id", "bad"))
    scored = toxicity.score_toxicity(held, "text", toxic)
    assert scored.where("(toxicity >= 0.5) = (bad = 1)").count() == 80
    good = quality.fit_quality(train, "doc_id", "text",
                               train.select("doc_id", (1 - F.col("bad")).alias("good")))
    scored = quality.score_quality(held, "text", good)
    assert scored.where("(quality >= 0.5) = (bad = 0)").count() >= 76


def test_no_unit_that_could_reach_the_least_score_is_left_out(spark):
    rng, toxic, clean, prior, errors = random.Random(7), 400, 3000, 20.0, 2.0
    rows = [(rng.randint(3, 400), int(3000 * rng.random() ** 4)) for _ in range(500)]
    bounds = spark.createDataFrame(rows, "toxic long, clean long").select(
        "*", toxicity.highest_score(toxic, clean, prior, errors)).collect()
    for t, c, bound in bounds:
        for share in range(101):
            a, b = (n + 0.5 + prior * share / 100 for n in (t, c))
            score = math.log(a / (toxic + prior + 1 - a)) - math.log(
                b / (clean + prior + 1 - b)) - errors * math.sqrt(1 / a + 1 / b)
            assert score <= bound + 1e-9
