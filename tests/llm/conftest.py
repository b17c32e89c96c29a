"""Small texts made up for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import os
import random

import pytest


def prose(seed: int, words: int) -> str:
    """Made-up words in a fixed random order."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 8)))
                    for _ in range(words))


SCHEMA = "doc_id long, text string, shard string, key string, kept string, leaks string"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """NULL, empty, blank, one-word, repeated, nearly equal, accented and very long texts."""
    base = prose(1, 300)
    return [None, "", " \n\t", "word", "it's  a\r\n test", base, base, base + " more",
            "Émile İstanbul ΑΣ café 漢字 <|endoftext|>", prose(2, 40_000), "a " * 5000,
            *(prose(seed, 60) for seed in range(3, 30)), base, "a " * 5000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids from 0, and columns whose names the operators use themselves."""
    rows = [(at, text, "x", None, "y", "z") for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
