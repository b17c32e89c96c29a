"""Repeated paragraphs: similar sets against all pairs, odd keys and crowded bands."""

from __future__ import annotations

import random

import numpy as np
import pytest

from emporium.llm import paragraphs
from tests.llm.conftest import prose


def groups(count: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest member of each one's connected group."""
    group = list(range(count))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if own == high else own for own in group]
    return group


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_links_connect_the_same_sets_as_comparing_all_pairs(similarity):
    rng = random.Random(9)
    families = [rng.sample(range(400), 21) for _ in range(12)]
    sets = [frozenset(rng.sample(own, 21 - rng.randint(0, 4)) + rng.sample(range(400), rng.randint(
        0, 3))) for own in families for _ in range(25)]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)
             if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    links = paragraphs.similar_links(sets, similarity)
    assert len(links) < len(sets)
    assert groups(len(sets), links) == groups(len(sets), pairs)


def test_linked_values_get_the_smallest_of_their_group():
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    held = {value for link in links for value in link}
    group = groups(300, links)
    assert paragraphs.linked_groups(links) == {value: group[value] for value in held}
    assert paragraphs.linked_groups([]) == {}


def test_telling_shingles_are_the_lowest_different_ones():
    hashes = np.array([[5, 1, 4, 2, 3], [7, 7, 2, 2, 9], [6, 6, 6, 6, 6]], np.uint64)
    assert paragraphs.telling_shingles(hashes, 3).tolist() == [[1, 2, 3], [2, 7, 9], [6, 6, 6]]


@pytest.mark.parametrize("crowded", [3, 100_000])
def test_rows_without_a_key_or_with_the_same_key_hold_paragraphs(spark, monkeypatch, crowded):
    monkeypatch.setattr(paragraphs, "CROWDED", crowded)
    shared = [prose(50 + at, 90) for at in range(3)]
    keys = [(None, 8), (5, 5), (None, None)]
    rows = [(key, f"{prose(2 * at, 80)} {shared[at]} {prose(99 + 2 * at + side, 80)}{side}")
            for at, pair in enumerate(keys) for side, key in enumerate(pair)]
    rows += [(20 + at, f"{prose(300 + at, 60)} {shared[0]} {prose(400 + at, 60)}")
             for at in range(12)]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(
        rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {row["doc_id"] for row in found} == {None, 5, 8, *range(20, 32)}
    kept = [row for row in found if not row["removed"]]
    # A paragraph at the edge of a passage may be alike in some of the copies only.
    assert {row["doc_id"] for row in kept} >= {8, 5, None}
    assert {row["doc_id"] for row in found if row["removed"]} >= {None, 5, *range(20, 32)}
    assert all(row["keep_id"] == row["doc_id"] for row in kept)
