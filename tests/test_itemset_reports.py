"""Frequent itemsets and association rules of the shop's baskets against a plain level-wise
(Apriori) count in Python over the same baskets."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from emporium import jobs
from emporium.plans import products
from emporium.sources.exports import ShopExports


def _apriori(baskets: list[frozenset], minimum: int) -> dict[frozenset, int]:
    found: dict[frozenset, int] = {}
    level = {k: v for k, v in Counter(frozenset([i]) for b in baskets for i in b).items()
             if v >= minimum}
    size = 1
    while level:
        found.update(level)
        size += 1
        candidates = {a | b for a in level for b in level if len(a | b) == size}
        candidates = {c for c in candidates
                      if all(frozenset(x) in level for x in combinations(c, size - 1))}
        counts = Counter(c for b in baskets if len(b) >= size for c in candidates if c <= b)
        level = {c: v for c, v in counts.items() if v >= minimum}
    return found


def test_itemsets_and_rules_match_apriori(spark, odd_dir):
    baskets = [frozenset(r["items"])
               for r in products.baskets(ShopExports(spark, odd_dir).orders).collect()]
    n = len(baskets)
    minimum = max(products.MIN_SUPPORT_BASKETS, math.ceil(products.MIN_SUPPORT_SHARE * n))
    expected = _apriori(baskets, minimum)
    got = {frozenset(r["items"]): r.freq for r in jobs.frequent_itemsets(spark, odd_dir).collect()}
    assert got == expected

    rules = {}
    for items, freq in expected.items():
        for y in items if len(items) > 1 else ():
            antecedent = items - {y}
            confidence = freq / expected[antecedent]
            if confidence >= products.MIN_CONFIDENCE:
                rules[(antecedent, y)] = (confidence,
                                          confidence / (expected[frozenset([y])] / n), freq / n)
    got_rules = {(frozenset(r.antecedent), r.consequent): (r.confidence, r.lift, r.support)
                 for r in jobs.association_rules(spark, odd_dir).collect()}
    assert set(got_rules) == set(rules)
    for key, values in rules.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(got_rules[key], values))
