"""Operators checked against brute-force versions on small rows built here, with ties, NULLs
and one key holding a large share of the rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.dedup import keep_latest_per_key, keep_one_per_key
from emporium.operators.graph import connected_components
from emporium.operators.indexing import with_consecutive_index, with_row_index
from emporium.operators.itemsets import (association_rules, fp_growth, frequent_itemsets,
                                         pair_counts)
from emporium.operators.merge import upsert_latest
from emporium.operators.ranking import count_below, dense_rank_by, top_k, top_k_per_group
from emporium.operators.scan import running_by_key


def _values(seed=3, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = None if i % 37 == 0 else float(rng.choice([0, 0, 0, 1, 2, 5, 8, 13, 21, 34]))
        rows.append((i, v))
    return rows


def test_dense_rank_matches_window(spark):
    df = spark.createDataFrame(_values(), "id long, v double").repartition(7)
    got = {r.id: r.rank for r in dense_rank_by(df, "v", "rank").collect()}
    expected = {r.id: r.rank for r in df.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("v")))).collect()}
    assert got == expected


def test_count_below_matches_brute_force(spark):
    rows = _values(5)
    df = spark.createDataFrame(rows, "id long, v double").repartition(5)
    got = {r.id: r.below for r in count_below(df, "v", "below").collect()}
    got_desc = {r.id: r.above for r in count_below(df, "v", "above", descending=True).collect()}
    present = [v for _, v in rows if v is not None]
    for i, v in rows:
        if v is None:
            assert got[i] is None
        else:
            assert got[i] == sum(1 for w in present if w < v)
            assert got_desc[i] == sum(1 for w in present if w > v)


def test_consecutive_index_is_gapless_and_ordered(spark):
    rows = [(i % 13, f"k{i % 7}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(9)
    keyed = with_consecutive_index(df, [F.col("a"), F.col("b"), F.col("c")], "key",
                                   partitions=6).collect()
    assert sorted(r.key for r in keyed) == list(range(1, 501))
    ordered = [(r.a, r.b, r.c) for r in sorted(keyed, key=lambda r: r.key)]
    assert ordered == sorted(rows)


def test_row_index_numbers_every_row_once(spark):
    df = spark.range(0, 1000, numPartitions=8)
    got = sorted(r.ix for r in with_row_index(df, "ix", start=10).collect())
    assert got == list(range(10, 1010))


def test_running_by_key_splits_a_hot_key_and_matches_window(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = 7 if i % 3 == 0 else rng.randint(1, 60)
        amount = None if i % 41 == 0 else float(rng.randint(1, 9))
        rows.append((key, i * 10 + rng.randint(0, 9), f"b{i:05d}", amount))
    df = spark.createDataFrame(rows, "k long, t long, b string, amount double")
    got = running_by_key(df, "k", ["t", "b"], "amount", "t", partitions=12)
    w = Window.partitionBy("k").orderBy("t", "b")
    expected = df.select(
        "k", "b", F.row_number().over(w).alias("seq"),
        F.sum(F.coalesce("amount", F.lit(0.0))).over(
            w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_sum"),
        F.lag("t").over(w).cast("double").alias("previous_mark"))
    left = Counter(tuple(r) for r in got.select("k", "b", "seq", "running_sum",
                                                "previous_mark").collect())
    right = Counter(tuple(r) for r in expected.collect())
    assert left == right
    hot_parts = got.where("k = 7").select(F.spark_partition_id()).distinct().count()
    assert hot_parts > 1


def _union_find(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for node, token in edges:
        by_token.setdefault(token, []).append(node)
    for nodes in by_token.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in range(n_nodes):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_connected_components_long_chain_and_shared_token(spark):
    n = 300
    edges = [(i, f"chain{i // 2}") if i % 2 == 0 else (i, f"chain{(i - 1) // 2}")
             for i in range(0, 200)]
    edges += [(i, f"link{i}") for i in range(1, 200, 2)] + [(i + 1, f"link{i}")
                                                            for i in range(1, 199, 2)]
    edges += [(i, "shared-device") for i in range(200, 280)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    got = {r.node: r.component for r in connected_components(
        nodes, spark.createDataFrame(edges, "node long, token string"), "node",
        "token").collect()}
    assert got == _union_find(n, edges)
    assert got[199] == 0


def _brute_itemsets(baskets, min_count):
    counts = Counter()
    for basket in baskets:
        items = sorted(set(basket))
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def _baskets(seed=2, n=300):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        size = rng.choice([1, 1, 2, 2, 3, 4])
        out.append(rng.sample(range(1, 12), size))
    return out


def test_pair_counts_match_brute_force(spark):
    baskets = _baskets()
    rows = [(f"o{i}", item) for i, b in enumerate(baskets) for item in set(b)]
    df = spark.createDataFrame(rows, "order_id string, item int")
    for minimum in (1, 3):
        got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(
            df, ["order_id"], "item", minimum).collect()}
        expected = {k: v for k, v in _brute_itemsets(baskets, minimum).items() if len(k) == 2}
        assert got == expected


def test_fp_growth_sets_and_rules_match_brute_force(spark):
    baskets = _baskets(4)
    df = spark.createDataFrame([(sorted(set(b)),) for b in baskets], "items array<int>")
    model = fp_growth(df, "items", 12, len(baskets), min_confidence=0.05)
    got = {tuple(r["items"]): r.freq for r in frequent_itemsets(model).collect()}
    expected = _brute_itemsets(baskets, 12)
    assert got == expected
    rules = association_rules(model).collect()
    expected_rules = {(tuple(x for x in s if x != y), y) for s in expected for y in s
                      if len(s) > 1 and expected[s] / expected[tuple(x for x in s if x != y)]
                      >= 0.05}
    assert {(tuple(r.antecedent), r.consequent) for r in rules} == expected_rules
    for r in rules:
        s = tuple(sorted(r.antecedent + [r.consequent]))
        assert r.confidence == expected[s] / expected[tuple(r.antecedent)]
        assert abs(r.lift - r.confidence / (expected[(r.consequent,)] / len(baskets))) < 1e-9
        assert abs(r.support - expected[s] / len(baskets)) < 1e-12


def test_top_k_and_top_k_per_group(spark):
    rows = [(g, i, float(i % 5)) for g in ("a", "b", "c") for i in range(20)] + [("a", 99, None)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    head = top_k(df, 4, [F.desc_nulls_last("v"), F.asc("id")]).orderBy("position").collect()
    assert [(r.position, r.id) for r in head] == [(1, 4), (2, 4), (3, 4), (4, 9)]
    per = top_k_per_group(df, ["g"], 2, [F.desc_nulls_last("v"), F.asc("id")]).collect()
    assert sorted((r.g, r.position, r.id) for r in per) == [
        ("a", 1, 4), ("a", 2, 9), ("b", 1, 4), ("b", 2, 9), ("c", 1, 4), ("c", 2, 9)]


def test_keep_one_and_latest_per_key_keep_whole_rows(spark):
    rows = [(1, "x", 1), (1, "y", 3), (1, "z", 2), (2, "p", 5), (None, "n", 1), (None, "m", 2)]
    df = spark.createDataFrame(rows, "k int, v string, t int")
    one = keep_one_per_key(df, ["k"]).collect()
    assert sorted((r.k is None, r.k) for r in one) == [(False, 1), (False, 2), (True, None)]
    assert all(tuple(r) in set(rows) for r in one)
    latest = {r.k: (r.v, r.t) for r in keep_latest_per_key(df, ["k"], "t").collect()}
    assert latest == {1: ("y", 3), 2: ("p", 5), None: ("m", 2)}


def test_upsert_latest_is_idempotent(spark):
    current = spark.createDataFrame([("a", 1, "old"), ("b", 5, "keep")], "k string, t int, v string")
    batch = spark.createDataFrame([("a", 2, "new"), ("b", 4, "stale"), ("c", 1, "add")],
                                  "k string, t int, v string")
    once = upsert_latest(current, batch, ["k"], "t")
    twice = upsert_latest(once, batch, ["k"], "t")
    expected = {("a", 2, "new"), ("b", 5, "keep"), ("c", 1, "add")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_keep_latest_keeps_a_row_when_every_version_is_null(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "c", 3)],
                               "k int, v string, t int")
    got = {r.k: r.v for r in keep_latest_per_key(df, ["k"], "t").collect()}
    assert got[1] in {"a", "b"} and got[2] == "c"


def test_dense_rank_spreads_a_common_value_and_matches_window(spark):
    rng = random.Random(8)
    rows = [(i, 0.0 if i % 3 == 0 else (None if i % 29 == 0 else float(rng.randint(1, 40))))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double")
    ranked = dense_rank_by(df, "v", "rank", partitions=10)
    got = {r.id: r.rank for r in ranked.collect()}
    expected = {r.id: r.rank for r in df.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("v")))).collect()}
    assert got == expected
    ascending = {r.id: r.rank for r in dense_rank_by(df, "v", "rank", descending=False,
                                                     partitions=7).collect()}
    assert ascending == {r.id: r.rank for r in df.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.asc_nulls_last("v")))).collect()}


def test_rank_and_scan_carry_state_across_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rng = random.Random(21)
        rows = [(i % 4 if i % 2 else 9, i, float(rng.randint(0, 5)) if i % 11 else None)
                for i in range(600)]
        df = spark.createDataFrame(rows, "k long, t long, v double")
        ranked = {(r.k, r.t): r.rank for r in dense_rank_by(df, "v", "rank",
                                                            partitions=3).collect()}
        assert ranked == {(r.k, r.t): r.rank for r in df.withColumn(
            "rank", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("v")))).collect()}
        got = running_by_key(df, "k", ["t"], "v", "t", partitions=3).select(
            "k", "t", "seq", "running_sum", "previous_mark")
        w = Window.partitionBy("k").orderBy("t")
        expected = df.select("k", "t", F.row_number().over(w).alias("seq"),
                             F.sum(F.coalesce("v", F.lit(0.0))).over(
                                 w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_sum"),
                             F.lag("t").over(w).cast("double").alias("previous_mark"))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_count_below_with_a_common_value_and_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        rng = random.Random(30)
        rows = [(i, 1 if i % 2 else (None if i % 17 == 0 else rng.randint(1, 6)))
                for i in range(700)]
        df = spark.createDataFrame(rows, "id long, v long")
        present = [v for _, v in rows if v is not None]
        for descending in (False, True):
            got = {r.id: r.c for r in count_below(df, "v", "c", descending=descending,
                                                  partitions=9).collect()}
            for i, v in rows:
                expected = None if v is None else sum(
                    1 for w in present if (w > v if descending else w < v))
                assert got[i] == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
