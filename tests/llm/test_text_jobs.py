"""Each operator against a brute-force version or a round trip over small odd texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm import (
    bitfilter,
    copies,
    leaks,
    packing,
    paragraphs,
    quality,
    records,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tests.llm.conftest import SCHEMA, prose


def token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


def test_a_new_shard_only_takes_rows_and_slots_have_no_gaps(spark, docs, no_docs):
    keys = spark.range(4000)
    old, new = ({r["id"]: r["shard"] for r in sharding.assign_shards(keys, "id", w).collect()}
                for w in ({0: 1.0, 1: 3.0}, {0: 1.0, 1: 3.0, 2: 4.0}))
    assert {new[k] for k in old if new[k] != old[k]} == {2}
    assert 0.70 < sum(s == 1 for s in old.values()) / 4000 < 0.80
    assert 0.46 < sum(s == 2 for s in new.values()) / 4000 < 0.54
    same = docs.select(F.lit(None).cast("long").alias("doc_id"), "shard")
    for rows in (docs, same, no_docs):
        slots = defaultdict(list)
        for r in sharding.number_slots(sharding.assign_shards(
                rows, "doc_id", dict.fromkeys(range(4), 1.0)), "shard", "doc_id").collect():
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(found) == list(range(len(found))) for found in slots.values())
        assert sum(map(len, slots.values())) == rows.count()
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, "doc_id", {})


@pytest.mark.parametrize("largest", [True, False])
def test_copies_match_grouping_by_text(docs, texts, no_docs, largest):
    groups = defaultdict(list)
    for at, text in enumerate(texts):
        groups[text or ""].append(at)
    got = copies.mark_copies(docs, "doc_id", "text", 4, keep_largest=largest).collect()
    assert len(got) == len(texts)
    for row in got:
        own = groups[row["text"] or ""]
        keep = (max if largest else min)(own)
        assert (row["keep_id"], row["group_size"], row["kept"]) == (
            keep, len(own), keep == row["doc_id"])
    assert copies.mark_copies(no_docs, "doc_id", "text").count() == 0


@pytest.mark.parametrize("largest", [True, False])
def test_one_of_several_rows_with_the_same_key_and_text_stays(spark, largest):
    rows = [(1, "twice"), (1, "twice"), (2, "more"), (2, "more"), (3, "more"), (3, "more"),
            (None, "no key"), (None, "no key"), (None, "one key"), (4, "one key"), (5, "alone")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = copies.mark_copies(table, "doc_id", "text", keep_largest=largest).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got if r["doc_id"]) == sorted(
        row for row in rows if row[0])
    assert len(got) == len(rows)
    assert {(r["text"], r["doc_id"]) for r in got if r["kept"]} == {
        ("twice", 1), ("more", 3 if largest else 2), ("no key", None), ("one key", 4), ("alone", 5)}
    assert sum(r["kept"] for r in got) == 5


def test_listed_keys_go_and_rows_without_a_key_stay(docs, spark):
    listed = spark.createDataFrame([(3,), (None,), (99,)], "id long")
    rows = docs.withColumn("doc_id", F.when(F.col("doc_id") != 5, F.col("doc_id")))
    left = {r["doc_id"] for r in bitfilter.without_keys(rows, "doc_id", listed).collect()}
    assert left == {*range(docs.count())} - {3, 5} | {None}


def test_simhash_components_match_all_pairs(docs, texts, no_docs):
    def fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[at:at + 3]), 42)
                  for at in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64)
                   if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text or "") for text in texts]
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
                     for a in prints]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    assert [got[at]["fingerprint"] & (1 << 64) - 1 for at in range(len(prints))] == prints
    assert [got[at]["component"] for at in range(len(prints))] == component
    assert simhash.near_duplicates(no_docs, "doc_id", "text").count() == 0


def test_vantage_trees_miss_no_neighbours():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 500), dtype=np.uint64)
    values = np.unique(np.concatenate((values, values[:500] ^ flips[0] ^ flips[1] ^ flips[2])))
    found = set()
    for shift in simhash.HALVES:
        found.update(frozenset(pair) for pair in simhash.leaf_links(values, shift, 3))
    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    assert found == {frozenset((int(values[a]), int(values[b]))) for a, b in close}


def test_tree_tops_are_fitted_to_a_small_share(spark, monkeypatch):
    fitted, grow = [], simhash.grow_tree
    monkeypatch.setattr(simhash, "grow_tree", lambda points, *rest: fitted.append(
        len(points)) or grow(points, *rest))
    simhash.neighbour_links(spark.range(8000).select(F.xxhash64("id").alias("fingerprint")))
    assert fitted and max(fitted) < 1000


def test_token_files_round_trip(docs, texts, no_docs, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    files = records.write_token_files(docs, "doc_id", "text", path, str(tmp_path), 2)
    got = sorted(records.read_token_files(files).collect())
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == token_ids(path, texts)
    assert [r["start"] for r in got] == np.cumsum([0, *(len(r["ids"]) // 4 for r in got)])[:-1
                                                                                          ].tolist()
    none = records.write_token_files(no_docs, "doc_id", "text", path, str(tmp_path), 2)
    assert records.read_token_files(none).count() == 0


def test_damaged_records_are_refused(tmp_path):
    record = records.frame(b"payload")
    for bad in (record[:-1], record[:14] + b"X" + record[15:], b"X" + record[1:]):
        (tmp_path / "r").write_bytes(bad)
        with open(tmp_path / "r", "rb") as file, pytest.raises(ValueError):
            records.read_frame(file)


def test_packing_places_every_id_once(docs, texts, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    pieces = packing.pack_texts(docs, "doc_id", "text", path, 2, size=512, slack=4).collect()
    held, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        held[piece["doc_id"]].append((piece["start"], np.frombuffer(piece["ids"], "<u4").tolist()))
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for at, ids in enumerate(token_ids(path, texts)):
        assert sum((part for _, part in sorted(held[at])), []) == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert 508 <= end <= 512 or end & (end - 1) == 0
    assert packing.pack_texts(no_docs, "doc_id", "text", path, 2).count() == 0


def test_closest_fill_matches_trying_all_sets():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(5)}
        space, sums = rng.randint(1, 90), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = packing.closest_fill(sorted(counts), counts, space)
        assert all(n <= counts[length] for length, n in used.items())
        assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= space)


def test_leaks_match_brute_force(docs, texts, no_docs, spark):
    items = [(1, " ".join(prose(5, 60).split()[10:40]).upper()), (2, prose(77, 30)), (3, None),
             (4, "word"), (5, " ".join(prose(6, 60).split()[:30]) + " two others"), (1, prose(7, 20)),
             (6, " ".join(prose(8, 60).split()[:15]) + prose(78, 15)), (7, "IT's a"), (8, "a it"),
             (9, "漢字"), (10, " ?")]

    def shingles(text: str | None, size: int) -> set:
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[at:at + size]) for at in range(len(words) - size + 1)}

    sizes = [min(5, len(re.findall(r"\w+", body or ""))) for _, body in items]
    expected = {(at, item) for at, text in enumerate(texts)
                for (item, body), size in zip(items, sizes) if size
                and len((own := shingles(body, size)) & shingles(text, size)) >= 0.8 * len(own)}
    assert {(3, 4), (4, 7), (8, 9)} <= expected
    table = spark.createDataFrame(items, "item_id long, text string")
    for blocks in (1 << 20, 100):
        leaks.BLOCK_BYTES, before = blocks, leaks.BLOCK_BYTES
        got = leaks.find_leaks(docs, "text", table, "item_id", "text").collect()
        leaks.BLOCK_BYTES = before
        assert len(got) == len(texts)
        assert {(r["doc_id"], leak["item"]) for r in got for leak in r["leaks"]} == expected
    assert len(expected) >= 2
    assert leaks.find_leaks(no_docs, "text", table, "item_id", "text").count() == 0
    assert leaks.find_leaks(docs, "text", table.limit(0), "item_id", "text").where(
        "size(leaks) > 0").count() == 0


def test_shared_passages_are_found_inside_other_text(spark, no_docs):
    passage = prose(50, 90)
    texts = [f"{prose(at, 80)} {passage} {prose(at + 100, 70)}" if at < 6 else prose(at, 200)
             for at in range(20)] + [None, "", "word"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = paragraphs.repeated_paragraphs(rows, "doc_id", "text").collect()
    assert {r["doc_id"] for r in got} == set(range(6))
    assert {r["doc_id"] for r in got if r["removed"]} == set(range(1, 6))
    for r in got:
        own = texts[r["doc_id"]].split()[r["start"]:r["start"] + r["words"]]
        # A paragraph at the passage's edge may take in some words from around it, and is then
        # alike in some of the copies only.
        assert sum(word in passage.split() for word in own) >= 0.6 * len(own), (r, own)
        assert r["keep_id"] <= r["doc_id"]
    assert paragraphs.repeated_paragraphs(no_docs, "doc_id", "text").count() == 0


def test_two_texts_sharing_a_short_passage_are_always_found(spark):
    line = "the same line again and again "
    passages = [*(prose(1000 + 61 * turn + words, words) for words in range(49, 61)
                  for turn in range(10)), *(" ".join((line * 10).split()[at:at + 51]) for at in (0, 3))]
    texts = [f"{prose(3000 + 2 * at + side, 150)} {passage} {prose(6000 + 2 * at + side, 150)}"
             for at, passage in enumerate(passages[:-2]) for side in (0, 1)]
    texts += [f"{prose(9000 + at, 150)} {passage} {prose(9100 + at, 150)}"
              for at, passage in enumerate(passages[-2:])]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = paragraphs.repeated_paragraphs(rows, "doc_id", "text").collect()
    assert {r["doc_id"] for r in got} == set(range(len(texts)))
    assert {r["doc_id"] for r in got if r["removed"]} == set(range(1, len(texts), 2))


def test_archives_round_trip_in_segments(spark, tmp_path):
    long = "<p>é</p>" * 9000
    pages = [(1, "http://a.example/", long), (2, None, long), (3, "b\r\nc", None), (4, "d", ""),
             (5, "e", "short"), (6, "f", "short"), (7, "g", "x" * 100), (8, "h", "x" * 100)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    marked = warc.mark_revisits(rows, "page_id", "html")
    archives = warc.write_archives(marked, "page_id", "url", "html", str(tmp_path), 4096)
    stored = warc.read_records(archives).cache()
    assert stored.where("segment > 2").count() > 0
    got = {int(r["page"]): r for r in warc.read_pages(warc.reassemble(stored)).collect()}
    for page, _, html in pages:
        body, first = (html or "").encode(), {2: "1", 8: "7"}.get(page)
        assert got[page]["payload_digest"] == hashlib.sha256(body).hexdigest()
        assert got[page]["payload_bytes"] == len(body)
        assert got[page]["refers_to"] == first
        assert got[page]["record_type"] == ("revisit" if first else "response")
        assert first or got[page]["payload"] == body
    lacking = warc.reassemble(stored.where("segment != 2"))
    assert lacking.where("not complete").count() == 1


def test_pages_may_share_a_key_or_lack_one(spark, tmp_path):
    one, two, odd = "<p>one</p>" * 3000, "<p>two</p>" * 3000, "a:b/ü> +%\n"
    pages = [("7", one), ("7", two), ("7", two), (None, one), (None, two + one), (None, None),
             (odd, "odd"), (odd, "odd"), ("", "no name"), (None, "x" * 300), (None, "x" * 300)]
    rows = spark.createDataFrame([(*page, "u") for page in pages],
                                 "key string, html string, url string")
    marked = warc.mark_revisits(rows, "key", "html")
    archives = warc.write_archives(marked, "key", "url", "html", str(tmp_path), 2048)
    got = warc.read_pages(warc.reassemble(warc.read_records(archives))).collect()
    digests = [(key, hashlib.sha256((html or "").encode()).hexdigest()) for key, html in pages]
    assert Counter((r["page"], r["payload_digest"]) for r in got) == Counter(digests)
    revisits = [(r["page"], r["refers_to"]) for r in got if r["record_type"] == "revisit"]
    assert Counter(revisits) == Counter([("7", "7"), (None, "7"), (None, None)])
    with pytest.raises(ValueError):
        warc.write_archives(marked, "key", "url", "html", str(tmp_path), 100)


def test_maximal_segments_match_all_segments():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-0.5, -0.5, 1.0, 0.75, 2.0]) for _ in range(12)]
        hits = [(at, s) for at, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_segments(hits, 0.5)
        best = max((sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13)), default=0)
        assert not hits or max(score for _, _, score in found) == pytest.approx(best)
        assert all(score == pytest.approx(sum(scores[a:b + 1])) for a, b, score in found)
        assert all(before[1] < after[0] for before, after in zip(found, found[1:]))


def test_models_tell_labelled_texts_apart(spark, docs, no_docs):
    rows, labels = [], []
    for at in range(600):
        text, bad = prose(at, 80), at % 4 == 0
        # Made-up marks stand for insults and for junk.
        rows.append((at, text.replace(" ", " vilemark ", 3) if bad else text, "", "", "", ""))
        labels.append((at, int(bad), int(at % 3 > 0)))
        if at % 3 == 0:
            rows[-1] = (at, rows[-1][1].replace(" ", "%%% ") if at % 2 else "spam " * 90 + rows[-1][1],
                        "", "", "", "")
    train = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, toxic int, good int")
    toxic = toxicity.fit_toxicity(train, "doc_id", "text", known.where("doc_id < 400").select(
        "doc_id", "toxic"))
    good = quality.fit_quality(train, "doc_id", "text", known.where("doc_id < 400").select(
        "doc_id", "good"))
    held = train.where("doc_id >= 400").join(known, "doc_id")
    for scored, name, label in ((toxicity.score_toxicity(held, "text", toxic), "toxicity", "toxic"),
                                (quality.score_quality(held, "text", good), "quality", "good")):
        right = scored.where((F.col(name) >= 0.5) == (F.col(label) == 1)).count()
        assert right >= 180
    for rows, count in ((docs, docs.count()), (no_docs, 0)):
        scored = quality.score_quality(toxicity.score_toxicity(rows, "text", toxic), "text", good)
        assert scored.where("toxicity between 0 and 1 and quality between 0 and 1").count() == count
    nothing = known.limit(0).select("doc_id", "toxic")
    assert toxicity.score_toxicity(docs, "text", toxicity.fit_toxicity(
        docs, "doc_id", "text", nothing)).where("toxicity < 0.5").count() == docs.count()
    quality.fit_quality(docs, "doc_id", "text", nothing)
