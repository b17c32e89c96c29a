"""Merge replay against a byte-pair encoder, and back again."""

from __future__ import annotations

import os
import random

import pytest
import regex
import tiktoken

from emporium.llm.merges import (
    LATIN_WORD,
    NOT_LATIN,
    WORD_PATTERN,
    Merges,
    decode_ids,
    encode_texts,
    read_ranks,
)


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return tiktoken.Encoding("words", pat_str=WORD_PATTERN, special_tokens={},
                             mergeable_ranks=read_ranks(ranks_path))


def test_texts_get_the_ids_of_the_encoder_and_decode_to_themselves(
        spark, docs, texts, no_docs, ranks_path, encoder):
    rows = docs.withColumnRenamed("shard", "ids").withColumnRenamed("kept", "_from")
    found = decode_ids(encode_texts(rows, "text", ranks_path), "ids", ranks_path).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == encoder.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        assert row["_from"] == "y" and row["text"] == texts[row["doc_id"]]
    assert encode_texts(no_docs, "text", ranks_path).count() == 0


def test_words_of_random_letters_merge_like_the_encoder(ranks_path, encoder):
    rng = random.Random(4)
    words = {"".join(rng.choices(letters, k=rng.randint(1, 40)))
             for letters in ("abc", "abcdefghijklmnopqrstuvwxyz", "aé漢字ß") for _ in range(3000)}
    ranks = read_ranks(ranks_path)
    words = [word for word in words if word.encode() not in ranks] + ["a" * 5000]
    found = Merges(ranks).replay([word.encode() for word in words])
    for word, ids in zip(words, found):
        own = encoder.encode_ordinary(word)
        assert ids == b"".join(token.to_bytes(4, "little") for token in own), word


def test_a_merge_that_brings_up_a_lower_rank_lets_it_go_first():
    # Made up so that the pair "bc" forms a token after "abc" already has a lower rank.
    tokens = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256, b"bc": 257, b"cbc": 258, b"abcb": 259}
    merges = Merges(tokens)
    encoder = tiktoken.Encoding("made-up", pat_str=r"\w+", special_tokens={},
                                mergeable_ranks=tokens)
    rng = random.Random(5)
    words = ["".join(rng.choices("abc", k=rng.randint(5, 30))) for _ in range(500)]
    for word, ids in zip(words, merges.replay([word.encode() for word in words])):
        assert ids == b"".join(t.to_bytes(4, "little") for t in encoder.encode_ordinary(word))


def test_latin_text_is_split_like_all_text():
    letters = [chr(code) for code in range(0x3000) if not NOT_LATIN.search(chr(code))]
    assert len(letters) > 500
    rng = random.Random(6)
    for length in (3, 20, 2000):
        for _ in range(300):
            text = "".join(rng.choices(letters, k=length)) + " it's we'll  \n\t x"
            assert LATIN_WORD.findall(text) == regex.findall(WORD_PATTERN, text)


def test_unknown_ids_raise_and_null_ids_are_empty(spark, ranks_path):
    rows = spark.createDataFrame([(None,), ([],), ([71, 72],)], "ids array<int>")
    assert [bytes(row["decoded"]) for row in decode_ids(rows, "ids", ranks_path).collect()][:2] == [
        b"", b""]
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_ids(spark.createDataFrame([([1 << 20],)], "ids array<int>"), "ids",
                   ranks_path).collect()
