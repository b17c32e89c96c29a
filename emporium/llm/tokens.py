"""Token ids of whole texts, with each distinct word encoded once per worker.

A word's ids do not depend on its neighbours in tokenizers that split at white space before
merging, so a text is cut into words with their leading space, new words go through the
tokenizer, and known ones are looked up. Plain Latin words, most of any text's vocabulary, go
straight to the tokenizer's merge model, which takes half the time. A text's ids are held as
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

# Words remembered per worker; beyond it the memory starts afresh.
KNOWN_WORDS = 500_000
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
# A Latin word up to any ASCII character but a letter or an apostrophe, any other word, or white
# space as byte-level tokenizers group it; each with its leading space. Tokenizers always split
# at these places.
WORD = re.compile(rf" ?[{LATIN}]+(?![^\0-&(-@[-`{{-~])| ?\S+|\s+(?!\S)|\s+")
PLAIN = re.compile(rf" ?[{LATIN}]+")
# Letters whose lower case depends on the word or is more than a letter.
ODD_CASE = re.compile("[İΣ]")
# Python counts these separators as white space, tokenizers do not.
ODD_SPACE = re.compile("[\x1c-\x1f]")


# Byte-level vocabularies write printable bytes as themselves and the n-th other byte as the
# character 256 + n.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(
    byte for byte in range(256) if byte not in PRINTABLE)}
SPACE = chr(BYTE_LETTERS[ord(" ")])


def text_encoder(spark: SparkSession, tokenizer_path: str) -> Callable[[], Callable]:
    """A function for use in tasks that gives ``encode(texts) -> list of id bytes``.

    The tokenizer file (a few MB) is read here and broadcast. Workers keep the broadcast
    object between tasks, and with it the words they have seen. Names of special tokens inside
    a text are encoded as ordinary text.
    """
    from tokenizers import Tokenizer

    shared = spark.sparkContext.broadcast((Tokenizer.from_file(tokenizer_path), {}))

    def in_task() -> Callable[[Sequence[str]], list[bytes]]:
        tokenizer, known = shared.value
        tokenizer.encode_special_tokens = True
        return lambda texts: encode(tokenizer, known, texts)

    return in_task


def encode(tokenizer, known: dict[str, bytes], texts: Sequence[str]) -> list[bytes]:
    """The ids of each text; ``known`` holds the words seen so far and is added to."""
    import os
    from array import array

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if len(known) > KNOWN_WORDS:
        known.clear()
    folds = tokenizer.encode(" Ab", add_special_tokens=False).ids == tokenizer.encode(
        "ab", add_special_tokens=False).ids
    if folds:
        texts = [text if ODD_CASE.search(text) else text.lower() for text in texts]
    pieces = [[text] if ODD_SPACE.search(text) else WORD.findall(text) for text in texts]
    new: set[str] = set()
    for words in pieces:
        new.update(words)
    new.difference_update(known.keys())
    model = tokenizer.model
    other = []
    for word in new:
        if not PLAIN.fullmatch(word):
            other.append(word)
            continue
        letters = word.lstrip().lower() if folds else word.replace(" ", SPACE)
        if not word.isascii():
            letters = (word.strip().lower() if folds else word).encode().decode(
                "latin-1").translate(BYTE_LETTERS)
        known[word] = array("I", [token.id for token in model.tokenize(letters)]).tobytes()
    for word, found in zip(other, tokenizer.encode_batch_fast(other, add_special_tokens=False)):
        known[word] = array("I", found.ids).tobytes()
    return [b"".join(map(known.__getitem__, words)) for words in pieces]
