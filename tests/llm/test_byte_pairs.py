"""Byte-pair encoding gives the ids and texts of the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinemetrics.llm.byte_pairs import decode, encode, read_byte_pairs
from cinemetrics.llm.packing import TokenBytes


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(file):
    return Tokenizer.from_file(file)


def test_ids_of_random_texts(file, tokenizer):
    pairs, pick = read_byte_pairs(file), random.Random(5)
    letters = [*"aabcdeinorst''sdmtlvre  \n\t\r01!?-<|>éß中　\xa0\x1cć", "<|endoftext|>", "ing", " the"]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 60))) for _ in range(5000)]
    for text, found in zip(texts, pairs.encode(texts)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert found.tolist() == ids
        assert pairs.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False) == text


def test_white_space_and_letters_of_all_scripts(file, tokenizer):
    letters = [chr(c) for c in range(0x3100) if not 0xd800 <= c < 0xe000]
    text = "".join(f"a{c}1{c}{c} {c}!{c} b" for c in letters)
    assert read_byte_pairs(file).encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_heap_and_scan_merge_alike(file):
    pairs, pick = read_byte_pairs(file), random.Random(6)
    for letters in ("ab", "aeinorst", "a"):
        word = "".join(pick.choices(letters, k=700)).encode()
        assert pairs.merge_short([word]) == {word: pairs.merge_long(word)}


def test_part_of_a_character_is_replaced(file, tokenizer):
    ids = tokenizer.encode("𓀀", add_special_tokens=False).ids[:-1]
    assert read_byte_pairs(file).decode(ids) == tokenizer.decode(ids) and "�" in tokenizer.decode(ids)


def test_columns(file, tokenizer, odd_docs, no_docs):
    encoded = odd_docs.withColumn("ids", encode("text", file)).withColumn("back", decode("ids", file))
    for row in encoded.collect():
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    assert no_docs.select(encode("text", file)).count() == 0
    assert no_docs.select(decode(F.lit(None).cast("array<int>"), file)).count() == 0


@pytest.mark.parametrize("text", [" " * 1_500_000, "a" + "\n" * 1_200_000 + "b <|endoftext|>", "x" * 300_000])
def test_very_long_runs(file, tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert read_byte_pairs(file).encode([text])[0].tolist() == ids
    packed = TokenBytes(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert np.frombuffer(packed(text), "<u4").tolist() == ids
