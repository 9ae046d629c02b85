"""Byte-pair tokens against the tokenizer library, on made-up texts with odd characters."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from wallet_flows.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD_TEXTS = [
    None, "", " ", "it's  a   test\n\n x\t ", "é漢字 🎉 ñandú", "=" * 300 + "a" * 5000 + " " * 77 + "b",
    "<|endoftext|> a", "\0\0! \x1e\x85 x  y",
]


def random_texts(n):
    pick = random.Random(5)
    alphabets = ["abcdefgh", "ab ", "0123 .,'", [chr(c) for c in [*range(32, 600), *range(0x4E00, 0x4E80), *range(0x1F600, 0x1F640)]]]
    return ["".join(pick.choices(pick.choice(alphabets), k=pick.randrange(400))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding(
        "test", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={}
    )


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, library):
    texts = ODD_TEXTS + random_texts(300)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = docs.select("doc_id", byte_pairs.encode(F.col("text"), RANKS).alias("found"))
    rows = found.select("*", byte_pairs.decode(F.col("found"), RANKS).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["found"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(byte_pairs.encode(F.col("text"), RANKS)).collect() == []


def test_a_full_memory_of_words_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 3)
    words = byte_pairs._Words(byte_pairs.read_ranks(RANKS))
    for word in [" made", " up", " wordlike", " made", " zzqx", " up"] * 2:
        assert np.frombuffer(words[word], "<u4").tolist() == library.encode_ordinary(word)
        assert len(words) <= 3
