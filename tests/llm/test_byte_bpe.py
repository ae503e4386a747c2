"""Byte-level BPE against the tokenizer library that the rank files belong to."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from shopmart.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts: many scripts, runs of one character, spaces of all kinds."""
    draw = random.Random(4)
    letters = "aaabcdeéßΣσ日本語 한국\t\n\r\x1c\x85\xa0 　'’12²½_-=.!?😀́"
    made = ["".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(300)]
    return made + [
        "", " ", "   x", "x   ", "a" * 5000, "ab" * 3001, "=" * 777, " " * 4000, "\n" * 999 + "z",
        "it's we'll I'd 'S <|endoftext|>", "été " * 500, "word " * 20000,
    ]


def test_ids_equal_the_library_s(spark, rank_file, library):
    texts = odd_texts()
    rows = [(i, t, b"own") for i, t in enumerate(texts)] + [(7, texts[7], b"own"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(3)
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, rank_file), rank_file).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "" if row["doc_id"] is None else texts[row["doc_id"]]
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_merges_take_the_leftmost_of_the_lowest_pairs():
    ranks = {bytes([c]): i for i, c in enumerate(b"abc")} | {b"ab": 3, b"bc": 4, b"aa": 5, b"abc": 6, b"aaab": 7}
    for length in range(1, 9):
        for code in range(3**length):
            piece = bytes(b"abc"[code // 3**i % 3] for i in range(length))
            parts = [piece[i : i + 1] for i in range(length)]
            while True:
                pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
                if not pairs:
                    break
                at = min(pairs)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            assert byte_bpe.merge_bytes(piece, ranks) == [ranks[p] for p in parts]


def test_query_over_a_folder(spark, library, tmp_path):
    rows = [(1, "one two"), (2, None), (3, "été 日本")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in byte_bpe.byte_bpe_round_trip(spark, str(tmp_path)).collect():
        text = dict(rows)[row["doc_id"]] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert byte_bpe.byte_bpe_round_trip(spark, f"{tmp_path}/none").count() == 0
