"""Token pieces and their places in packed sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbtide.llm import packing
from ebbtide.llm.tokens import Encoder

ORDER = ["doc_id", "start", "length", "ids"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(tokenizer) -> Tokenizer:
    known = Tokenizer.from_file(tokenizer)
    known.encode_special_tokens = True
    return known


def place(pieces, folder, capacity):
    pieces.write.parquet(f"{folder}/pieces")
    return packing.place(pieces.sparkSession.read.parquet(f"{folder}/pieces"), capacity, [F.col(c) for c in ORDER])


def test_ids_equal_those_of_the_tokenizer(tokenizer, plain, corpus):
    odd = ["", " ", "  a  b ", "it's 'S DON'T 12abc34 ,,; \n\n x\r\n", "a\x1c\x1d b\x85c\xa0\xa0 d", " " * 5000 + "x",
           "<|endoftext|> is text", "日本語 text", "x" * 20_000]
    encode = Encoder(tokenizer).ids
    for text in odd + [text or "" for _, text in corpus]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    long = "Some words, again; " * 120_000
    assert encode(long).tolist() == plain.encode(long, add_special_tokens=False).ids


def test_documents_are_cut_into_pieces_that_fill_their_share():
    for tokens in range(1, 5000):
        pieces = list(packing.cut(tokens, 2048))
        assert sum(pieces) == tokens and len(pieces) <= tokens // 2048 + 6
        for piece in pieces:
            share = 2048 // (2048 // piece)
            assert 0 < piece <= share and (share - piece) * 64 <= share


def test_packing_keeps_every_token_once(spark, documents, corpus, tokenizer, plain, scratch_dir):
    packed = place(packing.tokenize(documents.withColumn("offset", F.lit("mine")), tokenizer, 128), scratch_dir, 128)
    found, used = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        found[row["doc_id"]].append((row["start"], row["length"], row["doc_tokens"], bytes(row["ids"])))
        used[row["sequence_id"]].append((row["offset"], row["length"]))
    for key, text in corpus:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(found.pop(key))
        assert np.frombuffer(b"".join(piece[3] for piece in pieces), "<u4").tolist() == ids
        assert [piece[0] for piece in pieces] == np.cumsum([0] + [piece[1] for piece in pieces])[:-1].tolist()
        assert {piece[2] for piece in pieces} == {len(ids)}
    assert not found
    assert sorted(used) == list(range(len(used)))
    total = 0
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
        total += end
    assert total >= 0.97 * 128 * len(used)

    whole = packing.sequences(packed, 128, pad_id=7).collect()
    assert len(whole) == len(used)
    for row in whole:
        size = sum(length for _, length in used[row["sequence_id"]])
        assert len(row["ids"]) == (size if size & (size - 1) == 0 else 128) and set(row["ids"][size:]) <= {7}


def test_packing_of_repeated_null_and_no_rows(spark, tokenizer, scratch_dir):
    rows = [(1, "one two"), (1, "one two"), (None, "one two"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = place(packing.tokenize(docs, tokenizer, 16), scratch_dir, 16).collect()
    assert sum(row["length"] for row in packed) == sum(row["doc_tokens"] for row in packed if row["start"] == 0)
    assert len({(row["sequence_id"], row["offset"]) for row in packed}) == len(packed)
    assert place(packing.tokenize(docs.limit(0), tokenizer, 16), f"{scratch_dir}/none", 16).count() == 0
