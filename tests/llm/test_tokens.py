"""Token ids, packed sequences and token files against the tokenizers and sentencepiece libraries."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobmart.llm import packing, piece_codec, token_files
from jobmart.llm.bpe import TextEncoder
from jobmart.llm.corpus import vocabulary

PARTS = ["a", "B", "é", "1", "²", "½", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'", "s", "ll", ",", ".", "_"]
PARTS += ["!", "<|endoftext|>", "<s>", "<0x41>", "▁", "一", "́", "😀", "\r", "\0", "ª", "ⅷ", "the", "tion"]


@pytest.fixture(scope="module")
def bytes_path() -> str:
    return vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(bytes_path) -> Tokenizer:
    return Tokenizer.from_file(bytes_path)


def random_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(16))) for _ in range(count)]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_ids_joined_from_words_equal_those_of_whole_texts(library, bytes_path):
    texts = random_texts(20_000)
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [unpacked(x) for x in TextEncoder(bytes_path, memo_words=500).encode(texts)] == expected


def test_special_tokens_in_a_text_keep_their_ids(bytes_path):
    texts = ["a b", "a <|endoftext|> b", None, "<|endoftext|>", "a <|endoftext b"]
    found = [unpacked(x) for x in TextEncoder(bytes_path).encode(texts)]
    assert found[:4] == [[64, 275], [64, 220, 50256, 275], [], [50256]] and 50256 not in found[4]


def test_agenda_merges_like_the_library():
    path, texts = vocabulary("piece_bpe_32k.model"), random_texts(20_000)
    found = piece_codec.PieceCodec(path, memo_words=500).encode(texts)
    assert [x.tolist() for x in found] == SentencePieceProcessor(model_file=path).encode(texts)


def test_pieces_round_trip(corpus, odd):
    path = vocabulary("piece_bpe_32k.model")
    found = piece_codec.encode_pieces(corpus, path).join(corpus, "doc_id")
    assert found.where("matches_library AND decoded = text").count() == 200
    rows = piece_codec.encode_pieces(odd, path).collect()
    assert len(rows) == odd.count() and all(r.matches_library for r in rows)
    assert [(r.ids, r.decoded) for r in rows if r.doc_id in (None, 1)] == [([], ""), ([], "")]


@pytest.mark.parametrize("which", ["corpus", "odd"])
def test_packed_pieces_rebuild_every_document(which, request, library, bytes_path):
    docs = request.getfixturevalue(which)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = packing.pack(docs.distinct(), bytes_path, sequence_tokens=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    found: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length == 1 << r.bucket <= 64 and r.offset == 0 and len(r.ids) == 4 * r.length
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += unpacked(r.ids)
        assert r.doc_tokens >= len(found[r.doc_id])
    assert found == {k: [*library.encode(x, add_special_tokens=False).ids, 0] for k, x in texts.items()}


def test_packed_buckets_hold_one_length(corpus, bytes_path, scratch, spark):
    packing.write_buckets(packing.pack(corpus, bytes_path), f"{scratch}/packed")
    found = spark.read.parquet(f"{scratch}/packed").groupBy("bucket").agg(F.min("length"), F.max("length")).collect()
    assert found and all(low == high == 1 << bucket for bucket, low, high in found)
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(corpus, bytes_path, sequence_tokens=1000)


@pytest.mark.parametrize("count", [1, 7, 8, 1000])
@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(count, bits):
    ids = np.random.default_rng(4).integers(0, 1 << 32, count, np.uint32)
    planes = token_files.to_planes(ids, bits)
    assert len(planes) == (32 if bits else 4)
    assert (token_files.from_planes(planes, count) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_return_ids_in_document_order(bits, corpus, prose_rows, library, bytes_path, scratch, spark):
    token_files.write_token_files(corpus, f"{scratch}/t", bytes_path, bits=bits, block_ids=100, chunk_ids=1000)
    start = 0
    rows = token_files.read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect()
    for (key, text), row in zip(prose_rows, rows, strict=True):
        expected = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, unpacked(row.ids)) == (key, start, expected)
        start += len(expected)
    index = spark.read.parquet(f"{scratch}/t/index").orderBy("start").collect()
    assert [r.start for r in index] == [sum(r.n_ids for r in index[:k]) for k in range(len(index))]
    assert all(a.last_doc_id < b.first_doc_id for a, b in zip(index, index[1:], strict=False))


def test_token_files_of_odd_and_no_documents(odd, bytes_path, scratch, spark):
    token_files.write_token_files(odd, f"{scratch}/odd", bytes_path)
    rows = token_files.read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9]
    assert [unpacked(r.ids) for r in rows[:2]] == [[2], [2]]
    token_files.write_token_files(odd.limit(0), f"{scratch}/none", bytes_path)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    assert packing.pack(odd.limit(0), bytes_path).count() == 0
    assert piece_codec.encode_pieces(odd.limit(0), vocabulary("piece_bpe_32k.model")).count() == 0
