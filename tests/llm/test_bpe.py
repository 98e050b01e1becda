"""Token ids and decoded texts against the tokenizer library itself; all texts are made up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from sensorium.llm import bpe
from tests.llm.helpers import documents

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, FILE))


@pytest.fixture(scope="module")
def decoder(library):
    return bpe.Decoder(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


@pytest.fixture
def encoder(library, monkeypatch):
    monkeypatch.setattr(bpe, "LONG_PIECE", 30)
    monkeypatch.setattr(bpe, "LEAF", 7)
    monkeypatch.setattr(bpe, "REMEMBERED", 2000)
    monkeypatch.setattr(bpe, "BATCH", 3000)
    return bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


PARTS = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", chr(0x2003), "a", "don't", "'s", "'", "12", "3,4", "<|endoftext|>", "<|", "Ünï", "!?", "x" * 50, chr(0x4E2D), chr(0x1F600), "é"]


def test_texts_are_encoded_like_the_library(library, encoder, decoder):
    r = random.Random(1)
    texts = ["", *("".join(r.choices(PARTS, k=r.randint(0, 30))) for _ in range(4000))]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts).to_pylist() == want
    assert decoder.decode(pa.array(want, pa.list_(pa.int32()))) == [library.decode(ids, skip_special_tokens=False) for ids in want] == texts


def test_unsplit_texts_are_joined_exactly(library, encoder):
    r = random.Random(2)
    for letters in ("ab", "abcdehinostu", "=-", "0123456789", chr(0x4E2D) + chr(0x6587) + "é", " "):
        for length in (29, 31, 500, 20_000):
            text = "".join(r.choices(letters, k=length))
            assert encoder.encode([text]).to_pylist() == [library.encode(text, add_special_tokens=False).ids]


def test_any_ids_decode_like_the_library(library, decoder):
    r = random.Random(3)
    rows = [[r.randrange(library.get_vocab_size()) for _ in range(r.randint(0, 9))] for _ in range(3000)]
    assert decoder.decode(pa.array(rows, pa.list_(pa.int32()))) == [library.decode(ids, skip_special_tokens=False) for ids in rows]
    assert decoder.decode(pa.array([None, [], [0]], pa.list_(pa.int32()))) == ["", "", "!"]


def test_rows_make_the_round_trip(spark, library):
    texts = [None, "", " ", "a b", "x" * 100_000, "<|endoftext|>", "é\n b"]
    docs = documents(spark, [(i, t) for i, t in enumerate(texts)] * 2)
    got = bpe.decode_tokens(bpe.encode_texts(docs, FILE), FILE)
    assert got.columns == ["id", "ids", "decoded"]
    rows = got.collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.id] or ""
        assert row.decoded == text and row.ids == library.encode(text, add_special_tokens=False).ids
    assert bpe.decode_tokens(bpe.encode_texts(docs.limit(0), FILE), FILE).count() == 0
