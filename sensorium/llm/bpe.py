"""Byte-level BPE: whole texts to token ids and back, exactly as the tokenizer's own library.

A text is cut before single spaces, which no token crosses, and every distinct
piece of a batch is encoded once.  A long text without such places is encoded as
a tree: both halves on their own, in parallel, then a window around the join
again and again, twice as wide each time, until its outermost tokens are the ones
already there.  A token sequence is the right one if every two neighbours would
be encoded as they are, so nothing outside such a window can change.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Characters without a safe place to cut above which a piece is encoded as a tree.
LONG_PIECE = 4096
#: Characters of the leaves of such a tree.
LEAF = 1024
#: Tokens on each side of a join that are encoded again first.
WINDOW = 4
#: Characters of text encoded together.
BATCH = 4 << 20
#: Distinct pieces encoded in one call, which makes a large object for each.
CALL = 20_000
#: Distinct pieces a worker remembers before it starts anew.
REMEMBERED = 700_000

# A space that no other white space precedes begins a new token.
_CUT = re.compile(r"(?<=\S) ")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it has one, else the next letter from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(rest)) for b in range(256)]


def cut_pieces(text: str) -> list[str]:
    """The text in pieces that are encoded independently: it is cut before single spaces after a word."""
    first, *rest = text.split(" ")
    ends = {part[-1:] for part in (first, *rest[:-1])} if rest else set()
    if any(not end or end.isspace() for end in ends):
        first, *rest = _CUT.split(text)
    return [first, *map(" ".__add__, rest)]


def token_letters(spec: dict) -> list[str]:
    """The byte letters of every token id of a tokenizer file; added tokens stand for themselves."""
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (max(ids.values()) + 1)
    for name, i in ids.items():
        names[i] = name
    return names


class Encoder:
    """Encodes with one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, added = spec.get("pre_tokenizer") or {}, spec["added_tokens"]
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError(f"{path} has added tokens that depend on the white space around them")
        self.added = {t["content"]: t["id"] for t in added}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.letters = token_letters(spec)
        self._forget()

    def _leaf(self, letters: str) -> list[int]:
        return [t.id for t in self.whole.model.tokenize(letters)]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two adjoining stretches from the tokens of each."""
        width = WINDOW
        while left and right:
            a, b = left[-width:], right[:width]
            again = self._leaf("".join(self.letters[i] for i in a + b))
            if (width >= len(left) or again[0] == a[0]) and (width >= len(right) or again[-1] == b[-1]):
                return left[:-width] + again + right[width:]
            width *= 2
        return left + right

    def encode_unsplit(self, letters: str) -> list[int]:
        """The tokens of a stretch of byte letters that the tokenizer does not split itself."""
        leaves = [letters[i : i + LEAF] for i in range(0, len(letters), LEAF)]
        if len(leaves) < 2:
            return self._leaf(letters)
        with ThreadPoolExecutor() as pool:
            parts = list(pool.map(self._leaf, leaves))
            while len(parts) > 1:
                pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
                parts = list(pool.map(lambda pair: reduce(self.join, pair), pairs))
        return parts[0]

    def _encode_long(self, piece: str) -> list[int]:
        out: list[int] = []
        for part in self.specials.split(piece) if self.specials else [piece]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                for letters, _ in self.whole.pre_tokenizer.pre_tokenize_str(part):
                    out += self.encode_unsplit(letters)
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces not seen before and append their tokens to the store."""
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        short = [p for p in new if len(p) <= LONG_PIECE]
        long = [p for p in new if len(p) > LONG_PIECE]
        calls = (self.whole.encode_batch_fast(short[i : i + CALL], add_special_tokens=False) for i in range(0, len(short), CALL))
        found = [np.array(e.ids, np.int32) for call in calls for e in call] + [np.array(self._encode_long(p), np.int32) for p in long]
        self.known.update(zip(short + long, range(len(self.starts) - 1, len(self.starts) - 1 + len(new))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        self.store = np.concatenate([self.store, *found])

    def _forget(self) -> None:
        """Piece k has the tokens ``store[starts[k] : starts[k + 1]]``."""
        self.known: dict[str, int] = {}
        self.starts, self.store = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of every text, without begin, end or padding tokens."""
        out, at = [], 0
        while at < len(texts) or not out:
            cut, size = [], 0
            while at < len(texts) and size < BATCH:
                cut.append(cut_pieces(texts[at]))
                size += len(texts[at])
                at += 1
            self._learn(set().union(*cut))
            places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64)
            starts, lengths = self.starts[places], np.diff(self.starts)[places]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.store[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
            texts_end = np.cumsum([0, *map(len, cut)])
            out.append(pa.ListArray.from_arrays(pa.array(ends[texts_end].astype(np.int32)), pa.array(ids)))
        return pa.concat_arrays(out)


class Decoder:
    """The bytes of every token of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            names = token_letters(json.load(file))
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.bytes = pa.array([bytes(values[c] for c in t) if all(c in values for c in t) else t.encode() for t in names], pa.binary())

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of every row of ids; bytes that are no UTF-8 become U+FFFD."""
        stored = self.bytes.take(ids.flatten())
        starts = np.frombuffer(stored.buffers()[1], np.int32)[: len(stored) + 1] if len(stored) else np.zeros(1, np.int32)
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
        data = memoryview(stored.buffers()[2] or b"") if len(stored) else b""
        return [str(data[starts[a] : starts[b]], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    return Encoder(path)


@lru_cache(maxsize=1)
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in short ones, so that a task holds the tokens of few texts at a time."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _path(tokenizer: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)``: the token ids of every row's whole text.

    ``tokenizer`` is a byte-level BPE file in ``folder``; without a folder every
    worker looks in its own ``TOKENIZER_DIR``.  Special strings inside a text
    become their special tokens.  Null text counts as empty and has no tokens.
    Repeated rows are encoded each time; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(_path(tokenizer, folder))
        for batch in _slices(batches):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, ids array<int>")


def decode_tokens(encoded: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ``ids``, special tokens written out.

    Null ids count as none and give an empty text.
    """
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(_path(tokenizer, folder))
        for batch in _slices(batches):
            texts = pa.array(decoder.decode(batch.column(place)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.schema.simpleString()[len("struct<") : -1] + ", decoded string")
