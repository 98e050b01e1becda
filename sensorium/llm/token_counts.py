"""Token counts of whole texts with a public tokenizer file.

Most of a corpus is the same few pieces over and over, so a batch is cut at
boundaries that no token can cross, every distinct piece is encoded once, and a
text's count is the sum over its pieces.  Only lengths leave the worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text handed to the tokenizer, and taken from a batch, at a time.
BATCH_BYTES = 4 << 20
#: Pieces a worker remembers between batches; beyond it forgets them and encodes them again.
REMEMBERED = 1_000_000

_SPACE = " \t-\r"
# A token can start with white space but not go on after a word into the next white space.
# The second part keeps runs together that mix ASCII with other white space.
_ODD = "".join(chr(c) for c in range(0x0E, 0x3001) if c != 0x20 and chr(c).isspace())
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:(?<=[{_ODD}])[{_SPACE}]+[^{_SPACE}]*)*|[{_SPACE}]+")


def byte_batches(texts: list[str], limit: int) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``limit`` characters each."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class TokenCounter:
    """Counts tokens without begin, end or other added tokens; special strings in a text count as the library reads them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.known: dict[str, int] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            self.separable = False
            return
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda texts: [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])
        self.separable = plain and not spec.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")

    def _learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        for batch in byte_batches(new, BATCH_BYTES):
            self.known.update(zip(batch, self.encode(batch)))

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of every text."""
        if not self.separable:
            return [n for batch in byte_batches(texts, BATCH_BYTES) for n in self.encode(batch)]
        out: list[int] = []
        for batch in byte_batches(texts, BATCH_BYTES):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            # Cut at single spaces; a text where one follows white space is cut by the full rule instead.
            cut = []
            for text in batch:
                parts = text.split(" ")
                ends = {p[-1:] for p in parts[:-1]}
                if parts[-1] == "" or any(e == "" or e.isspace() for e in ends):
                    cut.append(_PIECE.findall(text))
                else:
                    cut.append([parts[0], *map(" ".__add__, parts[1:])])
            self._learn(set().union(*cut))
            out += [sum(map(self.known.__getitem__, pieces)) for pieces in cut]
        return out


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer: str, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer`` is a ``.json`` or ``.model`` file in ``folder``; without a
    folder every worker looks in its own ``TOKENIZER_DIR``.  Null text counts as
    empty, so 0 bytes and 0 tokens.  Repeated rows are counted each time; other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = counter.count(texts)
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            over = pa.array([n > limit for n in tokens], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(tokens, pa.int64()), over], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
