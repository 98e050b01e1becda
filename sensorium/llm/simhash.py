"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2r`` bits have a common value within
``r`` bits of both.  So every distinct fingerprint emits all values of its ball
of radius ``r``; fingerprints that meet on a value are close, and no pair is
missed (Manku, Jain and Das Sarma 2007 describe the fingerprints).  One value is
in the balls of a bounded number of fingerprints (65 for ``r = 1``), and each of
them is linked to one of their number only, so copies never multiply into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.components import connected_components
from sensorium.llm.scratch import materialize

#: Shingles hashed at a time, so that the longest text needs bounded memory.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased; a bit is 1 if it is set in over half of the shingles'
    XXH64 (seed 42), repeated shingles counting each time.  A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        part = words[at : min(at + BLOCK, count) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if count > 1 or len(words) == shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, fingerprint bigint")


def _ball(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` ones, as signed numbers."""
    masks = [sum(1 << i for i in c) for n in range(radius + 1) for c in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join exactly the fingerprints within ``max_bits`` bits, directly or in steps.

    ``prints`` has one row per distinct ``fingerprint``.  Every fingerprint that
    meets others on a value is linked to the smallest one there, and the link is
    kept if the two differ in at most ``max_bits`` bits.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half of the distance")
    masks = F.array(*[F.lit(m).cast("long") for m in _ball(max_bits // 2)])
    variants = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint"
    )
    lowest = F.min("fingerprint").over(Window.partitionBy("variant"))
    return (
        variants.select(F.col("fingerprint").alias("a"), lowest.alias("b"))
        .where("a <> b")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, the row's own
    included.  Null, empty and blank texts share fingerprint 0 and so one
    group.  Repeated rows are returned as often as they come.  Rows with a null
    id are grouped too, but never name a group that has another id.  An empty
    table gives an empty table; other columns are not read.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(groups, max_bits))
    named = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(first, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of each group stays.

    All columns are kept.  A repeated id is one document and stays once.  Rows
    with a null id cannot be told apart by id and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits).where("id is not null")
    out = groups.groupBy("id").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    out = materialize(out.where("n > 1 or id <> component_id"), "copies")
    again = out.where("id = component_id").select(F.col("id").alias(id_col))
    single = docs.join(out.select(F.col("id").alias(id_col)), id_col, "left_anti")
    return single.unionByName(docs.join(again, id_col, "left_semi").dropDuplicates([id_col])).select(*docs.columns)
