"""Benchmark items inside documents, by size-partitioned MinHash containment search.

How much of a short item a long document contains is not their Jaccard
similarity, so the search hashes the item alone: its sketch is its smallest
shingle hashes, and a document is a candidate if it holds one of them.  How many
are kept depends on the item's size class (Zhu, Nargesian, Pu and Miller, "LSH
Ensemble", 2016, partition by size for the same reason): an item that may lack m
of its shingles keeps m + 1, so at least one of them is in every document that
contains enough of the item.  No match is missed, and candidates are then checked
by exact containment of the shingles themselves.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.scratch import materialize

#: Items with fewer words are common speech, and are found only in texts that hold nothing else.
LEAST_WORDS = 3


def match_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty array for null or empty text."""
    plain = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def _shingle(words: str, at: str, n: int) -> str:
    """SQL for the shingle that starts at word ``at``; a shorter text is one shingle."""
    return f"concat_ws(' ', slice({words}, {at} + 1, {n}))"


def shingle_array(words: str, n: int) -> Column:
    """The distinct shingles of an array of words."""
    return F.expr(
        f"if(size({words}) = 0, cast(array() as array<string>),"
        f" array_distinct(transform(sequence(0, greatest(size({words}) - {n}, 0)), i -> {_shingle(words, 'i', n)})))"
    )


def runs_of(words: str, n: int) -> Column:
    """The distinct runs of ``n`` words anywhere in an array of words, as items of that length are looked for."""
    enough = ">=" if n >= LEAST_WORDS else "="
    return F.expr(
        f"if(size({words}) {enough} {n}, array_distinct(transform(sequence(0, size({words}) - {n}), i -> {_shingle(words, 'i', n)})),"
        " cast(array() as array<string>))"
    )


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """``(item, hash)``: the smallest shingle hashes of each item, as many as its size class needs.

    ``items`` has ``item`` and ``shingles``.  Size classes are powers of two; the
    largest size of a class says how many shingles an item in it may lack.
    """
    largest = F.pow(2.0, F.ceil(F.log2(F.size("shingles").cast("double"))))
    keep = (F.floor((1 - containment) * largest + 1e-9) + 1).cast("int")
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    return items.where(F.size("shingles") > 0).select("item", F.explode(F.slice(hashes, F.lit(1), keep)).alias("hash"))


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """``(id, item_id, shared, item_shingles, containment)`` for every document that contains an item.

    An item is contained if the document has at least ``containment`` of its
    distinct shingles.  An item shorter than a shingle is one shingle of its own
    length; with under ``LEAST_WORDS`` words it must be the whole document.  Null and empty texts contain nothing and are contained
    nowhere; rows with a null id are not reported.  Rows that repeat an id are
    looked at one by one and the best is reported, once; the same holds for
    repeated items.  An empty table on either side gives an empty table.
    """
    n = shingle_words
    named = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), match_words(F.col(item_text_col)).alias("words"))
    named = named.select("item", shingle_array("words", n).alias("shingles"), F.least(F.size("words"), F.lit(n)).alias("width"))
    named = materialize(named.where("size(shingles) > 0"), "items")
    widths = sorted(r.width for r in named.select("width").distinct().collect())  # at most n numbers
    sketches = materialize(item_sketches(named, containment).distinct(), "item-sketches")

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = texts.select("id", match_words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = words.select("id", "words", F.explode(F.expr("sequence(0, size(words) - 1)")).alias("at"))
    hashes = []
    for width in widths or [n]:
        fits = f"at + {width} <= size(words)" if width >= LEAST_WORDS else f"at = 0 and size(words) = {width}"
        hashes.append(F.expr(f"if({fits}, xxhash64(concat_ws(' ', {', '.join(f'get(words, at + {i})' for i in range(width))})), null)"))
    hashes = starts.select("id", (F.explode(F.array(*hashes)) if hashes[1:] else hashes[0]).alias("hash")).where("hash is not null")
    # Spark broadcasts the sketches only while their measured size allows it, and shuffles both sides beyond.
    candidates = materialize(hashes.join(sketches, "hash").select("id", "item").distinct(), "candidates")

    shingled = texts.join(candidates.select("id").distinct(), "id", "left_semi").select("id", match_words(F.col("text")).alias("words"))
    shingled = shingled.select("id", F.concat(*(runs_of("words", width) for width in widths or [n])).alias("held"))
    pairs = shingled.join(candidates, "id").join(named, "item")
    shared = pairs.select("id", "item", F.size(F.array_intersect("shingles", "held")).alias("shared"), F.size("shingles").alias("item_shingles"))
    found = shared.withColumn("containment", F.col("shared") / F.col("item_shingles")).where(F.col("containment") >= containment)
    best = found.groupBy("id", "item").agg(F.max(F.struct("containment", "shared", "item_shingles")).alias("best"))
    return best.select("id", F.col("item").alias("item_id"), "best.shared", "best.item_shingles", "best.containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; all columns are kept, and so are rows with a null id."""
    found = materialize(find_contained_items(docs, items, id_col, **options).select(F.col("id").alias(id_col)).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti").select(*docs.columns)
