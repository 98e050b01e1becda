"""Phrases whose words come together more often than chance, per language.

Counts are exact and need no table of all n-grams:

1. Every task counts its words and word pairs under a hash of ``BITS`` bits.
   Only hashes that reach the minimum count everywhere together can belong to a
   frequent phrase; they are kept as a bitmap of fixed size.
2. Every task packs its n-grams that pass the bitmap into count automata, one
   for each range of prefixes (a hash of the first two words).
3. The automata of a prefix range are united and their counts summed, at most
   ``FAN_IN`` at a time.
4. To cut a phrase in two, its range asks the ranges of the parts for their
   counts, each part once, and composes the answers with its own automaton.

With more text than the bitmap can tell apart it lets more n-grams through,
which costs time but changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.automata import CountAutomaton, Phrase, union
from sensorium.llm.scratch import materialize

#: Characters of text that a task counts together.
BLOCK = 8 << 20
#: The bitmap of frequent words and pairs has 2 ** BITS bits (8 MB).
BITS = 26
#: Bytes of text per prefix range.  Its share of the frequent phrases is below 5 * RANGE_BYTES / (2 * min_count) on average.
RANGE_BYTES = 1 << 26
FAN_IN = 64

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_MARKS = bytes.maketrans(PIECE_ENDS + b"\t", b"," * len(PIECE_ENDS) + b" ")


def number_words(texts: list[str]) -> tuple[np.ndarray, list[bytes]]:
    """All words of the texts as numbers, -1 between pieces, and the words in byte order."""
    raw = "\n".join(texts).encode().lower().translate(_MARKS).replace(b",", b" , ")
    cut = pc.split_pattern(pa.array([raw], pa.large_binary()), b" ").flatten().dictionary_encode()
    order = pc.array_sort_indices(cut.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    words = cut.dictionary.take(order).to_pylist()
    ids = rank[cut.indices.to_numpy()]
    if b"" in words[:1]:
        ids = ids[ids != 0]
    if b"," in words:
        ids[ids == words.index(b",")] = -1
    return ids, words


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """(language, word numbers, words) of about ``BLOCK`` characters at a time."""
    held: dict[str, list[str]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held[lang].append(text)
            size += len(text)
            if size >= BLOCK:
                yield from ((lang, *number_words(texts)) for lang, texts in held.items())
                held.clear()
                size = 0
    yield from ((lang, *number_words(texts)) for lang, texts in held.items())


def _places(lang: str, ids: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bit of every word, and of every pair of neighbours; -1 where a piece ends."""
    seed = xxhash.xxh32_intdigest(lang)
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words] + [0], np.uint64)[ids]
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[1:]
    pairs *= np.uint64(0xD6E8FEB86659FD93)
    one = np.where(ids >= 0, (hashes >> np.uint64(64 - BITS)).astype(np.int64), -1)
    two = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), (pairs >> np.uint64(64 - BITS)).astype(np.int64), -1)
    return one, two


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, ids, words in _by_language(batches):
        found, n = np.unique(np.concatenate(_places(lang, ids, words)).astype(np.int32), return_counts=True)
        keep = found >= 0
        yield pa.RecordBatch.from_arrays([pa.array(found[keep]), pa.array(n[keep])], ["place", "n"])


def frequent_phrases(ids: np.ndarray, words: list[bytes], one: np.ndarray, two: np.ndarray, longest: int) -> list[tuple[Phrase, int]]:
    """The sorted n-grams, with counts, all of whose words (``one``) and pairs (``two``) are marked."""
    phrases: list[Phrase] = [(w,) for w in words]
    at = np.flatnonzero(one)
    held = ids[at]
    n = np.bincount(held, minlength=len(words))
    found = [(phrases[i], int(n[i])) for i in np.flatnonzero(n)]
    marked = two & one[:-1] & one[1:]
    for length in range(2, longest + 1):
        more = at + length - 1 < len(ids)
        at, held = at[more], held[more]
        more = marked[at + length - 2]
        at, held = at[more], held[more]
        keys, held, n = np.unique(held * len(words) + ids[at + length - 1], return_inverse=True, return_counts=True)
        phrases = [(*phrases[p], words[w]) for p, w in zip((keys // len(words)).tolist(), (keys % len(words)).tolist())]
        found += zip(phrases, n.tolist())
    return sorted(found)


def prefix_range(phrase: Phrase, ranges: int) -> int:
    return xxhash.xxh32_intdigest(b" ".join(phrase[:2])) % ranges


def _unite(automata: DataFrame, keys: list[str], min_count: int) -> DataFrame:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        whole = union(map(CountAutomaton.from_bytes, group.automaton), min_count)
        return pd.DataFrame({"lang": group.lang[:1], "range": group["range"][:1], "automaton": [whole.to_bytes()]})

    return automata.groupBy(*keys).applyInPandas(run, "lang string, range int, automaton binary")


def _as_text(phrase: Phrase) -> str:
    return b" ".join(phrase).decode()


def _as_phrase(text: str) -> Phrase:
    return tuple(text.encode().split(b" "))


def best_cut(phrase: Phrase, a: int, n: int, count) -> tuple[int, int, int]:
    """(score, count of the first part, count of the rest) of the cut with the lowest score, the earliest on ties."""
    cuts = [(count(phrase[:k]), count(phrase[k:])) for k in range(1, len(phrase))]
    return min(((1000 * a * n // (first * rest), first, rest) for first, rest in cuts), key=lambda cut: cut[0])


def mine_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, longest: int = 5, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of every language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at spaces and tabs; A-Z are lower-cased.  A phrase is 2 to ``longest``
    words of one piece that occur ``a >= min_count`` times.  Cut in two parts
    that occur l and r times among n words, it scores ``1000 a n / (l r)``
    rounded down; its lowest-scoring cut counts.  A phrase that only occurs
    within one longer phrase is left out.  Equal scores are ordered by a, then
    by the phrase's bytes.

    Null text is empty and a null language is ``und``.  Repeated rows count each
    time; other columns are not read.  Without frequent phrases the result is
    empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    ranges = 1 + (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // RANGE_BYTES

    places = texts.mapInArrow(_count_places, "place int, n bigint")
    often = places.groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select(F.col("place").cast("long") + 1)
    often = often.toDF("bit").groupBy(F.expr("bitmap_bucket_number(bit)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
    bitmap = np.zeros(1 << (BITS - 3), np.uint8)
    for part, bits in often.collect():  # at most 2 ** BITS bits
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    marks = spark.sparkContext.broadcast(bitmap)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _by_language(batches):
            one, two = ((p >= 0) & (marks.value[p >> 3] >> (p & 7) & 1).astype(bool) for p in _places(lang, ids, words))
            split = defaultdict(list, {0: []})
            for phrase, n in frequent_phrases(ids, words, one, two, longest):
                split[prefix_range(phrase, ranges)].append((phrase, n))
            total = int((ids >= 0).sum())
            for place, phrases in split.items():
                row = {"lang": lang, "range": place, "words": 0 if place else total, "automaton": CountAutomaton.build(phrases).to_bytes()}
                yield pa.RecordBatch.from_pylist([row], pa.schema([("lang", pa.string()), ("range", pa.int32()), ("words", pa.int64()), ("automaton", pa.binary())]))

    packed = materialize(texts.mapInArrow(pack, "lang string, range int, words bigint, automaton binary"), "phrase-automata")
    totals = packed.groupBy("lang").agg(F.sum("words").alias("n"))
    automata = packed.drop("words")
    while (most := automata.groupBy("lang", "range").count().agg(F.max("count")).first()[0] or 0) > FAN_IN:
        part = F.pmod(F.xxhash64("automaton"), F.lit(2 * most // FAN_IN + 1))
        automata = materialize(_unite(automata.withColumn("part", part), ["lang", "range", "part"], 1), "phrase-automata")
    counts = materialize(_unite(automata, ["lang", "range"], min_count), "phrase-counts")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = {p for phrase, _ in CountAutomaton.from_bytes(row["automaton"]) for k in range(1, len(phrase)) for p in (phrase[:k], phrase[k:])}
                places = [prefix_range(p, ranges) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["lang"]] * len(parts), pa.string()), pa.array([row["range"]] * len(parts), pa.int32()), pa.array(places, pa.int32()), pa.array(map(_as_text, parts), pa.string())],
                    ["lang", "asker", "range", "part"],
                )

    def answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        automaton = CountAutomaton.from_bytes(held.automaton[0])
        return pd.DataFrame({"lang": asked.lang, "range": asked.asker, "part": asked.part, "n": [automaton.count(_as_phrase(p)) for p in asked.part]})

    def compose(held: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        parts = {_as_phrase(p): n for p, n in zip(answers.part, answers.n)}
        rows = []
        for phrase, a in CountAutomaton.from_bytes(held.automaton[0]) if len(parts) else ():
            if len(phrase) > 1:
                score, first, rest = best_cut(phrase, a, int(held.n[0]), parts.__getitem__)
                within = [_as_text(p) for p in (phrase[:-1], phrase[1:]) if parts[p] == a]
                rows.append((held.lang[0], _as_text(phrase), a, first, rest, int(held.n[0]), score, within))
        return pd.DataFrame(rows, columns=["lang", "phrase", "a", "l", "r", "n", "score", "within"])

    asked = counts.mapInArrow(ask, "lang string, asker int, range int, part string")
    answers = asked.groupBy("lang", "range").cogroup(counts.groupBy("lang", "range")).applyInPandas(answer, "lang string, range int, part string, n bigint")
    scored = counts.join(totals, "lang").groupBy("lang", "range").cogroup(answers.groupBy("lang", "range"))
    scored = materialize(scored.applyInPandas(compose, "lang string, phrase string, a long, l long, r long, n long, score long, within array<string>"), "scored-phrases")

    # A phrase within a longer one occurs as often as the next longer phrase between them, so one step is enough.
    covered = scored.select("lang", F.explode("within").alias("phrase")).distinct()
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(covered, ["lang", "phrase"], "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
