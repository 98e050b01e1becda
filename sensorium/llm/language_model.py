"""Log-likelihood of whole documents under a recurrent language model.

The output is factored by word classes: a gated recurrent network gives the next
word's class from everything read so far, and a softmax over the words of that
class, given the same state, the word.  Classes gather words that keep the same
company and are about as common.  Words too uncommon for a class of their kind
take their corpus share.

Counts and training cover every word of every training document.  For training,
texts are cut into windows, and each round takes its share of them: every task
improves the current weights on its own windows, and the average is the next
round's start (local SGD).  Small corpora are trained on by few tasks, so that
each has enough to learn from.  Scoring reads every text whole, from its first word
to its end mark, and carries the state all the way.  Only the commonest words are known to the workers; the
counts of the others come by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm import gru
from sensorium.llm.class_words import ClassWords, split_classes
from sensorium.llm.scratch import materialize
from sensorium.llm.words import lower_ascii, split_words

#: Words with a class of their kind; all others share one class.
COMMON_WORDS = 1 << 16
#: Groups of words with like company, which are cut into classes.
GROUPS = 16
HIDDEN = 24
#: Words of a training window, and the rounds that share out the windows.
WINDOW = 64
ROUNDS = 3
#: Words that a training task has at least, where the corpus has as many.
LESSON = 1 << 21
#: Words scored together, so that the steps of a long text are shared with others.
TOGETHER = 1 << 21
#: States gathered before the words of the classes are learned from them.
GATHER = 1 << 16
#: The commonest words, whose presence describes a word's company.
COMPANY = 32
#: Windows looked at together, as a power of two, so that a batch of long texts needs bounded memory.
BLOCK_BITS = 12


@dataclass
class Model:
    """The network, the class of every word number (at last those of uncommon words and of the end), and the words of the classes."""

    network: dict[str, np.ndarray]
    classes: np.ndarray
    words: ClassWords

    def table(self) -> np.ndarray:
        """Everything learned, in rows of ``HIDDEN`` numbers."""
        flat = np.concatenate([self.network[k].ravel() for k in gru.NAMES])
        return np.concatenate([np.pad(flat, (0, -len(flat) % HIDDEN)).reshape(-1, HIDDEN), self.words.vectors])

    def with_table(self, table: np.ndarray) -> Model:
        """This model with other numbers learned."""
        table = table.astype(np.float32)
        split = len(table) - len(self.words.vectors)
        sizes = [self.network[k].size for k in gru.NAMES]
        parts = np.split(table[:split].ravel(), np.cumsum(sizes))
        network = {k: part.reshape(self.network[k].shape) for k, part in zip(gru.NAMES, parts)}
        return replace(self, network=network, words=replace(self.words, vectors=table[split:]))


class Gathered:
    """Hands arrays on to ``use`` once ``GATHER`` rows have come together."""

    def __init__(self, use: Callable):
        self.use, self.parts, self.rows = use, [], 0

    def add(self, *arrays: np.ndarray) -> None:
        self.parts.append(arrays)
        self.rows += len(arrays[0])
        if self.rows >= GATHER:
            self.finish()

    def finish(self) -> None:
        if self.parts:
            self.use(*(np.concatenate(x) for x in zip(*self.parts)))
        self.parts, self.rows = [], 0


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, count)`` over all texts, A-Z lower-cased."""
    return docs.select(F.explode(split_words(lower_ascii(F.col(text_col)))).alias("word")).groupBy("word").count()


def common_words(counts: DataFrame, most: int) -> DataFrame:
    """The words that come at least so often that there are at most ``most`` of them."""
    by_count = counts.groupBy("count").agg(F.count("*").alias("words"))
    upto = by_count.withColumn("words", F.sum("words").over(Window.orderBy(F.desc("count"))))
    least = upto.where(F.col("words") <= most).agg(F.min("count")).first()[0]
    return counts.where(F.col("count") >= least) if least else counts.limit(0)


def number_words(docs: DataFrame, is_training, id_col: str, text_col: str, vocabulary) -> DataFrame:
    """``(id, learn, ids, rare)``: each whole text as word numbers and an end mark, and its uncommon words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        other, get = len(known), known.get
        for batch in batches:
            ids, rare = [], []
            for text in batch.column(2):
                words = (text.as_py() or "").encode().lower().split()
                numbers = np.fromiter((get(w, other) for w in words), np.int32, len(words))
                rare.append([words[i].decode() for i in np.flatnonzero(numbers == other)])
                ids.append(np.append(numbers, other + 1).astype(np.int32))
            columns = [batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32())), pa.array(rare, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "learn", "ids", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    learn = F.coalesce(is_training, F.lit(False))
    return docs.select(F.col(id_col).alias("id"), learn.alias("learn"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, learn boolean, ids array<int>, rare array<string>"
    )


def text_windows(texts: pa.ListArray, end: int) -> np.ndarray:
    """All words of some texts in rows of ``WINDOW``, each after the word before it, which is ``end`` for a text's first.

    -1 fills the last row of a text.
    """
    flat, lengths = texts.flatten().to_numpy(zero_copy_only=False), texts.value_lengths().to_numpy(zero_copy_only=False)
    rows = -(-lengths // WINDOW)
    first = np.cumsum(rows) - rows
    table = np.full((rows.sum(), WINDOW + 1), -1, np.int32)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    table[np.repeat(first, lengths) + at // WINDOW, at % WINDOW + 1] = flat
    table[1:, 0] = table[:-1, -1]
    table[first[rows > 0], 0] = end
    return table


def add_company(near: np.ndarray, words: np.ndarray) -> None:
    """Add to ``near[word]`` the windows (rows of ``words``) in which each of the commonest words is with it."""
    size = 1 << BLOCK_BITS
    for at in range(0, len(words), size):
        block = words[at : at + size]
        # Word and row in one number; both fit, as words are at most COMMON_WORDS + 1.
        once = np.sort(((block << BLOCK_BITS) + np.arange(len(block), dtype=np.int32)[:, None])[block >= 0])
        once = once[np.diff(once, prepend=-1) != 0]
        word, row = once >> BLOCK_BITS, once & (size - 1)
        there = np.zeros((len(block), COMPANY), np.float32)
        common = word < COMPANY
        there[row[common], word[common]] = 1
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        near[word[starts]] += np.add.reduceat(there[row], starts, axis=0)


def _company(texts: DataFrame, size: int) -> np.ndarray:
    """For each common word, in how many windows each of the commonest words is with it, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.zeros((size + 2, COMPANY), np.float32)
        for batch in batches:
            add_company(near, text_windows(batch.column(0), size + 1)[:, 1:])
        used = np.flatnonzero(near[:size].any(axis=1))
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * COMPANY, pa.int32()), pa.array(near[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), values], ["word", "near"])

    sums = [F.sum(F.col("near")[i].cast("double")).alias(f"n{i}") for i in range(COMPANY)]
    rows = texts.mapInArrow(run, "word int, near array<float>").groupBy("word").agg(*sums).toPandas().to_numpy(dtype=float)
    out = np.zeros((size, COMPANY))
    if len(rows):
        out[rows[:, 0].astype(int)] = rows[:, 1:]
    return out


def group_words(near: np.ndarray, counts: np.ndarray, groups: int = GROUPS, steps: int = 20) -> np.ndarray:
    """A group for each word by k-means on the direction of its company; words without company share group 0."""
    x = np.sqrt(near)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    start = np.linspace(0, len(x) - 1, min(groups, len(x))).astype(int) if len(x) else np.zeros(0, int)
    centres, label = x[start // 8], np.zeros(len(x), np.int64)
    weight = np.sqrt(counts)[:, None]
    for _ in range(steps if len(x) else 0):
        label = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, label, x * weight)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
    return label


def _train_round(texts: DataFrame, model: Model, turn: int) -> Model:
    """One round: every task trains on its windows of this turn; the result is the average by number of windows."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, seen, used = shared.value, 0, 0
        words = replace(start.words, vectors=start.words.vectors.copy())
        lesson = Gathered(words.learn)

        def tables() -> Iterator[np.ndarray]:
            nonlocal seen, used
            for batch in batches:
                table = text_windows(batch.column(0), len(start.classes) - 1)
                # Windows of one text lie side by side: mix them, in the same way every round.
                table = table[np.random.default_rng(seen).permutation(len(table))[(turn - seen) % ROUNDS :: ROUNDS]]
                seen, used = seen + batch.num_rows, used + len(table)
                yield table

        network = gru.train(start.network, tables(), start.classes, lesson.add)
        lesson.finish()
        if used:
            table = replace(start, network=network, words=words).table()
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * HIDDEN, pa.int32()), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table)), pa.int32()), pa.array(np.full(len(table), float(used))), values], ["row", "n", "part"])

    sums = [(F.sum(F.col("n") * F.col("part")[i]) / F.sum("n")).alias(f"v{i}") for i in range(HIDDEN)]
    mean = texts.mapInArrow(run, "row int, n double, part array<float>").groupBy("row").agg(*sums).toPandas()
    return model.with_table(mean.sort_values("row").to_numpy()[:, 1:]) if len(mean) else model


def _together(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.Table]:
    """The rows of the batches, in tables whose lists in ``column`` have about ``TOGETHER`` items."""
    waiting, items = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            items += len(batch.column(column).flatten())
        if waiting and (batch is None or items >= TOGETHER):
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting, items = [], 0


def score_documents(docs: DataFrame, is_training, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every row; scores are log10.

    ``is_training`` is the condition for the rows to learn from.  Tokens are the
    words of a text, A-Z lower-cased, and one end mark; ``n_known`` of them were
    seen in training, which had ``train_tokens``.  ``base_score`` is the add-one
    unigram log-probability, ``score`` the model's.  Null text is an empty text,
    which is its end mark.  Repeated rows are scored, and learned from, each
    time.  Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    learned = docs.where(is_training)
    counts = materialize(word_counts(learned, text_col), "word-counts")
    texts = learned.count()
    words, total = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    tokens = total + texts
    distinct = words + (texts > 0)

    top = common_words(counts, COMMON_WORDS).toPandas().sort_values(["count", "word"], ascending=[False, True])
    common = top["count"].to_numpy(dtype=np.int64)
    vocabulary = {w.encode(): i for i, w in enumerate(top["word"])}
    numbered = number_words(docs, is_training, id_col, text_col, spark.sparkContext.broadcast(vocabulary))
    numbered = materialize(numbered.withColumn("row", F.monotonically_increasing_id()), "numbered-words")
    lessons = numbered.where("learn").select("ids").coalesce(max(1, tokens // LESSON))
    own_class = split_classes(group_words(_company(lessons, len(common)), common))

    # Word numbers go on with "uncommon" and the end mark, and so do the classes.
    number = int(own_class.max(initial=-1)) + 1
    rest, end = number, number + 1
    rest_mass = (total - common.sum()) + (words - len(common)) + 1.0
    prior = np.bincount(own_class, common, number + 2) + 0.5
    prior[[rest, end]] += [total - common.sum(), texts]
    network = gru.initial_weights(number + 2, HIDDEN, prior / prior.sum())
    model = Model(network, np.append(own_class, [rest, end]), ClassWords.start(own_class, common, HIDDEN, number))
    for turn in range(ROUNDS):
        model = _train_round(lessons, model, turn)

    rest_share = -np.log10(rest_mass)
    in_corpus = np.concatenate([np.log10(common + 1.0), [0.0, np.log10(texts + 1.0)]])
    scorer = spark.sparkContext.broadcast((model, in_corpus))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, in_corpus = scorer.value
        for batch in _together(batches, 2):
            flat = batch.column(2).combine_chunks()
            flat, lengths = flat.flatten().to_numpy(), flat.value_lengths().to_numpy()
            starts = np.cumsum([0, *lengths])
            ids = [flat[a:b] for a, b in zip(starts, starts[1:])]
            words = np.zeros(len(ids))

            def add_words(states: np.ndarray, which: np.ndarray, numbers: np.ndarray) -> None:
                np.add.at(words, which, model.words.log_shares(states, numbers))

            seen = Gathered(add_words)
            score = gru.sequence_scores(model.network, [model.classes[i] for i in ids], model.classes[-1], watch=lambda states, which, t: seen.add(states, which, flat[starts[which] + t]))
            seen.finish()
            score = (score + words) / np.log(10) + [rest_share * (i == len(model.classes) - 2).sum() for i in ids]
            base = pa.array([in_corpus[i].sum() for i in ids], pa.float64())
            columns = [batch.column(0), batch.column(1), pa.array(lengths, pa.int64()), batch.column(3), base, pa.array(score)]
            yield from pa.Table.from_arrays(columns, ["row", "id", "n_tokens", "n_rare", "base", "score"]).to_batches()

    kind = docs.schema[id_col].dataType.simpleString()
    read = numbered.select("row", "id", "ids", F.size("rare").alias("n_rare")).mapInArrow(
        run, f"row bigint, id {kind}, n_tokens bigint, n_rare int, base double, score double"
    )

    # Every uncommon word adds the logarithm of its count; unseen words add nothing.
    rare = numbered.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("count") + 1.0)).alias("extra"), F.count("*").alias("seen"))
    extra, seen = F.coalesce("extra", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    end_seen = 0 if texts else 1
    return read.join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + seen - end_seen).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + extra - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"), (F.col("score") + extra).alias("score"),
    )
