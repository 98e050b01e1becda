"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

The classifier of Wang and Manning, "Baselines and Bigrams" (2012): a text is the
set of its hashed byte n-grams, each n-gram has the log ratio of its smoothed
document rates in the two classes, and a logistic regression weighs the ratios.
Fitting uses a bounded sample of labelled rows; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.scratch import hashed_sample, materialize

#: n-gram lengths in bytes of lower-cased text with single spaces between words.
ORDERS = (4, 5, 6)
BUCKETS = 1 << 20
#: Labelled rows that the classifier is fitted on at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
#: n-grams kept: those whose rates differ most surely between the classes.
MAX_FEATURES = 1 << 12
#: Bytes of a text looked at together.
BLOCK = 1 << 20


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, with repeats, a block and a length at a time."""
    raw = np.frombuffer(b" " + b" ".join((text or "").lower().encode().split()) + b" ", np.uint8)
    for at in range(0, len(raw), BLOCK):
        part = raw[at : at + BLOCK + ORDERS[-1] - 1].astype(np.uint32)
        h = np.full(len(part), 0x811C9DC5, np.uint32)
        for n in range(1, min(ORDERS[-1], len(part)) + 1):
            h = (h[: len(part) - n + 1] ^ part[n - 1 :]) * np.uint32(0x01000193)
            if n in ORDERS:
                yield (h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def distinct_grams(text: str | None) -> np.ndarray:
    """The sorted buckets of a text's n-grams, each once."""
    found = [np.unique(h) for h in gram_buckets(text)]
    return np.unique(np.concatenate(found)).astype(np.int32) if found else np.zeros(0, np.int32)


@dataclass
class Model:
    """Weight of every n-gram bucket, and the intercept."""

    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.used = self.weights != 0

    def score(self, text: str | None) -> float:
        """Probability of label 1; an n-gram counts once however often it comes."""
        hits = np.unique(np.concatenate([np.zeros(0, np.uint32), *(h[self.used[h]] for h in gram_buckets(text))]))
        z = self.bias + float(self.weights[hits].sum(dtype=np.float64))
        return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Log ratio of each n-gram's document rates, and how sure it is (in standard errors).

    Counts are smoothed by one document shared in the classes' proportion, so an
    n-gram that was never seen has ratio 0.
    """
    share = n_toxic / (n_toxic + n_clean)
    p, q = toxic + share, clean + 1 - share
    ratio = np.log(p / (n_toxic + share)) - np.log(q / (n_clean + 1 - share))
    return ratio, np.abs(ratio) / np.sqrt(1 / p + 1 / q)


def choose_features(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted buckets whose rates differ most surely between the classes, and their log-count ratios."""
    ratio, sure = log_count_ratios(toxic, clean, n_toxic, n_clean)
    chosen = np.sort(np.argsort(-sure, kind="stable")[:MAX_FEATURES])
    return chosen, ratio[chosen]


def fit(features: list[np.ndarray], labels: np.ndarray, r: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on log-count ratios, by accelerated gradient descent.

    Every text is given by the numbers of its features; feature i has the value ``r[i]``.
    """
    y = labels.astype(np.float64)
    n, n_toxic = len(y), y.sum()
    rows = np.repeat(np.arange(n), [len(f) for f in features])
    cols = np.concatenate(features)
    values = r[cols]
    # The largest eigenvalue of X'X / n bounds the curvature; a few power steps find it.
    v = np.ones(len(r))
    for _ in range(15):
        v /= np.linalg.norm(v) or 1.0
        v = np.bincount(cols, values * np.bincount(rows, values * v[cols], n)[rows], len(r)) / n
    rate = 1 / (0.3 * np.linalg.norm(v) + 0.25 + penalty)
    w, b = np.zeros(len(r)), np.log(n_toxic / (n - n_toxic))
    w0, b0 = w, b
    for step in range(steps):
        ahead, ahead_b = w + step / (step + 3) * (w - w0), b + step / (step + 3) * (b - b0)
        w0, b0 = w, b
        z = np.bincount(rows, values * ahead[cols], n) + ahead_b
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - y
        w = ahead - rate * (np.bincount(cols, values * error[rows], len(r)) / n + penalty * ahead)
        b = ahead_b - rate * error.mean()
    return w, float(b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fit on the rows of ``docs`` that ``labels`` marks 0 or 1.

    At most ``max_rows`` labelled ids are used, those with the smallest hashes.
    Other labels, ids and texts that are null, and repeated labels that disagree
    are left out.  Without examples of both classes every text gets the share of
    label 1, or one half without any example.

    Tasks count in how many texts of each class every n-gram bucket occurs, and
    Spark adds the counts up.  Only then are the texts read as features, so the
    one task that fits holds at most ``max_rows`` times ``MAX_FEATURES`` small
    numbers, however long the texts are.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("low"), F.max(label_col).alias("label"))
    ids = docs.select(F.col(id_col).alias("id")).join(known.where("low = label"), "id").groupBy("id").agg(F.max("label").alias("label"))
    sample = materialize(hashed_sample(materialize(ids, "labelled-ids"), "id", max_rows), "labelled-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    texts = materialize(texts.join(F.broadcast(sample), "id"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS + 1), np.int64)  # the last column counts texts
        for batch in batches:
            for text, label in zip(batch.column(1), batch.column(2).to_pylist()):
                found[label, distinct_grams(text.as_py())] += 1
                found[label, BUCKETS] += 1
        used = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[1, used]), pa.array(found[0, used])], ["bucket", "toxic", "clean"])

    # One row for each bucket at most, whatever the number of texts.
    counts = texts.mapInArrow(count, "bucket long, toxic long, clean long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    toxic, clean = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
    toxic[counts["bucket"].to_numpy()], clean[counts["bucket"].to_numpy()] = counts["toxic"].to_numpy(), counts["clean"].to_numpy()
    n_toxic, n_clean = int(toxic[BUCKETS]), int(clean[BUCKETS])
    weights = np.zeros(BUCKETS, np.float32)
    if not n_toxic or not n_clean:
        return Model(weights, float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))
    chosen, ratio = choose_features(toxic[:BUCKETS], clean[:BUCKETS], n_toxic, n_clean)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.searchsorted(chosen, np.intersect1d(chosen, distinct_grams(t.as_py()), True)).astype(np.int32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.int32()), pa.array(grams, pa.binary())], ["id", "label", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))]
        rows.sort(key=lambda x: (x[0], x[2]))  # the same model whatever order the rows arrive in
        w, bias = fit([np.frombuffer(f, np.int32) for *_, f in rows], np.array([y for _, y, _ in rows]), ratio)
        yield pa.RecordBatch.from_arrays([pa.array([w.tolist()]), pa.array([bias])], ["w", "bias"])

    kind = docs.schema[id_col].dataType.simpleString()
    features = texts.mapInArrow(extract, f"id {kind}, label int, features binary")
    row = features.repartition(1).mapInArrow(train, "w array<double>, bias double").first()
    weights[chosen] = np.array(row.w) * ratio
    return Model(weights, row.bias)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row: the probability of label 1 for the whole text.

    Null text counts as empty and gets a score too.  Repeated rows get equal
    scores; only the text is an input of the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, score double")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [shared.value.score(t.as_py()) < threshold for t in batch.column(place)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
