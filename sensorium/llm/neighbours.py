"""Approximate nearest neighbours by multiprobe p-stable hashing.

A vector's bucket is ``floor((x . a + b) / w)`` for a few Gaussian directions
``a`` (Datar, Immorlica, Indyk and Mirrokni 2004).  A query also visits the
buckets next to its own, in the order of how likely they hold a neighbour: the
less it would have to move to get there, the sooner (Lv et al. 2007).  Distances
to everything met are computed exactly, and the tables' best are merged.  In sparse
regions, where a query meets too few rows or only distant ones, it is compared
with all vectors instead.

Vectors are hashed once for each table and dealt into shards of bounded size; a
bucket larger than a shard is split over several, and its queries visit each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.scratch import hashed_sample, materialize


@dataclass(frozen=True)
class Plan:
    """Hash tables, directions per table, buckets visited per table, and bucket width in neighbour distances."""

    tables: int = 4
    directions: int = 8
    probes: int = 300
    width: float = 2.0
    #: A query whose k-th row is farther than so many neighbour distances is compared with all vectors.
    far: float = 1.5
    seed: int = 42
    #: Queries that the neighbour distance is measured on, against all distinct vectors.
    sample: int = 64
    #: Hashed rows in a shard.
    shard_rows: int = 20_000


def clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` in double precision, without null or zero vectors and such with null or non-finite parts."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    return df.where(F.col(id_col).isNotNull() & usable).select(F.col(id_col).cast("long").alias("vec_id"), x.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(rows - query).sum(axis=1))


def neighbour_distance(vectors: DataFrame, queries: DataFrame, k: int, sample: int) -> float:
    """Mean distance from ``sample`` queries to their k-th neighbour; 1 if there is none.

    Copies of a vector count once and a query's own copies not at all: they
    would say that neighbours are near where only copies are.
    """
    vectors, queries = (df.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector") for df in (vectors, queries))
    chosen = hashed_sample(queries, "vec_id", sample).collect()
    if not chosen:
        return 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            for q in chosen:
                d = _distances(rows, np.array(q.vector))
                d = np.sort(d[d > 0])[:k]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(d), q.vec_id)), pa.array(d)], ["query_id", "score"])

    near = vectors.mapInArrow(run, "query_id long, score double")
    nth = near.withColumn("n", F.row_number().over(Window.partitionBy("query_id").orderBy("score"))).where(F.col("n") <= k)
    return nth.groupBy("query_id").agg(F.max("score").alias("d")).agg(F.avg("d")).first()[0] or 1.0


class Hasher:
    """The buckets of vectors, and the buckets that queries visit, for every table."""

    def __init__(self, dims: int, width: float, plan: Plan):
        rng = np.random.default_rng(plan.seed)
        self.plan, self.width = plan, width
        self.a = rng.standard_normal((plan.tables, dims, plan.directions))
        self.b = rng.uniform(0, width, (plan.tables, 1, plan.directions))
        self.mix = rng.integers(1, 1 << 62, plan.directions) * 2 + 1
        self.steps = np.array(list(product((-1, 0, 1), repeat=plan.directions)), np.int64)

    def _places(self, rows: np.ndarray, table: int) -> np.ndarray:
        return (rows @ self.a[table] + self.b[table]) / self.width

    def _key(self, cells: np.ndarray, table: int) -> np.ndarray:
        return (cells * self.mix).sum(axis=-1) * self.plan.tables + table

    def buckets(self, rows: np.ndarray, table: int) -> np.ndarray:
        return self._key(np.floor(self._places(rows, table)).astype(np.int64), table)

    def probes(self, query: np.ndarray, table: int) -> np.ndarray:
        """The bucket of a query and those around it, by the squared distance to be moved."""
        place = self._places(query[None], table)[0]
        cell = np.floor(place)
        below = place - cell
        cost = np.where(self.steps < 0, below**2, np.where(self.steps > 0, (1 - below) ** 2, 0)).sum(axis=1)
        best = np.argsort(cost, kind="stable")[: self.plan.probes]
        return self._key(cell.astype(np.int64) + self.steps[best], table)


def _visit(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest rows of a shard, among those in the buckets that it visits."""
    out = []
    if len(rows) and len(queries):
        rows = rows.sort_values("bucket", kind="stable")
        keys, ids, x = rows.bucket.to_numpy(), rows.vec_id.to_numpy(), np.stack(rows.vector.to_numpy())
        for query_id, vector, buckets in zip(queries.query_id, queries.vector, queries.buckets):
            starts, ends = np.searchsorted(keys, buckets, "left"), np.searchsorted(keys, buckets, "right")
            met = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
            met = met[ids[met] != query_id]
            met = met[np.unique(ids[met], return_index=True)[1]]
            d = _distances(x[met], vector)
            best = np.lexsort((ids[met], d))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[met][best], "score": d[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _nearest(met: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of every query among those met, with their rank."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _compare_all(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int) -> DataFrame:
    """``(query_id, vec_id, score)``: each query's ``k`` nearest rows in every block of vectors.

    Vectors and queries are dealt into blocks of about ``block_rows``, and every
    block of the one meets every block of the other.
    """
    asked = queries.count()
    if not asked:
        return queries.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    blocks, groups = -(-vectors.count() // block_rows), -(-asked // block_rows)

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own), every)

    # To _visit, a block is one bucket that all its queries visit.
    held = dealt(vectors, "block", blocks, "group", groups).withColumn("bucket", F.lit(0).cast("long"))
    asking = dealt(queries, "group", groups, "block", blocks).withColumnRenamed("vec_id", "query_id")
    asking = asking.withColumn("buckets", F.array(F.lit(0).cast("long")))
    return held.groupBy("block", "group").cogroup(asking.groupBy("block", "group")).applyInPandas(
        lambda a, b: _visit(a, b, k), "query_id long, vec_id long, score double"
    )


def nearest_neighbours(df: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", plan: Plan = Plan()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for every row where ``is_query`` holds.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a row is not its own neighbour.  ``is_query`` is a condition
    on ``vec_id``.  Unusable vectors (see ``clean_vectors``) take no part; an id
    that comes twice is searched once, by its smallest vector.  A query gets fewer than
    ``k`` rows only if there are no more.  Vectors must have one length.
    """
    vectors = clean_vectors(df, id_col, vector_col).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = materialize(vectors, "vectors")
    queries = vectors.where(is_query)
    first = vectors.first()
    dims = len(first.vector) if first else 1
    distance = neighbour_distance(vectors, queries, k, plan.sample)
    hasher = Hasher(dims, plan.width * distance, plan)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, dims))
            for table in range(plan.tables):
                yield pa.RecordBatch.from_arrays([pa.array(hasher.buckets(rows, table)), *batch.columns], ["bucket", "vec_id", "vector"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_id, vector in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if batch.num_rows else ()):
                keys = np.concatenate([hasher.probes(vector, t) for t in range(plan.tables)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), query_id)), pa.array(keys)], ["query_id", "bucket"])

    rows = materialize(vectors.mapInArrow(index, "bucket long, vec_id long, vector array<double>"), "hashed-vectors")
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).withColumn("pieces", F.ceil(F.col("n") / plan.shard_rows))
    sizes = materialize(sizes, "bucket-sizes")
    shards = max(1, -(-(sizes.agg(F.sum("n")).first()[0] or 0) // plan.shard_rows))
    shard = F.pmod(F.xxhash64("bucket", "piece"), F.lit(shards))

    split = sizes.where("pieces > 1").select("bucket", "pieces")
    held = rows.join(split, "bucket", "left").withColumn("piece", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("vec_id"), "pieces")).otherwise(0))
    held = held.select(shard.alias("shard"), "bucket", "vec_id", "vector")
    visits = queries.mapInArrow(visit, "query_id long, bucket long").join(sizes, "bucket")
    visits = visits.select("query_id", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    visits = visits.groupBy("query_id", shard.alias("shard")).agg(F.collect_set("bucket").alias("buckets"))
    visits = visits.join(queries.select(F.col("vec_id").alias("query_id"), "vector"), "query_id")

    met = held.groupBy("shard").cogroup(visits.groupBy("shard")).applyInPandas(
        lambda a, b: _visit(a, b, k), "query_id long, vec_id long, score double"
    )
    ranked = materialize(_nearest(met.dropDuplicates(["query_id", "vec_id"]), k), "ranked")
    full = ranked.where((F.col("rank") == k) & (F.col("score") <= plan.far * distance)).select("query_id")
    left = materialize(queries.join(full, queries.vec_id == full.query_id, "left_anti"), "open-queries")
    exact = _nearest(_compare_all(vectors, left, k, plan.shard_rows), k)
    return ranked.join(full, "query_id", "left_semi").unionByName(exact).select("query_id", "rank", "vec_id", "score")
