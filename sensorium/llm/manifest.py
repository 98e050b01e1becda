"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Nodes have up to eight children.  Rows are numbered within their tree and cut
into aligned segments of 8 ** 4; one builder per segment hashes its subtree and
appends every node to the segment's log when it is complete, children first.
The roots of the segments are the leaves of the next tier, until one is left.

Because the order of completion depends on the numbers alone, a node's position
in a log has a closed form, and the siblings that a proof needs are fetched by
position.  A log holds ``subtree_size(8 ** 4, 4)`` = 4,681 digests at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.scratch import materialize
from sensorium.operators.ranking import range_running_sums

FAN = 8
#: Levels of nodes above the leaves of a full segment.
LEVELS = 4
SEGMENT = FAN**LEVELS

PATH = "array<struct<before: string, after: string>>"


def hash_fields(*values: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 byte count, ``:`` and text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one is left."""
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def subtree_size(leaves: int, level: int) -> int:
    """Nodes of a subtree of this height over so many leaves, all levels together."""
    return sum(-(-leaves // FAN**k) for k in range(level + 1))


def log_position(level: int, number: int, leaves: int, levels: int) -> int:
    """Where the log of ``leaves`` leaves and ``levels`` levels holds node ``number`` of a level."""
    first = number * FAN**level
    complete = sum(first // FAN**k for k in range(levels + 1))
    return complete + subtree_size(min(FAN**level, leaves - first), level) - 1


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes over the leaves in order of completion; the last one is the root."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        append(level + 1, _digest(children))

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def read_path(log: Sequence[str], number: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """The siblings of a leaf and of the nodes above it, those before and those after the node."""
    path = []
    for level in range(levels):
        here = number // FAN**level
        first = here - here % FAN
        end = min(first + FAN, -(-leaves // FAN**level))
        run = [log[log_position(level, k, leaves, levels)] if k != here else "" for k in range(first, end)]
        path.append({"before": "".join(run[: here - first]), "after": "".join(run[here - first :])})
    return path


@dataclass
class Tier:
    """``entries`` (tree, number, digest, ...) and their ``log`` (tree, segment, leaves, levels, nodes)."""

    entries: DataFrame
    log: DataFrame


def build_tiers(entries: DataFrame) -> tuple[list[Tier], DataFrame]:
    """The logs of every tree in ``entries`` (tree, number, digest, ...), and the roots ``(tree, digest)``.

    Numbers count the entries of a tree from 0 without gaps.
    """

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        levels = LEVELS if table["segment"][0].as_py() else height(len(table))  # the first segment is full unless it is the only one
        nodes = append_log(table["digest"].to_pylist(), levels)
        row = {"tree": table["tree"][0], "segment": table["segment"][0], "leaves": len(table), "levels": levels, "nodes": nodes}
        return pa.table({name: [value] for name, value in row.items()}, schema=pa.schema(
            [("tree", pa.string()), ("segment", pa.int64()), ("leaves", pa.int32()), ("levels", pa.int32()), ("nodes", pa.list_(pa.string()))]
        ))

    tiers = []
    while True:
        dealt = entries.select("tree", "number", "digest", F.expr(f"number div {SEGMENT}").alias("segment"))
        log = dealt.groupBy("tree", "segment").applyInArrow(build, "tree string, segment long, leaves int, levels int, nodes array<string>")
        tiers.append(Tier(entries, materialize(log, "manifest-log")))
        entries = tiers[-1].log.select("tree", F.col("segment").alias("number"), F.element_at("nodes", -1).alias("digest"))
        if entries.where("number > 0").isEmpty():
            return tiers, entries.select("tree", "digest")


def _extract(entries: pa.Table, log: pa.Table) -> pa.Table:
    """A segment's entries with their paths."""
    segment = log.to_pylist()[0]
    paths = [read_path(segment["nodes"], n % SEGMENT, segment["leaves"], segment["levels"]) + segment["above"] for n in entries["number"].to_pylist()]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    roots = pa.array([segment["subroot"]] * len(entries), pa.string())
    return entries.drop_columns("segment").append_column("subroot", roots).append_column("path", pa.array(paths, kind))


def add_paths(tiers: list[Tier], above: DataFrame | None = None) -> DataFrame:
    """The lowest tier's entries with ``subroot``, their tree's root, and ``path``, their siblings level by level up to the top.

    ``above`` (tree, path) continues the paths of each tree beyond its root.
    """
    roots = tiers[-1].log.select("tree", "segment", F.element_at("nodes", -1).alias("subroot"))
    if above is None:
        above = roots.withColumn("above", F.array().cast(PATH))
    else:
        above = roots.join(above.withColumnRenamed("path", "above"), "tree")
    for tier in reversed(tiers):
        entries = tier.entries.withColumn("segment", F.expr(f"number div {SEGMENT}"))
        logs = tier.log.join(above, ["tree", "segment"])
        schema = tier.entries.schema.simpleString()[len("struct<") : -1] + f", subroot string, path {PATH}"
        proved = entries.groupBy("tree", "segment").cogroup(logs.groupBy("tree", "segment")).applyInArrow(_extract, schema)
        above = proved.select("tree", F.col("number").alias("segment"), "subroot", F.col("path").alias("above"))
    return proved


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def prove_rows(rows: DataFrame, id_col: str = "doc_id", tree_col: str = "lang", digest_col: str = "digest") -> DataFrame:
    """``(id, ..., leaf, subroot, root, path)``: each row's digest, its tree's root, the root of all and the path there.

    The other columns of ``rows`` are carried along.  Every value of ``tree_col`` has a tree of
    its own, with its rows in the order of their ids (null first; rows with the
    same id by digest); the trees' roots, null first and then by bytes, are the
    leaves of the top tree.  Repeated rows are leaves of their own.  An empty
    table has no rows and no root.
    """
    others = [c for c in rows.columns if c not in (id_col, tree_col, digest_col)]
    kept = F.struct(*others).alias("kept") if others else F.lit(None).cast("struct<none: int>").alias("kept")
    # Null and "" stay apart and in order as join keys.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), kept)
    leaves = range_running_sums(leaves, ["tree"], ["id", "digest"]).withColumn("number", F.col("rank") - 1).drop("rank")
    trees, subroots = build_tiers(materialize(leaves, "manifest-leaves"))

    ordered = range_running_sums(subroots.select(F.lit("all").alias("group"), "tree", "digest"), ["group"], ["tree"])
    top, roots = build_tiers(ordered.select(F.col("group").alias("tree"), (F.col("rank") - 1).alias("number"), "digest", F.col("tree").alias("name")))
    paths = materialize(add_paths(top).select(F.col("name").alias("tree"), "path"), "manifest-paths")

    root = roots.first()
    proved = add_paths(trees, paths)
    return proved.select("id", *[F.col("kept")[c].alias(c) for c in others], F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).cast("string").alias("root"), "path")
