"""Merkle logs, positions and proofs against a plain level-by-level tree; all rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sensorium.llm import manifest


def digest(*nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 63, 64, 65, 100, 512, 513, 4095, 4096])
def test_log_positions_address_every_node(n):
    tree = plain_levels([digest(str(i)) for i in range(n)])
    levels = manifest.height(n)
    log = manifest.append_log(tree[0], levels)
    assert len(log) == manifest.subtree_size(n, levels) and log[-1] == tree[-1][0]
    for level, nodes in enumerate(tree):
        assert [log[manifest.log_position(level, k, n, levels)] for k in range(len(nodes))] == nodes


def test_proofs_lead_to_the_plain_root(spark):
    rows = [(i, "en" if i % 20 else "de", f"text {i}") for i in range(5200)]
    rows += [(9999, None, None), (9999, "", ""), (7, "en", "text 7"), (7, "en", "text 7"), (None, "en", "no id")]
    data = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(7)
    leaf = manifest.hash_fields(F.col("doc_id"), F.col("text"))
    got = manifest.prove_rows(data.select("doc_id", "lang", leaf.alias("digest"), F.lit("x").alias("path"), F.lit(5).alias("number")).drop("path"))
    assert got.columns == ["id", "number", "leaf", "subroot", "root", "path"]
    got = got.withColumn("back", manifest.fold("leaf", "path")).withColumn("forged", manifest.fold(F.sha2("leaf", 256), "path")).collect()

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = {}
    for i, lang, text in rows:
        trees.setdefault(lang, []).append((i is not None, i, digest(field(i), field(text))))
    subroots = {lang: plain_levels([d for *_, d in sorted(of)])[-1][0] for lang, of in trees.items()}
    root = plain_levels([subroots[lang] for lang in (None, "", "de", "en")])[-1][0]
    assert sorted(r.leaf for r in got) == sorted(d for of in trees.values() for *_, d in of)
    assert {r.subroot for r in got} == set(subroots.values()) and {r.root for r in got} == {root}
    assert all(r.back == root and r.forged != root for r in got)


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.prove_rows(spark.createDataFrame([], "doc_id long, lang string, digest string")).count() == 0
