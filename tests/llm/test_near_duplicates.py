"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from sensorium.llm import simhash
from sensorium.llm.components import connected_components
from tests.llm.helpers import documents, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(prints):
    """Smallest id reachable over links of at most two bits, for a map of id to fingerprint."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in [None, "", " \n\t", "One", "one TWO", "one two three", "Ä b\x0bc d\x85e", prose(1, 500), "same " * 300]:
        assert simhash.text_fingerprint(text) == plain_fingerprint(text)


def test_blocks_do_not_change_a_long_text(monkeypatch):
    text = prose(2, 1000)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.text_fingerprint(text) == plain_fingerprint(text)


def test_links_join_exactly_the_close_fingerprints(spark):
    r = random.Random(5)
    prints, value = {}, r.getrandbits(64)
    for i in range(60):  # a chain that drifts, so that groups reach further than two bits
        for _ in range(r.choice([1, 2, 2, 3])):
            value ^= 1 << r.randrange(64)
        prints[i] = value - (1 << 64) if value >> 63 else value
    table = spark.createDataFrame(list({(v,) for v in prints.values()}), "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(table)).collect()}
    want = plain_groups(prints)
    groups = {}
    for i, v in prints.items():
        groups.setdefault(roots.get(v, v), set()).add(want[i])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


def test_documents_with_odd_rows(spark):
    long_text = prose(3, 400)
    rows = [(5, long_text), (3, long_text.upper()), (9, long_text + " tail"), (1, None), (2, ""), (4, "  \n"), (7, prose(4, 300)), (7, prose(4, 300)), (None, long_text)]
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    want = plain_groups({i: plain_fingerprint(t) for i, t in rows if i is not None})
    assert len(got) == len(rows)
    assert all(r.component_id == want[r.id] for r in got if r.id is not None)
    assert all(r.component_id == 3 for r in got if r.id is None)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    text = prose(6, 200)
    docs = documents(spark, [(8, text), (2, text), (5, prose(7, 200)), (5, prose(7, 200)), (None, text), (None, text)])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 2, 5]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
    assert simhash.keep_one_per_group(documents(spark, [])).count() == 0
