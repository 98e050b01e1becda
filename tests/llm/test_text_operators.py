"""URL rules, token counts, license notices and toxicity on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from sensorium.llm import licenses, queries, token_counts, toxicity, url_filter
from tests.llm.helpers import documents, prose

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = rest[:cut].translate({c: c + 32 for c in range(65, 91)})
    path = rest[cut:].split("#")[0].split("?")[0]
    fits = [(len(r), len(r.split("/")[0]), r, v) for v, r in rules for h, p in [(r.split("/", 1)[0], "/" + r.split("/", 1)[1])] if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "", "example.com/en/", "http://Example.COM/en/a?b#c", "https://www.example.com/en/x", "http://a.www.example.com/en/", "x://net/es/", "x://planet/es/", "x://a.net/fr/q",
            "x://a.net/fr", "http://example.com", "http://example.com?x/en/", "a://b://c.com/", "http://ÄB.com/\n/z", "http://" + "a." * 3000 + "com/" + "e" * 9000, "http://a.com/" * 2]
    pages = spark.createDataFrame([(i, u, "old", "old") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string, host string")
    got = url_filter.filter_urls(pages, RULES)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, RULES), r.url
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0


def test_equal_digests_are_told_apart_by_the_string(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda b, *a: len(b))
    (tmp_path / "rules").write_bytes(url_filter.pack_rules([("block", "aa.com/"), ("keep", "bb.com/")]))
    index = url_filter.RuleIndex(str(tmp_path / "rules"))
    assert index.match(["bb.com", "cc.com", "x.aa.com"], ["/", "/", "/"], "allow") == [("bb.com/", "keep"), (None, "allow"), ("aa.com/", "block")]


def tokenizer_folder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_pieces_count_like_whole_texts(name, monkeypatch):
    path = os.path.join(tokenizer_folder(), name)
    counter = token_counts.TokenCounter(path)
    r = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", chr(0x2003), "a", "don't", "It's", "12", "3,4", "<|endoftext|>", "Ünï", "!?", "x" * 50, chr(0x4E2D), "é"]
    texts = ["", " ", "a", *("".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(3000)), prose(1, 5000)]
    assert counter.count(texts) == counter.encode(texts)
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 100)
    assert counter.count(texts[:200]) == counter.encode(texts[:200])


def test_token_counts_of_odd_rows(spark):
    folder = tokenizer_folder()
    docs = documents(spark, [(1, None), (2, ""), (3, "é é"), (3, "é é"), (None, "a b"), (4, prose(2, 600))])
    rows = {(r.id, r.n_bytes, r.over_limit) for r in token_counts.count_tokens(docs, "byte_bpe_50k.json", folder).collect()}
    assert {(1, 0, False), (2, 0, False), (3, 5, False), (None, 3, False)} < rows and (4, len(prose(2, 600)), True) in rows
    assert token_counts.count_tokens(documents(spark, []), "byte_bpe_50k.json", folder).count() == 0


def test_alignment_anchors_chains_and_gaps():
    assert licenses.align("x a b q c y".split(), "a b c".split()) == [(1, 0), (2, 1), (4, 2)]
    assert licenses.align("c b a".split(), "a b c".split()) in ([(0, 2)], [(1, 1)], [(2, 0)])
    assert licenses.align("the mit the license".split(), "the mit license".split()) == [(0, 0), (1, 1), (3, 2)]
    assert licenses.align([], ["a"]) == []


def test_notices_in_texts(spark):
    mit, gpl = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["GPL-3.0"]
    noise = prose(9, 3000)
    texts = [None, "", noise, f"{noise}\n{mit} {noise}", f"{mit}\n{mit} {gpl.upper()}", f"the the under {gpl.replace('the ', 'the said ')} the", "under the license"]
    docs = documents(spark, list(enumerate(texts)))
    rows = licenses.scan_licenses(docs).collect()
    assert [(r.id, r.license) for r in sorted(rows, key=lambda r: (r.id, r.start_char))] == [(3, "MIT"), (4, "MIT"), (4, "MIT"), (4, "GPL-3.0"), (5, "GPL-3.0")]
    for r in rows:
        assert texts[r.id][r.start_char : r.end_char].lower().endswith(("license", "3"))
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_other_licenses_are_not_taken_for_known_ones(spark):
    other = ["Released under the ISC License.", "Released under the Example License.", "Licensed under the Example License, Version 2.0."]
    other.append("Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.")
    other.append("This work is licensed under the GNU General Public License, version 1.")
    assert licenses.scan_licenses(documents(spark, list(enumerate(other)))).collect() == []
    near = ["This is released under the MIT license", "Licensed under the Apache License 2.0", "Licensed under CC BY-NC-SA 3.0"]
    found = licenses.scan_licenses(documents(spark, list(enumerate(near)))).collect()
    assert [r.license for r in sorted(found, key=lambda r: r.id)] == ["MIT", "Apache-2.0", "CC-BY-NC-SA-3.0"]


def test_whole_texts_headers_and_variants(spark):
    whole = {p.stem: p.read_text() for p in licenses.TEXTS.glob("*.txt")}
    texts = {f"{n} text": t for n, t in whole.items()}
    texts |= {f"{n} header": licenses.GNU_HEADER.format(*v) for n, v in licenses.GNU.items()}
    texts |= {f"CC-{t}-{v} line": f"Licensed under CC {t} {v}." for t in licenses.CREATIVE_COMMONS for v in ("3.0", "4.0")}
    names, noise = list(texts), prose(5, 3000)
    docs = documents(spark, [(i, f"{noise}\n{texts[n]}\n{noise}") for i, n in enumerate(names)])
    rows = licenses.scan_licenses(docs).collect()
    assert sorted((names[r.id].split()[0], r.license) for r in rows) == sorted((n.split()[0],) * 2 for n in names)
    for r in rows:
        assert r.coverage == 1 and r.end_char - r.start_char > 0.95 * len(texts[names[r.id]].strip()) - 2


def labelled(spark, n):
    """Made-up texts; the toxic ones hold one of two invented swear words."""
    rows = [(i, prose(i, 60) + (f" {('zorkel', 'blimpf')[i % 2]} " if i % 4 == 0 else " ") + prose(i + 10_000, 60)) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)], "doc_id long, toxic int")
    return documents(spark, rows), labels


def test_toxic_texts_are_found_by_their_words(spark):
    docs, labels = labelled(spark, 600)
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"), labels)
    scores = {r.id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {i for i, s in scores.items() if s < 0.5}


def test_a_score_depends_on_the_whole_text_and_counts_grams_once(monkeypatch):
    weights = np.zeros(toxicity.BUCKETS, np.float32)
    weights[toxicity.distinct_grams("zorkel")] = 1
    model = toxicity.Model(weights, -3.0)
    late = prose(1, 3000) + " zorkel"
    assert model.score(late) > 0.5 > model.score(prose(1, 3000))
    assert model.score("zorkel") == model.score("Zorkel  ZORKEL\nzorkel")
    whole = set(toxicity.distinct_grams(late))
    monkeypatch.setattr(toxicity, "BLOCK", 100)
    assert set(toxicity.distinct_grams(late)) == whole


def test_log_count_ratios_equal_plain_counting(spark, monkeypatch):
    docs, labels = labelled(spark, 60)
    seen = {}
    choose = toxicity.choose_features
    monkeypatch.setattr(toxicity, "choose_features", lambda *counts: seen.setdefault("chosen", choose(*counts)))
    toxicity.fit_toxicity(docs.repartition(5), labels)
    marked = {r.doc_id: r.toxic for r in labels.collect()}
    texts = [(" " + " ".join(r.text.lower().split()) + " ", marked[r.doc_id]) for r in docs.collect() if marked.get(r.doc_id) in (0, 1)]
    n = [sum(y == c for _, y in texts) for c in (0, 1)]
    share = n[1] / len(texts)
    chosen, ratios = seen["chosen"]
    places = dict(zip(chosen.tolist(), ratios))
    holders = {}
    for k, (text, y) in enumerate(texts):
        for size in toxicity.ORDERS:
            for i in range(len(text) - size + 1):
                holders.setdefault(text[i : i + size], set()).add((k, y))
    checked = 0
    for gram, found in holders.items():
        h = 0x811C9DC5
        for byte in gram.encode():
            h = (h ^ byte) * 0x01000193 % 2**32
        place = (h ^ (h >> 15)) % toxicity.BUCKETS
        toxic, clean = sum(y for _, y in found) + share, sum(1 - y for _, y in found) + 1 - share
        want = np.log(toxic / (n[1] + share)) - np.log(clean / (n[0] + 1 - share))
        checked += place in places and abs(places[place] - want) < 1e-9
    assert checked > 0.95 * len(chosen)  # the rest share a bucket with another n-gram


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark, [(1, None), (2, ""), (None, "a"), (3, "b"), (3, "b")])
    labels = spark.createDataFrame([(1, 1), (3, None), (9, 0), (None, 1), (2, 5)], "doc_id long, toxic int")
    for d in (docs, docs.limit(0)):
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(d, labels)).collect()
        assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)


def test_labels_of_the_held_out_fold_are_not_learned(spark):
    docs, labels = labelled(spark, 200)
    changed = labels.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 5 = 0, 1 - toxic, toxic) as toxic")
    a, b = (queries.toxicity_model(docs, x) for x in (labels, changed))
    assert a.bias == b.bias and (a.weights == b.weights).all()
