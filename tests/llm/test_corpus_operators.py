"""Decontamination, mixing, neighbours, language model and preferences against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorium.llm import decontamination, gru, language_model, mixing, neighbours, preferences
from sensorium.llm.class_words import ClassWords, split_classes
from tests.llm.helpers import documents, prose


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, item):
    """Runs of five words, or of the item's length if that is shorter; very short items must be the whole text."""
    words, n = plain_words(text), min(5, len(plain_words(item)))
    if not n or (n < decontamination.LEAST_WORDS and len(words) != n):
        return set()
    return {" ".join(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_contained_items_equal_brute_force(spark):
    items = [(i, prose(i, 8 + 3 * i)) for i in range(12)] + [(50, "One two"), (53, "One two three four"), (54, "two three four"), (51, None), (52, ""), (None, prose(3, 20)), (3, prose(3, 17))]
    rows = []
    for i in range(60):
        item = items[i % 12][1].split()
        cut = item[: max(1, len(item) * (5 + i % 6) // 10)]  # from half of the item to all of it
        rows.append((i, prose(100 + i, 200 * (i % 4)) + "\n" + ", ".join(cut).upper() + "! " + prose(200 + i, 30)))
    rows += [(70, None), (71, ""), (72, "one, TWO"), (74, prose(5, 90) + " one two three; FOUR " + prose(6, 90)), (75, "one two three"), (76, "two three four"), (73, items[2][1]), (73, items[2][1]), (None, items[2][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.id, r.item_id): r.containment for r in decontamination.find_contained_items(documents(spark, rows), table).collect()}
    want = {}
    for d, text in rows:
        for i, item in items:
            own = shingles(item, item)
            if d is not None and i is not None and own and len(own & shingles(text, item)) >= 0.8 * len(own):
                want[d, i] = max(want.get((d, i), 0), len(own & shingles(text, item)) / len(own))
    assert got == pytest.approx(want) and len(want) > 20 and {(72, 50), (74, 53), (74, 54), (76, 54)} <= set(want)
    kept = decontamination.drop_contaminated(documents(spark, rows), table)
    assert Counter(r.doc_id for r in kept.collect()) == Counter(d for d, _ in rows if d not in {k for k, _ in want})
    for a, b in ((documents(spark, []), table), (documents(spark, rows), table.limit(0))):
        assert decontamination.find_contained_items(a, b).count() == 0


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full, target = set(), {}
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in free) for s in order}
        over = {s for s in free if target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_reaches_every_target_and_repeats_evenly(spark):
    rows = [(i, prose(i, i % 50), f"s{i % 5}" if i % 7 else None) for i in range(200)]
    rows += [(900 + i, prose(i, 400), "s0") for i in range(20)] + [(800, "a b", "tiny"), (801, None, "void"), (802, "", None), (5, prose(5, 5), "s0"), (None, "x y z", "s1")]
    docs = documents(spark, rows)
    pieces = mixing.mix_sources(docs, slots=512).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want, taken, by_row, slots = plain_targets(sizes), defaultdict(int), defaultdict(list), defaultdict(int)
    for p in pieces:
        taken[p.source] += p.n_words
        by_row[p.row].append(p)
        slots[p.slot] += p.n_words
        assert p.target == pytest.approx(want[p.source]) and p.source_size == sizes[p.source]
    assert len(by_row) == len(rows)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 1
    for own in by_row.values():
        times = Counter(w for p in own if p.slot is not None for w in range(p.first_word, p.first_word + p.n_words))
        assert not times or max(times.values()) <= 3
        assert max(times, default=-1) < own[0].size
    again = mixing.mix_sources(docs.repartition(5), slots=512).groupBy("id").agg(F.sum("n_words").alias("n")).collect()
    first = defaultdict(int)
    for p in pieces:
        first[p.id] += p.n_words
    assert {r.id: r.n for r in again} == first
    # Any stretch of the schedule has the sources in their shares.
    early = defaultdict(int)
    for p in pieces:
        if p.slot is not None and p.slot < 256:
            early[p.source] += p.n_words
    total = sum(want.values())
    assert all(abs(early[s] - want[s] / 2) < 0.03 * total for s in want)
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_neighbours_have_exact_distances_and_high_recall(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((1500, 16)).astype("float32")
    x[700:800] = x[700]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [None] + [1.0] * 15), (2300, [math.nan] + [1.0] * 15), (2400, [math.inf] * 16), (None, [1.0] * 16), (0, x[0].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    plan = neighbours.Plan(shard_rows=300, tables=6)
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, plan=plan).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.score, r.vec_id))
    assert sorted(found) == list(range(0, 1500, 50))
    y, hits = x.astype(float), 0
    for q, near in found.items():
        assert near == sorted(near) and len(near) == len({v for _, v in near}) == 10
        d = np.sqrt(((y - y[q]) ** 2).sum(1))
        assert all(s == pytest.approx(d[v], abs=1e-12) and v != q for s, v in near)
        hits += len({v for _, v in near} & {v for _, v in sorted((d[v], v) for v in range(1500) if v != q)[:10]})
    assert hits / 10 / len(found) >= 0.9
    assert [v for _, v in found[700]] == list(range(701, 711))
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    few = neighbours.nearest_neighbours(df.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_copies_do_not_hide_the_neighbours_of_other_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[::3] = x[0]  # one vector fills a third of the rows
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect():
        found[r.query_id].add(r.vec_id)
    others = [q for q in range(0, 6000, 50) if q % 3]
    hits = 0
    for q in others:
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        hits += len(found[q] & {v for _, v in sorted((d[v], v) for v in range(6000) if v != q)[:10]})
    assert hits / 10 / len(others) >= 0.9


def test_queries_in_sparse_regions_get_all_their_neighbours(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[::20] *= 5  # far from everything, and from each other
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    plan = neighbours.Plan(shard_rows=700)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, plan=plan).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == list(range(0, 3000, 50)) and {len(v) for v in found.values()} == {10}
    hits = 0
    for q in range(0, 3000, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        hits += len(set(found[q]) & {v for _, v in sorted((d[v], v) for v in range(3000) if v != q)[:10]})
    assert hits / 300 >= 0.9


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(float) for k, v in gru.initial_weights(5, 3, np.full(5, 0.2)).items()}
    w["out"] = rng.normal(size=w["out"].shape)
    x, y, mask = rng.integers(0, 5, (4, 6)), rng.integers(0, 5, (4, 6)), np.ones((4, 6))
    h = rng.normal(size=(4, 3))
    g, _, _ = gru.gradients(w, h, x, y, mask)
    for k in w:
        for _ in range(5):
            i = tuple(rng.integers(0, s) for s in w[k].shape)
            loss = []
            for e in (1e-5, -1e-5):
                moved = {**w, k: w[k].copy()}
                moved[k][i] += e
                loss.append(gru.gradients(moved, h, x, y, mask)[1])
            assert g[k][i] == pytest.approx((loss[0] - loss[1]) / 2e-5 / mask.sum(), rel=1e-3, abs=1e-6)


def test_batched_scores_equal_one_text_at_a_time():
    rng = np.random.default_rng(0)
    w = gru.initial_weights(6, 4, np.full(6, 1 / 6))
    w["out"] = rng.normal(size=w["out"].shape).astype("float32")
    texts = [rng.integers(0, 6, n) for n in (3, 0, 70, 1, 3)]
    want = []
    for text in texts:
        h, x, total = np.zeros((1, 4), np.float32), np.array([5]), 0.0
        for c in text:
            h, _ = gru.step(w, h, x)
            p = gru.log_probabilities(w, h)[0]
            assert np.exp(p).sum() == pytest.approx(1, abs=1e-5)
            total, x = total + p[c], np.array([c])
        want.append(total)
    assert gru.sequence_scores(w, texts, 5, lanes=2) == pytest.approx(want, abs=1e-3)


def test_words_of_a_class_depend_on_the_state():
    rng = np.random.default_rng(0)
    classes, counts = np.array([1, 0, 1, 0, 1]), np.array([9, 7, 5, 3, 1])
    model = ClassWords.start(classes, counts, 2, 3)
    state = np.array([[1.0, 0.0], [0.0, 1.0]], np.float32)
    assert np.exp(model.log_shares(state, np.array([0, 3]))) == pytest.approx([10 / 18, 4 / 12])
    side = rng.integers(0, 2, 4000)
    model.learn(state[side], np.where(side == 0, 0, 2))  # of class 1, one word follows each state
    for h in state:
        for c in (0, 1):
            own = np.flatnonzero(classes == c)
            assert np.exp(model.log_shares(np.tile(h, (len(own), 1)), own)).sum() == pytest.approx(1, abs=1e-5)
    assert np.exp(model.log_shares(state, np.array([0, 2]))).min() > 0.8
    assert model.log_shares(state, np.array([5, -1])).tolist() == [0, 0]


def test_classes_keep_groups_apart_and_common_words_in_small_classes():
    groups = np.array([1, 0, 1, 1, 0, 1, 1, 1, 1, 1, 3])
    assert split_classes(groups, (1, 2, 3)).tolist() == [2, 0, 3, 3, 1, 4, 4, 4, 5, 5, 6]
    assert split_classes(groups[:0]).tolist() == []


def test_windows_hold_every_word_after_the_one_before_it():
    window, end = language_model.WINDOW, 999
    texts = [list(range(n)) + [end] for n in (0, 5, window - 1, window, 3 * window + 7)]
    table = language_model.text_windows(pa.array(texts, pa.list_(pa.int32())), end)
    want = [(b, w) for t in texts for b, w in zip([end, *t], t)]
    assert [(b, w) for row in table.tolist() for b, w in zip(row, row[1:]) if w >= 0] == want
    assert language_model.text_windows(pa.array([], pa.list_(pa.int32())), end).shape == (0, window + 1)


def test_document_likelihoods(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 40)
    kinds = ["red green blue cyan pink", "one two three four five", "dog cat cow hen fox"]
    r = np.random.default_rng(3)
    rows = [(i, " ".join(r.choice(kinds[i % 3].split(), 40)) + f" w{i % 60}") for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "Red unseen\nunseen"), (2, rows[2][1]), (None, "dog")]
    got = language_model.score_documents(documents(spark, rows), F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows)
    tokens = lambda t: [*(t or "").lower().split(), None]
    count = Counter(w for i, t in rows if i is not None and i % 5 for w in tokens(t))
    n, v, texts = sum(count.values()), len(count), defaultdict(list)
    for i, t in rows:
        texts[i].append(t)
    for x in got:
        words = tokens(texts[x.id][0])
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(words), sum(w in count for w in words), n)
        assert x.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words))
    held = [x for x in got if x.id is not None and x.id % 5 == 0 and x.id < 300]
    assert sum(x.score for x in held) > sum(x.base_score for x in held) + 5 * len(held)
    assert language_model.score_documents(documents(spark, []), F.lit(True)).count() == 0
    untrained = language_model.score_documents(documents(spark, rows[:3]), F.lit(False)).collect()
    assert all(x.n_known == 0 and x.base_score == 0 and np.isfinite(x.score) for x in untrained)


def test_preference_pairs_share_a_prompt_and_mask_the_rest(spark):
    # Made-up chat turns.
    turns = "array<struct<turn:long,role:string,text:string>>"
    a = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Sum?"), (3, "assistant", "Four"), (4, "user", "Ok")]
    b = [*a[:3], (3, "assistant", "Five!")]
    pairs = spark.createDataFrame([(1, a, b), (2, a, a), (3, None, b), (4, [], []), (5, a, b[:2]), (1, a, b)], f"pair_id long, chosen {turns}, rejected {turns}")
    rows = preferences.format_preferences(pairs).collect()
    assert len(rows) == 6
    text = lambda ts: "".join(f"<|{r}|>\n{t}<|end|>\n" for _, r, t in ts)
    want = {1: (a[:3], a[3:], b[3:]), 2: (a, [], []), 3: ([], [], b), 4: ([], [], []), 5: (a[:2], a[2:], [])}
    for r in rows:
        assert (r.prompt, r.chosen, r.rejected) == tuple(map(text, want[r.pair_id])) and r.common_turns == len(want[r.pair_id][0])
        for side, spans, own in ((r.chosen, r.chosen_spans, want[r.pair_id][1]), (r.rejected, r.rejected_spans, want[r.pair_id][2])):
            assert [side[s.start : s.start + s.length] for s in spans] == [t + "<|end|>\n" for _, role, t in own if role == "assistant"]


def test_turns_are_ordered_and_repeats_collapse(spark):
    # Made-up chat turns, out of order, repeated and with gaps.
    rows = [(1, 2, "user", "c"), (1, 0, None, "a"), (1, 0, None, "a"), (1, None, "user", None), (None, 0, "user", "x"), (2, 1, "user", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv: [tuple(t) for t in r.turns] for r in preferences.conversation_turns(df).collect()}
    assert got == {1: [(None, "user", ""), (0, "", "a"), (2, "user", "c")], 2: [(1, "user", "z")]}
