"""Phrase mining and its count automata against plain counting; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorium.llm import phrases
from sensorium.llm.automata import CountAutomaton, union
from tests.llm.helpers import DOCS

PHRASES = st.dictionaries(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=4).map(tuple), st.integers(1, 9))


@settings(max_examples=200, deadline=None)
@given(st.lists(PHRASES, max_size=4), st.integers(1, 12))
def test_united_automata_hold_the_summed_counts(tables, least):
    packed = [CountAutomaton.build(sorted(t.items())).to_bytes() for t in tables]
    whole = union(map(CountAutomaton.from_bytes, packed), least)
    want = {p: n for p, n in sum(map(Counter, tables), Counter()).items() if n >= least}
    assert list(whole) == sorted(want.items())
    assert all(whole.count(p) == want.get(p, 0) for t in tables for p in t) and whole.count((b"z", b"a")) == 0


def test_phrases_that_go_on_alike_share_their_states():
    counts = {(first, *rest): 2 for first in (b"a", b"b", b"c") for rest in ((), (b"x",), (b"x", b"y"))}
    assert len(CountAutomaton.build(sorted(counts.items())).states) == 4


def plain_phrases(rows, least, longest, top):
    lower = {c: c + 32 for c in range(65, 91)}
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (q := p[i:j]) != p and a >= found[q]}
        scored = []
        for p, a in found.items():
            score, k = min((1000 * a * n[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            scored += [] if p in inside else [(-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]])]
        out += [(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    r = random.Random(5)
    words = ["the", "The", "of", "New", "york", "city", "é", "a-b", "\x1c", "und", "x" * 200]
    texts = ["".join(w + r.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for w in r.choices(words, range(11, 0, -1), k=r.randint(0, 60))) for _ in range(120)]
    odd = [None, "", " ", ",,", "of the of the of the " * 3000, "new york city"]
    rows = [(t, r.choice(["en", "fr", None])) for t in texts] + [(t, "en") for t in odd] * 2
    docs = spark.createDataFrame([(i % 50, t, lang, None, None, "x", "y", 9.0, 7, 3, None) for i, (t, lang) in enumerate(rows)], DOCS)
    want = plain_phrases(rows, 5, 5, 40)
    assert len(want) > 40
    for partitions, fan, bytes_per_range in ((3, 64, 1 << 26), (40, 4, 5000)):
        monkeypatch.setattr(phrases, "FAN_IN", fan)
        monkeypatch.setattr(phrases, "RANGE_BYTES", bytes_per_range)
        got = phrases.mine_phrases(docs.repartition(partitions), min_count=5, top=40)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == want
    assert phrases.mine_phrases(docs.limit(0)).count() == 0
