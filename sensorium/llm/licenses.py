"""License notices in texts, by patience alignment with known templates.

Patience alignment anchors on words that are unique both in the text and in the
template, keeps the longest chain of anchors in the same order, and aligns the
gaps between them again, where more words are unique.  The share of template
words aligned is the coverage.

A text can hold several notices, and repeated words are no anchors, so only the
surroundings of a template's rarest words are aligned, one notice at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import ceil
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

#: Notices as projects print them in a file or on a page.  The wording is the licenses' own.
#: Words between ``**`` tell one license from another, so a notice has to have them all.
TEMPLATES = {
    "MIT": "Released under the **MIT** License.",
    "Apache-2.0": "Licensed under the **Apache** License, Version **2.0**.",
    "GPL-3.0": "This work is licensed under the **GNU General Public** License, version **3**.",
    "CC-BY-NC-4.0": "Licensed under **CC BY-NC 4.0**.",
    "CC-BY-4.0": "Licensed under **CC BY 4.0**.",
    "CC0-1.0": "To the extent possible under law, the author has **waived all copyright** and related rights to this work.",
    "BSD-3-Clause": "Use of this source code is governed by a **BSD**-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the **Mozilla** Public License, v. **2.0**.",
}
_WORD = re.compile(r"\w+")
_NAMED = re.compile(r"\*\*(\w[^*\n]*)\*\*")
#: Whole license texts, a file for each.
TEXTS = Path(__file__).with_name("license_texts")
#: From this many template words on, windows near one that fell far short are not aligned.
LONG = 200
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the **GNU {0}General Public** License"
    " as published by the Free Software Foundation, either version **{1}** of the License, or (at your option) any later version."
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details."
)
APACHE_HEADER = (
    'Licensed under the **Apache** License, Version **2.0** (the "License"); you may not use this file except in compliance with the License.'
    " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
    ' in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
    " either express or implied. See the License for the specific language governing permissions and limitations under the License."
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: What the Affero license asks for besides the terms of the GPL.
AFFERO_CLAUSE = (
    "Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the Program, your modified version"
    " must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction)"
    " an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network"
    " server at no charge, through some standard or customary means of facilitating copying of software."
)


def built_in_wordings() -> list[tuple[str, str]]:
    """``(license, wording)``: short notices, standard file headers and whole texts; a license has several."""
    out = [*TEMPLATES.items(), ("Apache-2.0", APACHE_HEADER)]
    for name, (kind, version) in GNU.items():
        out.append((name, f"This work is licensed under the **GNU {kind}General Public** License, version **{version}**."))
        out.append((name, GNU_HEADER.format(kind, version)))
    for terms, title in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out.append((f"CC-{terms}-{version}", f"Licensed under **CC {terms} {version}**."))
            out.append((f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons **{title} {version}** International License."))
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted(TEXTS.glob("*.txt"))}
    affero = re.sub(r"(?i)(gnu)\s+(general\s+public)", r"\1 Affero \2", texts["GPL-3.0"])
    texts["AGPL-3.0"] = affero.replace("  14. Revised Versions", f"{AFFERO_CLAUSE}\n\n  14. Revised Versions")
    return list(dict.fromkeys(out + list(texts.items())))


def read_wording(text: str) -> tuple[list[str], set[int]]:
    """The lower-cased words of a template, and the positions of those between ``**``."""
    words: list[str] = []
    named: set[int] = set()
    for i, part in enumerate(_NAMED.split(text)):
        own = [w.lower() for w in _WORD.findall(part)]
        if i % 2:
            named.update(range(len(words), len(words) + len(own)))
        words += own
    return words, named


def _longest_chain(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by their first number, whose second number rises."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tops, b)
        before[i] = at[k - 1] if k else -1
        tops[k : k + 1], at[k : k + 1] = [b], [i]
    chain, i = [], at[-1] if at else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched ``(text position, template position)`` pairs of a patience alignment, in order."""
    out: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:  # equal ends need no anchor
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if in_template[w] == 1}
        anchors = _longest_chain([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place and in_text[w] == 1])
        out += anchors
        ends = [(a - 1, c - 1), *anchors, (b, d)]
        if anchors:
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if i + 1 < k and j + 1 < m]
    return sorted(out)


def _keys(own: Counter, counts: Counter, lack: int) -> set[str]:
    """The template's rarest words in a text: a notice that lacks at most ``lack`` words has one of them."""
    keys, covered = set(), 0
    for word in sorted(own, key=lambda w: (counts[w], w)):
        keys.add(word)
        covered += own[word]
        if covered > lack:
            break
    return keys


def find_notices(text: str | None, templates: list[tuple[str, list[str], set[int], Counter]], coverage: float) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, start, end)`` of every notice, in order; start and end are character offsets.

    ``templates`` has names, lower-cased words, the positions of those that must be there, and word counts.  Where notices
    overlap, the one with most aligned words is reported; a tie goes to the more
    complete one, then to the smaller name.
    """
    words = [w.lower() for w in _WORD.findall(text or "")]
    counts = Counter(words)
    found = []
    for name, template, named, own in templates:
        if any(template[i] not in counts for i in named):
            continue
        size = len(template)
        least = max(1, ceil(coverage * size - 1e-9))
        if len(words) < least or sum(min(n, counts[w]) for w, n in own.items() if w in counts) < least:
            continue
        keys, slack, done, skip = _keys(own, counts, size - least), 2 + size // 4, 0, range(0)
        places: dict[str, list[int]] = {}
        for p, w in enumerate(template):
            if w in keys:
                places.setdefault(w, []).append(p)
        for i, word in enumerate(words):
            if word not in keys or i < done:
                continue
            for p in places[word]:
                first = max(done, i - p - slack)
                if first in skip:
                    continue
                pairs = align(words[first : i - p + size + slack], template)
                if len(pairs) >= least and named <= {place for _, place in pairs}:
                    done = first + pairs[-1][0] + 1
                    found.append((len(pairs), name, len(pairs) / size, first + pairs[0][0], done - 1))
                    break
                if size >= LONG:  # a window moved by n words aligns at most n more
                    near = max(0, least - len(pairs)) // 2
                    skip = range(first - near, first + near + 1)
    kept: list[tuple] = []
    for x in sorted(found, key=lambda x: (-x[0], -x[2], x[1], x[3])):
        if all(x[4] < y[3] or y[4] < x[3] for y in kept):
            kept.append(x)
    spans = [m.span() for m in _WORD.finditer(text or "")] if kept else []
    return sorted(((name, c, spans[a][0], spans[b][1]) for _, name, c, a, b in kept), key=lambda x: x[2])


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", coverage: float = 0.8) -> DataFrame:
    """``(id, license, coverage, start_char, end_char)``: one row per notice found in the whole text.

    A notice counts if at least ``coverage`` of its template's words align, and
    all those that its template has between ``**``, such as the license's name.
    Null, empty and license-free texts give no row; repeated rows are scanned
    each time; an empty table gives an empty table.  ``templates`` maps a name
    to its wording; without it the built-in notices, file headers and whole texts are used.
    """
    named = templates.items() if templates else built_in_wordings()
    wording = [(n, *w, Counter(w[0])) for n, w in ((n, read_wording(t)) for n, t in named) if w[0]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *n) for i, t in enumerate(batch.column(1)) for n in find_notices(t.as_py(), wording, coverage)]
            at, names, shares, starts, ends = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["id", "license", "coverage", "start_char", "end_char"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, license string, coverage double, start_char bigint, end_char bigint")
