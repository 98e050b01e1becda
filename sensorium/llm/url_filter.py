"""URL rules held as a sorted array of 64-bit digests that every worker maps into memory.

A rule names a host and a path start, such as ``example.com/en/``; it fits the
host itself and all its subdomains.  For a url every (host suffix, path start)
that could be a rule is hashed, the digests of a whole batch are looked up by
one vectorised binary search, and a hit counts only if the stored rule string is
the same, so digest collisions cannot decide.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.words import lower_ascii
from sensorium.session import checkpoint_dir

#: Rules travel with the job as one file; larger lists belong in a join.
MAX_RULES = 50_000_000
_RESULT = "rule string, verdict string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """One file for ``(verdict, rule)`` pairs: a JSON head, sorted digests, offsets, verdicts, rule strings.

    If a rule comes twice, its first verdict holds.
    """
    table: dict[str, str] = {}
    for verdict, rule in rules:
        table.setdefault(rule, verdict)
    if len(table) > MAX_RULES:
        raise ValueError(f"{len(table)} rules; at most {MAX_RULES} fit this index")
    rows = sorted((xxhash.xxh64_intdigest(r.encode()), r.encode(), v) for r, v in table.items())
    verdicts = sorted(set(table.values()))
    lengths = sorted({len(r.partition("/")[2]) + ("/" in r) for r in table})
    head = json.dumps({"n": len(rows), "verdicts": verdicts, "path_lengths": lengths}).encode()
    head += b" " * (-(len(head) + 1) % 8) + b"\n"
    ends = np.cumsum([0, *(len(r) for _, r, _ in rows)], dtype="<u8")
    codes = np.array([verdicts.index(v) for _, _, v in rows], np.uint8)
    return head + np.array([d for d, _, _ in rows], "<u8").tobytes() + ends.tobytes() + codes.tobytes() + b"".join(r for _, r, _ in rows)


class RuleIndex:
    """A packed rule file, mapped into memory."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        with open(path, "rb") as f:
            line = f.readline()
        head, at = json.loads(line), len(line)
        n = head["n"]
        self.verdicts, self.path_lengths = head["verdicts"], head["path_lengths"]
        self.digests = raw[at : at + 8 * n].view("<u8")
        self.ends = raw[at + 8 * n : at + 16 * n + 8].view("<u8")
        self.codes = raw[at + 16 * n + 8 : at + 17 * n + 8]
        self.text = raw[at + 17 * n + 8 :]

    def candidates(self, host: str, path: str) -> list[str]:
        """Every string that a rule fitting this url can have, the longest first."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        starts = [path[:n] for n in self.path_lengths if n <= len(path)]
        return sorted((h + p for h in hosts for p in starts), key=len, reverse=True)

    def match(self, hosts: Iterable[str], paths: Iterable[str], default: str) -> list[tuple[str | None, str]]:
        """``(rule, verdict)`` of each url: its longest fitting rule, or no rule and ``default``."""
        tried = [self.candidates(h, p) for h, p in zip(hosts, paths)]
        owner = np.repeat(np.arange(len(tried)), [len(c) for c in tried])
        flat = [c.encode() for cs in tried for c in cs]
        keys = np.array([xxhash.xxh64_intdigest(c) for c in flat], "<u8")
        first, last = np.searchsorted(self.digests, keys, "left"), np.searchsorted(self.digests, keys, "right")
        out: list[tuple[str | None, str]] = [(None, default)] * len(tried)
        for k in np.flatnonzero(first < last)[::-1]:  # backwards, so that the longest is written last
            for i in range(first[k], last[k]):
                if self.text[self.ends[i] : self.ends[i + 1]].tobytes() == flat[k]:
                    out[owner[k]] = (flat[k].decode(), self.verdicts[self.codes[i]])
        return out


@lru_cache(maxsize=4)
def _index(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the packed rules to the shared folder and have every executor fetch the file; returns its name."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(pack_rules(rules)))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    ``rules`` holds ``(verdict, "host/path start")``.  The longest fitting rule
    string decides, the longer host at a tie; without one ``rule`` is null and
    ``default`` is the verdict.  A null url, or one without ``://``, has an
    empty host and path.  Columns of ``pages`` that have one of the four names
    are replaced.
    """
    name = ship_rules(pages.sparkSession, rules)

    @F.pandas_udf(_RESULT)
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_index(name).match(host, path, default), columns=["rule", "verdict"])

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict") or c == url_col]
    found = pages.select(*kept, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    return found.withColumn("_found", judge("host", "path")).select(*kept, "host", "path", "_found.rule", "_found.verdict")
