"""URL filtering with a sorted array of digests.

All rules and blocked hosts live in one file: 64-bit xxhash keys in order, then
the strings they stand for. Tasks memory-map it and probe it with binary search
for a whole batch at once; a hit counts only if the stored string is the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolloutkit.llm.storage import open_fs, workspace

_URL = re.compile(r"://([^/?#]*)([^?#]*)")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z in lower case) and path; both empty for null or without `://`."""
    found = _URL.search(url or "")
    return (found[1].encode().lower().decode(), found[2]) if found else ("", "")


class DigestArray:
    """Read access to a written digest file."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, dtype="<u8", count=1)[0])
        self.keys = np.memmap(path, dtype="<u8", mode="r", offset=8, shape=(n,)) if n else np.zeros(0, "<u8")
        self.ends = np.memmap(path, dtype="<u8", mode="r", offset=8 + 8 * n, shape=(n + 1,))
        size = int(self.ends[n])
        self.strings = np.memmap(path, dtype="u1", mode="r", offset=16 + 16 * n, shape=(size,)) if size else b""

    @staticmethod
    def pack(strings: Iterable[str]) -> bytes:
        """The file's content for the given strings."""
        rows = sorted((xxhash.xxh64_intdigest(s.encode()), s.encode()) for s in set(strings))
        ends = np.zeros(len(rows) + 1, dtype="<u8")
        np.cumsum([len(s) for _, s in rows], out=ends[1:])
        return b"".join([np.array([len(rows)], "<u8").tobytes(), np.array([k for k, _ in rows], "<u8").tobytes(),
                         ends.tobytes(), *(s for _, s in rows)])

    def contains(self, strings: list[str]) -> np.ndarray:
        """Which of the strings are stored."""
        data = [s.encode() for s in strings]
        wanted = np.array([xxhash.xxh64_intdigest(s) for s in data], dtype=np.uint64)
        at, found = np.searchsorted(self.keys, wanted), np.zeros(len(data), dtype=bool)
        live = np.arange(len(data))
        while len(live):  # more than once only where different strings share a digest
            live = live[at[live] < len(self.keys)]
            live = live[self.keys[at[live]] == wanted[live]]
            for i in live:
                begin, end = int(self.ends[at[i]]), int(self.ends[at[i] + 1])
                found[i] = bytes(self.strings[begin:end]) == data[i]
            live = live[~found[live]]
            at[live] += 1
        return found


def read_hosts(spark: SparkSession, path: str) -> list[str]:
    """The hosts in a list file: one a line, alone or after an address as in a hosts file; `#` begins a comment."""
    host = F.element_at(F.split(F.trim(F.regexp_replace("value", "#.*", "")), r"\s+"), -1)
    return [r.host for r in spark.read.text(path).select(F.lower(host).alias("host")).filter("host != ''").distinct().collect()]


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: Iterable[str], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Judge every URL: id, host, path, rule and verdict (`allow` or `block`).

    `rules` maps a host with the beginning of a path, like `example.org/news/`,
    to a verdict. A rule fits its host and all subdomains; the longest one wins.
    Without a rule, a URL is blocked if its host or a parent domain is among
    `blocked_hosts`. Rules and hosts are lists that people or vendors maintain,
    small enough for one file per executor (about 50 bytes an entry). Null URLs
    and URLs without a host are allowed; repeated rows are judged alike.
    """
    spark = pages.sparkSession
    blocked = {h.lower() for h in blocked_hosts}
    target = workspace(spark, "url-digests")
    files, path = open_fs(target)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with files.open_output_stream(path) as out:
        out.write(DigestArray.pack([*rules, *blocked]))
    spark.sparkContext.addFile(target)
    name = target.rsplit("/", 1)[1]
    path_sizes = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    longest_host = max((len(x.split("/")[0]) for x in [*rules, *blocked]), default=0)

    def candidates(host: str, path: str) -> Iterator[tuple[str, str]]:
        """What could be stored for a URL, with the kind of entry. Longer domains than any stored one are left out."""
        at = 0 if len(host) <= longest_host else host.find(".", len(host) - longest_host - 1) + 1
        while host and (at or len(host) <= longest_host):
            domain = host[at:]
            yield "host", domain
            for size in path_sizes:
                if size <= len(path):
                    yield "rule", domain + path[:size]
            at = host.find(".", at) + 1
            if not at:
                break

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        array = DigestArray(SparkFiles.get(name))
        for batch in batches:
            split = [split_url(u) for u in batch["url"]]
            probes = [(i, kind, text) for i, (host, path) in enumerate(split) for kind, text in candidates(host, path)]
            hit = array.contains([text for _, _, text in probes])
            rule, bad = [None] * len(split), [False] * len(split)
            for i, kind, text in (p for p, h in zip(probes, hit) if h):
                if kind == "rule":
                    rule[i] = max(rule[i] or "", text, key=len)
                else:
                    bad[i] = True
            yield pd.DataFrame({"id": batch["id"], "host": [h for h, _ in split], "path": [p for _, p in split],
                                "rule": rule, "verdict": [rules[r] if r else "block" if b else "allow"
                                                          for r, b in zip(rule, bad)]})

    # Ids go through the workers as text: pandas would turn numbers next to nulls into floats.
    source = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"))
    kind = pages.select(id_col).schema[0].dataType
    out = source.mapInPandas(judge, "id string, host string, path string, rule string, verdict string")
    return out.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
