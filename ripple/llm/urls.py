"""URL filter: allow and block rules for hosts and paths, looked up by digest.

A rule such as ``example.com/en/`` fits every url whose host is
``example.com`` or one of its subdomains and whose path starts with ``/en/``.
The longest fitting rule decides; between rules of one length the one with
the longer host does. Urls that no rule fits get the ``otherwise`` verdict.

The rules are stored as one sorted array of 64-bit xxhash digests beside
their strings. Spark copies that file to every executor, where tasks map it
into memory, so all tasks of a machine share one copy of a list of any
length. A task builds the keys that could fit its urls, finds their digests
by binary search, all at once, and compares the stored strings of the hits.

A null url, or one without ``://``, has an empty host and path and fits no
rule. Rules with a null pattern or verdict take no part; of rules with one
pattern the block rule holds. Extra columns are ignored.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.session import ship_library

#: (verdict, host and path): language editions of the crawled sites.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


class RuleIndex:
    """A rule list as sorted digests, in files that tasks map into memory."""

    PARTS = ("digests", "places", "verdicts", "strings", "paths")

    def __init__(self, name: str):
        self.name = name
        self._open = None

    @classmethod
    def publish(cls, spark: SparkSession, rules: Iterable[tuple[str, str]]) -> RuleIndex:
        """Sort the rules' digests and hand the files to Spark for its executors."""
        known: dict[str, str] = {}
        for verdict, pattern in rules:
            if verdict is None or pattern is None:
                continue
            host, slash, path = pattern.partition("/")
            pattern = host.lower() + (slash + path if slash else "/")
            if known.get(pattern) != "block":
                known[pattern] = verdict
        order = sorted((xxhash.xxh64_intdigest(p.encode()), p) for p in known)
        texts = [p.encode() for _, p in order]
        arrays = {
            "digests": np.array([d for d, _ in order], np.uint64),
            "places": np.cumsum([0, *map(len, texts)], dtype=np.int64),
            "verdicts": np.array([known[p] == "block" for _, p in order], np.uint8),
            "strings": np.frombuffer(b"".join(texts), np.uint8),
            "paths": np.unique([len(p) - p.index("/") for p in known]).astype(np.int64),
        }
        name = f"url-rules-{uuid.uuid4().hex}"
        folder = tempfile.mkdtemp(prefix="url-rules-")
        for part in cls.PARTS:
            path = os.path.join(folder, f"{name}-{part}.npy")
            np.save(path, arrays[part])
            spark.sparkContext.addFile(path)
        return cls(name)

    def _arrays(self) -> dict[str, np.ndarray]:
        if self._open is None:
            self._open = {part: np.load(SparkFiles.get(f"{self.name}-{part}.npy"), mmap_mode="r")
                          for part in self.PARTS}
        return self._open

    @property
    def path_lengths(self) -> list[int]:
        return self._arrays()["paths"].tolist()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key in the index, or -1."""
        index = self._arrays()
        digests, places, strings = index["digests"], index["places"], index["strings"]
        found = np.full(len(keys), -1, np.int64)
        if not len(digests) or not keys:
            return found
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(digests, wanted)
        for k in np.flatnonzero(digests[np.minimum(at, len(digests) - 1)] == wanted).tolist():
            place = int(at[k])
            while place < len(digests) and digests[place] == wanted[k]:  # rules may share a digest
                if strings[places[place]:places[place + 1]].tobytes() == keys[k]:
                    found[k] = place
                    break
                place += 1
        return found

    def verdict(self, place: int) -> str:
        return "block" if self._arrays()["verdicts"][place] else "allow"


def _judge(index: RuleIndex, otherwise: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, owners, sizes = [], [], []
            for row, (host, path) in enumerate(zip(frame["host"], frame["path"])):
                labels = host.split(".") if host else []
                for first in range(len(labels)):
                    part = ".".join(labels[first:])
                    for length in index.path_lengths:
                        if length <= len(path):
                            keys.append((part + path[:length]).encode())
                            owners.append(row)
                            sizes.append((len(part) + length, len(part)))
            best: dict[int, tuple] = {}
            found = index.find(keys)
            for k in np.flatnonzero(found >= 0).tolist():
                best[owners[k]] = max(best.get(owners[k], ((0, 0), 0, b"")), (sizes[k], int(found[k]), keys[k]))
            rows = range(len(frame))
            yield frame.assign(
                rule=[best[k][2].decode() if k in best else None for k in rows],
                verdict=[index.verdict(best[k][1]) if k in best else otherwise for k in rows])
    return run


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]], key: str = "page_id", url: str = "url",
          otherwise: str = "allow") -> DataFrame:
    """The key, host, path, deciding rule and verdict of every url."""
    spark = pages.sparkSession
    ship_library(spark)
    index = RuleIndex.publish(spark, rules)
    rest = F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")
    rest = F.when(F.col(url).contains("://"), rest).otherwise("")
    place = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    host = F.translate(place, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select(F.col(key), host.alias("host"),
                         F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2).alias("path"))
    schema = parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).schema
    return parts.mapInPandas(_judge(index, otherwise), schema)


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every crawled page by the url rules."""
    return judge(spark.read.parquet(f"{base}/pages.parquet"), RULES)
