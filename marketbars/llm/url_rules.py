"""Allow and block rules for urls, held as a sorted array of digests.

A rule is a host and a path prefix.  The 64-bit xxHash keys of all rules are
sorted into a file that every executor memory-maps.  The hosts and path
prefixes of a batch of urls are looked up with one vectorised binary search,
and each hit is confirmed on the stored rule text, so colliding keys are harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.session import work_dir
from marketbars.sources.tables import read_table

#: Rules in one digest file; the driver holds one file's rules at a time.
FILE_RULES = 2_000_000

#: verdict, host, path prefix
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

#: One rule beside its key in a digest file: where its text starts and ends, and whether it blocks.
ENTRY = np.dtype([("start", "<i8"), ("end", "<i8"), ("block", "?")])


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_CAPITALS), found[2]) if found else ("", "")


def digest_file(rules: list[tuple[str, str]]) -> bytes:
    """The file for (verdict, text) rules: their number, the sorted keys, the entries in that order, the texts."""
    texts = [text.encode() for _, text in rules]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    entries = np.zeros(len(rules), ENTRY)
    keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], "<u8")
    order = np.argsort(keys, kind="stable")
    entries["start"], entries["end"] = ends - [len(t) for t in texts], ends
    entries["block"] = [verdict == "block" for verdict, _ in rules]
    return np.array([len(rules)], "<i8").tobytes() + keys[order].tobytes() + entries[order].tobytes() + b"".join(texts)


def look_up(path: str, texts: list[bytes]) -> np.ndarray:
    """For each text: 0 if the file has no such rule, 1 if it allows, 2 if it blocks."""
    size = int(np.memmap(path, "<i8", "r", shape=1)[0])
    out = np.zeros(len(texts), np.int8)
    if not size or not texts:
        return out
    sorted_keys = np.memmap(path, "<u8", "r", offset=8, shape=size)
    entries = np.memmap(path, ENTRY, "r", offset=8 + 8 * size, shape=size)
    stored = np.memmap(path, np.uint8, "r", offset=8 + size * (8 + ENTRY.itemsize))
    keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
    first, last = np.searchsorted(sorted_keys, keys), np.searchsorted(sorted_keys, keys, "right")
    for i in np.flatnonzero(first < last):
        for entry in entries[first[i] : last[i]]:  # several if keys collide or a rule is repeated
            if stored[entry["start"] : entry["end"]].tobytes() == texts[i]:
                out[i] = max(out[i], 1 + entry["block"])
    return out


def _candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule text that would fit the url."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return [h + path[:n] for h in hosts if h for n in lengths if n <= len(path)]


def _judge(batches: Iterator[pa.RecordBatch], files: list[str], lengths: list[int], otherwise: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split = [split_url(url) for url in batch.column("url").to_pylist()]
        options = [_candidates(host, path, lengths) for host, path in split]
        flat = [o.encode("utf-8") for own in options for o in own]
        found = np.zeros(len(flat), np.int8)
        for file in files:
            np.maximum(found, look_up(SparkFiles.get(file), flat), out=found)
        rules, verdicts, at = [], [], 0
        for own in options:
            fits = [(len(text), text, kind) for text, kind in zip(own, found[at : at + len(own)].tolist(), strict=True) if kind]
            _, rule, kind = max(fits, default=(0, None, 0))
            rules.append(rule)
            verdicts.append(("allow", "block")[kind - 1] if kind else otherwise)
            at += len(own)
        columns = [*zip(*split, strict=True)] or [(), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), *(pa.array(c, pa.string()) for c in (*columns, rules, verdicts))],
            names=["page_id", "host", "path", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` (verdict, host, path) fit their host and its subdomains where
    the url's path starts with the rule's.  The longest rule wins, and block
    wins over allow for the same rule.  Without a rule, as for null urls and
    those without ``://``, the verdict is ``otherwise``.  Repeated rows are
    judged one by one; empty tables are fine.  Other columns are ignored.
    """
    spark = pages.sparkSession
    rules = rules.where("host <> '' and path is not null").select("verdict", F.concat("host", "path").alias("text"), F.length("path").alias("n"))
    lengths = sorted(r.n for r in rules.select("n").distinct().collect())
    folder, files = work_dir(spark, "url-rules"), []
    store, base = pafs.FileSystem.from_uri(folder)
    store.create_dir(base)
    blocks = 1 + rules.count() // FILE_RULES
    for block in range(blocks):
        own = rules.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("verdict", "text").collect()
        name = f"{folder.rsplit('/', 1)[-1]}-{block}.digests"
        with store.open_output_stream(f"{base}/{name}") as out:
            out.write(digest_file([tuple(r) for r in own]))
        spark.sparkContext.addFile(f"{folder}/{name}")
        files.append(name)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url")).mapInArrow(
        lambda batches: _judge(batches, files, lengths, otherwise),
        "page_id long, host string, path string, rule string, verdict string",
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The crawl rules applied to every page's url."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, root, "pages"), rules)
