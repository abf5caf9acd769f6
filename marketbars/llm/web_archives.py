"""WARC archives of crawled pages, and a globally ordered index of their captures.

Pages are written as gzipped WARC records; a payload stored once is referred
to by revisit records.  Reading an archive back gives a locally sorted run of
index entries.  Runs are merged by url key and capture time with a loser
tree.  The merge is cut into key ranges, one task each, and every task streams
the runs, so no task holds more than a batch of each.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.shared import store
from marketbars.session import work_dir
from marketbars.sources.tables import read_table

#: A new archive file is begun beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Runs merged at once; more are first merged into longer runs.
FAN_IN = 200
#: Entries between two sampled keys of a run, and in each of its row groups.
RUN_STEP = 2000
#: Sampled keys in each range of the merge.
RANGE_STEPS = 25

#: Index entries; ``place`` orders them by url key, capture time, page and position.
ENTRY = pa.schema(
    [("place", pa.string()), ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("archive", pa.string()), ("offset", pa.int64())]
)
_ENTRY_DDL = (
    "place string, url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)


def url_key(url: str) -> str:
    """The url with its host labels reversed, so that captures of one site sort together."""
    _, _, rest = url.partition("://")
    host, slash, path = rest.partition("/")
    return f"{','.join(reversed(host.lower().split('.')))}){slash}{path}"


def record(page: dict) -> bytes:
    """The WARC record of one page: the whole response, or a revisit without its payload."""
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    uri = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    when = page["captured_at"] or datetime(1970, 1, 1)
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: {when:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
        ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write this task's pages; yields the paths.  Names hold the attempt, so a lost attempt's files are never listed."""
    task = TaskContext.get()
    files, base = pafs.FileSystem.from_uri(folder)
    out, written, names = None, 0, []
    for batch in batches:
        for page in batch.to_pylist():
            if out is None or written > ARCHIVE_BYTES:
                if out is not None:
                    out.close()
                names.append(f"{task.partitionId():06d}-{task.taskAttemptId()}-{len(names):04d}.warc.gz")
                out, written = files.open_output_stream(f"{base}/{names[-1]}", compression=None), 0
            packer = zlib.compressobj(wbits=31)
            member = packer.compress(record(page)) + packer.flush()
            out.write(member)
            written += len(member)
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], names=["archive"])


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html, captured_at) as archives; gives the paths (archive).

    Of pages with equal payloads the one with the largest id is stored, the
    others revisit it.
    """
    folder = f"{work_dir(pages.sparkSession, 'archives')}/warc"
    files, base = pafs.FileSystem.from_uri(folder)
    files.create_dir(base)
    pages = pages.withColumn("digest", F.sha1(F.coalesce("html", F.lit(""))))
    stored = pages.groupBy("digest").agg(F.max("page_id").alias("stored"))
    refers = F.when(F.col("page_id") != F.col("stored"), F.col("stored")).alias("refers_to")
    referring = pages.join(stored, "digest").select("page_id", "url", "html", "captured_at", refers)
    return store(referring.mapInArrow(lambda batches: _write(batches, folder), "archive string"), "archive-list")


def _members(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of every gzip member."""
    offset, chunk = 0, stream.read(1 << 20)
    while chunk:
        reader, parts, size = zlib.decompressobj(wbits=31), [], 0
        while chunk and not reader.eof:
            parts.append(reader.decompress(chunk))
            size += len(chunk)
            chunk = reader.unused_data if reader.eof else stream.read(1 << 20)
        if not reader.eof:
            raise ValueError("archive ends inside a record")
        size -= len(reader.unused_data)
        yield offset, b"".join(parts)
        offset += size
        chunk = chunk or stream.read(1 << 20)


def entry(content: bytes, archive: str, offset: int) -> dict:
    """The index entry of one record; a stored payload must match its digest."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError(f"{archive} at {offset}: the payload does not match its digest")
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    page, when, key = number("WARC-Record-ID"), "".join(filter(str.isdigit, fields["WARC-Date"])), url_key(fields["WARC-Target-URI"])
    return {
        "place": f"{key} {when} {page or 0:020d} {archive} {offset:015d}",
        "url_key": key,
        "captured_at": when,
        "page_id": page,
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number("WARC-Refers-To"),
        "archive": archive,
        "offset": offset,
    }


def _save_run(entries: Iterator[dict], uri: str) -> Iterator[dict]:
    """Write sorted entries as a run; yields every RUN_STEP-th place with the run's path."""
    files, path = pafs.FileSystem.from_uri(uri)
    with files.open_output_stream(path) as out, pq.ParquetWriter(out, ENTRY) as writer:
        rows: list[dict] = []
        for e in entries:
            if not rows:
                yield {"run": uri, "place": e["place"]}
            rows.append(e)
            if len(rows) == RUN_STEP:
                writer.write_table(pa.Table.from_pylist(rows, ENTRY))
                rows = []
        if rows:
            writer.write_table(pa.Table.from_pylist(rows, ENTRY))


def _runs(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Read whole archives; each gives one sorted run."""
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            files, path = pafs.FileSystem.from_uri(archive)
            with files.open_input_stream(path, compression=None) as stream:
                entries = [entry(content, archive, offset) for offset, content in _members(stream)]
            name = f"{archive.rpartition('/')[2].removesuffix('.warc.gz')}-{TaskContext.get().taskAttemptId()}.parquet"
            samples = list(_save_run(iter(sorted(entries, key=lambda e: e["place"])), f"{folder}/{name}"))
            yield pa.RecordBatch.from_pylist(samples, pa.schema([("run", pa.string()), ("place", pa.string())]))


def merge(runs: Sequence[Iterator[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: one comparison per level for each entry.

    Leaf i of n is node n + i.  Each inner node keeps the loser of its match,
    and the winner goes up; node 0 keeps the overall winner.
    """
    n = len(runs)
    heads = [next(run, None) for run in runs]

    def before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a]["place"] <= heads[b]["place"])

    winner, loser = [*[0] * n, *range(n)], [0] * n
    for node in range(n - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if before(a, b) else (b, a)
    best = winner[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (n + best) // 2
        while node:
            if not before(best, loser[node]):
                best, loser[node] = loser[node], best
            node //= 2


def _read_run(uri: str, low: str | None, high: str | None) -> Iterator[dict]:
    """A run's entries from ``low`` up to ``high``; row groups outside are skipped."""
    files, path = pafs.FileSystem.from_uri(uri)
    place, keep = pads.field("place"), None
    if low is not None:
        keep = place >= low
    if high is not None:
        keep = place < high if keep is None else keep & (place < high)
    data = pads.dataset(path, schema=ENTRY, filesystem=files, format="parquet")
    for batch in data.to_batches(filter=keep, batch_size=RUN_STEP, batch_readahead=1, fragment_readahead=1, use_threads=False):
        yield from batch.to_pylist()


def _merge_ranges(batches: Iterator[pa.RecordBatch], runs: list[str], cuts: list[str]) -> Iterator[pa.RecordBatch]:
    bounds = [None, *cuts, None]
    for batch in batches:
        for i in batch.column("id").to_pylist():
            rows: list[dict] = []
            for e in merge([_read_run(run, bounds[i], bounds[i + 1]) for run in runs]):
                rows.append(e)
                if len(rows) == RUN_STEP:
                    yield pa.RecordBatch.from_pylist(rows, ENTRY)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, ENTRY)


def _lengthen(batches: Iterator[pa.RecordBatch], groups: list[list[str]], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in batch.column("id").to_pylist():
            name = f"merged-{i}-{TaskContext.get().taskAttemptId()}.parquet"
            samples = list(_save_run(merge([_read_run(run, None, None) for run in groups[i]]), f"{folder}/{name}"))
            yield pa.RecordBatch.from_pylist(samples, pa.schema([("run", pa.string()), ("place", pa.string())]))


def _every(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    skip = step - 1
    for batch in batches:
        yield batch.take(pa.array(range(skip, batch.num_rows, step), pa.int64()))
        skip = (skip - batch.num_rows) % step


def capture_index(archives: DataFrame) -> DataFrame:
    """The captures of all ``archives`` (archive: path), ordered by url key, time and page.

    The driver gathers the names of the runs and the cuts between key ranges.
    """
    spark = archives.sparkSession
    folder = f"{work_dir(spark, 'captures')}/runs"
    files, base = pafs.FileSystem.from_uri(folder)
    files.create_dir(base)
    spread = archives.where("archive is not null").repartition(max(1, archives.count()), F.monotonically_increasing_id())
    samples = store(spread.mapInArrow(lambda b: _runs(b, folder), "run string, place string"), "run-samples")
    runs = sorted(r.run for r in samples.select("run").distinct().collect())
    level = 0
    while len(runs) > FAN_IN:
        groups, level = [runs[i : i + FAN_IN] for i in range(0, len(runs), FAN_IN)], level + 1
        longer = f"{folder}-{level}"
        files.create_dir(f"{base}-{level}")
        tasks = spark.range(len(groups), numPartitions=len(groups))
        samples = store(
            tasks.mapInArrow(lambda b, g=groups, f=longer: _lengthen(b, g, f), "run string, place string"), "run-samples"
        )
        runs = sorted(r.run for r in samples.select("run").distinct().collect())
    ordered = samples.select("place").orderBy("place").mapInArrow(lambda b: _every(b, RANGE_STEPS), "place string")
    cuts = sorted({r.place for r in ordered.collect()})
    ranges = spark.range(len(cuts) + 1, numPartitions=len(cuts) + 1)
    return ranges.mapInArrow(lambda batches: _merge_ranges(batches, runs, cuts), _ENTRY_DDL)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html and, if known, captured_at) as archives and index what they hold.

    Returns, in order of url key and capture time: page_id, payload_bytes,
    payload_digest, record_type, refers_to, url_key, captured_at, archive,
    offset.  Null html is an empty payload, a null url sorts first, a missing
    time is 1970; rows that share the largest id of equal payloads are all
    stored; empty tables give an empty index.  Other columns are ignored.
    """
    when = F.col("captured_at").cast("timestamp_ntz") if "captured_at" in pages.columns else F.lit(None).cast("timestamp_ntz")
    text = [F.col(c).cast("string").alias(c) for c in ("url", "html")]
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), *text, when.alias("captured_at"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"]
    return capture_index(write_archives(pages)).select(*columns)


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """All pages archived, as read back from the archives."""
    return archive_pages(read_table(spark, root, "pages"))
