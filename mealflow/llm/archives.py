"""Web pages as WARC archives: a deterministic sharded writer, and a reader.

``write_archives`` sorts the pages by id into shards whose bounds depend on the ids alone,
so the same pages give the same files, byte for byte. Each shard is written as a series of
files; a file ends once its compressed size reaches a limit. Every record is a gzip member
of its own with freshly made headers and digests. Of pages with equal contents the one with
the smallest id is stored in full, and the others as revisits that name it.

Tasks write under temporary names. Which files count is known from the rows that Spark
commits for successful tasks, so a lost executor or a repeated task leaves nothing behind
but an unused file. The listed files are then renamed, and the manifest written last makes
the archives complete: ``read_archives`` reads only what it lists. The folder may be on any
store that pyarrow can write to.

Null contents count as empty, a null address is replaced by the record's id. Contents below
``min_shared`` bytes are always stored in full. A record is held in memory whole, a file
never is. Ids must be unique and not null. No pages give an empty manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealflow.llm.tables import discard, written

#: Compressed bytes after which a file is closed.
FILE_BYTES = 64 << 20
#: Bytes of contents per shard, and the least number of shards.
SHARD_BYTES, MIN_SHARDS = 1 << 30, 32
#: Ids looked at per shard to place its bounds.
SAMPLE = 50
MANIFEST = "file STRING, temporary STRING, n_records BIGINT, n_bytes BIGINT, sha256 STRING"
RECORDS = (
    "page_id BIGINT, record_type STRING, target_uri STRING, refers_to BIGINT, payload_digest STRING, payload_bytes BIGINT, payload BINARY")
_ID = "urn:x-page:"


class DamagedArchive(ValueError):
    """A record whose contents do not fit its headers."""


# -- records -----------------------------------------------------------------------


def _uri(text: str | None, page_id: int) -> str:
    """An address that is safe in a header: control characters and spaces are escaped."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in text or "") or f"{_ID}{page_id}"


def record(page: dict, date: str) -> bytes:
    """One WARC record as a gzip member.

    ``page`` holds page_id, url, payload (None for a revisit), payload_digest, payload_bytes and refers_to.
    """
    revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block += page["payload"] or b""
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_ID}{page['page_id']}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {_uri(page['url'], page['page_id'])}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_ID}{page['refers_to']}>"]
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n", mtime=0)


def _headers(stream) -> dict[str, str]:
    """Header lines up to the empty one; empty at the end of the stream."""
    found = {}
    while line := stream.readline():
        if line == b"\r\n":
            break
        name, _, value = line.decode().rstrip("\r\n").partition(":")
        found[name.lower()] = value.strip()
    return found


def records(stream) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, checked against their digests."""
    while head := _headers(stream):
        size = int(head["content-length"])
        block = stream.read(size)
        if len(block) != size or f"sha256:{hashlib.sha256(block).hexdigest()}" != head["warc-block-digest"] or stream.read(4) != b"\r\n\r\n":
            raise DamagedArchive(f"record {head.get('warc-record-id')} is damaged")
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next(line for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        digest = head["warc-payload-digest"].partition(":")[2]
        revisit = head["warc-type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise DamagedArchive(f"record {head['warc-record-id']} has another payload")
        yield {
            "page_id": int(head["warc-record-id"][len(_ID) + 1 : -1]), "record_type": head["warc-type"], "target_uri": head["warc-target-uri"],
            "refers_to": int(head["warc-refers-to"][len(_ID) + 1 : -1]) if revisit else None, "payload_digest": digest,
            "payload_bytes": int(length.partition(b":")[2]), "payload": None if revisit else payload}


# -- writing -------------------------------------------------------------------------


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _bounds(pages: DataFrame) -> list[int]:
    """The first ids of all shards but the first, from ids chosen by their hash."""
    total = pages.agg(F.sum("payload_bytes")).first()[0] or 0
    shards = max(MIN_SHARDS, total // SHARD_BYTES)
    ids = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE * shards).toArrow()["page_id"].to_numpy()
    return np.unique(np.sort(ids)[len(ids) * np.arange(1, shards) // shards]).tolist() if len(ids) else []


class _Files:
    """Writes records to files of a shard, one after the other; ``rows`` lists those done."""

    def __init__(self, folder: str, date: str, file_bytes: int):
        (self.store, self.folder), self.date, self.file_bytes = _store(folder), date, file_bytes
        self.shard, self.number, self.out, self.rows = None, 0, None, []

    def add(self, page: dict) -> None:
        if page["shard"] != self.shard:
            self.close()
            self.shard, self.number = page["shard"], 0
        if self.out is None:
            self.name = f"pages-{self.shard:06}-{self.number:04}.warc.gz"
            self.temporary = f"temporary-{uuid.uuid4().hex}-{self.name}"
            # The members are compressed already.
            self.out = self.store.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.n, self.size, self.sha = 0, 0, hashlib.sha256()
        data = record(page, self.date)
        self.out.write(data)
        self.sha.update(data)
        self.n, self.size = self.n + 1, self.size + len(data)
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.rows.append([self.name, self.temporary, self.n, self.size, self.sha.hexdigest()])
            self.out, self.number = None, self.number + 1


def _table(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "temporary", "n_records", "n_bytes", "sha256"])


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_shared: int = 100, file_bytes: int = FILE_BYTES,
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> DataFrame:
    """Write ``pages`` to the new folder ``path``; returns the manifest.

    ``date`` is stated in every record, so that repeated runs give equal files.
    """
    content = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), content.alias("payload"),
        F.sha2(content, 256).alias("payload_digest"), F.octet_length(content).cast("long").alias("payload_bytes"))
    described = written(rows.drop("url", "payload"), "page-digests")
    bounds = described.sparkSession.sparkContext.broadcast(np.array(_bounds(described), np.int64))
    firsts = written(
        described.where(F.col("payload_bytes") >= min_shared).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("payload_digest", "first"), "first-pages")

    @F.pandas_udf("int")
    def shard(ids):
        return ids.map(lambda i: int(np.searchsorted(bounds.value, i, side="right")))

    # Contents of revisits are dropped before anything is moved.
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    ordered = (
        rows.join(firsts, "payload_digest", "left").withColumn("refers_to", refers_to)
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("first")
        .withColumn("shard", shard("page_id")))
    ordered = ordered.repartitionById(len(bounds.value) + 1, "shard").sortWithinPartitions("shard", "page_id")
    # The folder must be new: Spark refuses one that exists.
    described.limit(0).write.parquet(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(path, date, file_bytes)
        for batch in batches:
            for i in range(len(batch)):
                files.add({name: batch[name][i].as_py() for name in batch.schema.names})
        files.close()
        yield _table(files.rows)

    found = written(ordered.mapInArrow(write, MANIFEST), "archive-files")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated task finds the file renamed already.
                if store.get_file_info(f"{folder}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{folder}/{row['temporary']}", f"{folder}/{row['file']}")
            yield batch

    found.mapInArrow(rename, MANIFEST).drop("temporary").write.parquet(f"{path}/manifest")
    discard(described, firsts, found)
    return read_manifest(pages.sparkSession, path)


# -- reading -----------------------------------------------------------------------------


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive file: its name, records, bytes and SHA-256."""
    return spark.read.schema("file STRING, n_records BIGINT, n_bytes BIGINT, sha256 STRING").parquet(f"{path}/manifest")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; revisits have no payload of their own.

    Raises :class:`DamagedArchive` for a record that does not fit its digests.
    """
    names = [name.strip().split(" ")[0] for name in RECORDS.split(",")]
    kinds = pa.schema(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()], strict=True))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            held, size = [], 0
            with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for found in records(stream):
                    held.append(found)
                    size += found["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, kinds)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, kinds)

    manifest = read_manifest(spark, path)
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(parse, RECORDS)
