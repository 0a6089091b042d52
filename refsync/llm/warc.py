"""WARC archives written from and read into a table of payload chunks.

A payload is a run of rows ``(key, chunk, data)`` of at most a mebibyte each, so neither
writing nor reading ever holds a whole record. Digest and length are carried from chunk to
chunk; those of the last chunk are those of the payload. Archives are gzipped record by
record and hold HTTP responses, and revisits for payloads stored before.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import saved
from refsync.session import new_work_root

CHUNK = 1 << 20
ARCHIVE = 1 << 28
MIN_REVISIT = 100
# Records that stand for a page; descriptions, requests and the like are passed over.
PAGES = {"response", "resource", "conversion", "revisit"}
OWN_KEY = "urn:record:"
RECORDS = "key string, uri string, record_type string, refers_to string, chunk long, data binary, bytes long, digest string, last boolean"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def plan_records(pages: DataFrame, key: str, uri: str, payload: str) -> DataFrame:
    """Rows ``(key, uri, payload, bytes, digest, refers_to)``.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest key is
    stored; the others refer to it. Rows that repeat the smallest key are all stored. Null
    payloads are empty. Null keys come last.
    """
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"), data.alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha2("payload", 256))
    known = saved(rows.where(F.col("bytes") >= MIN_REVISIT).select("key", "digest"), "payload-digests")
    firsts = known.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 and refers_to is not null")
    revisits = known.join(saved(firsts.drop("n"), "payload-firsts"), "digest").where(~F.col("key").eqNullSafe(F.col("refers_to"))).distinct()
    revisits = saved(revisits.select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), "refers_to"), "payload-revisits")
    return rows.join(revisits, rows["key"].eqNullSafe(revisits["_key"]) & (rows["digest"] == revisits["_digest"]), "left").drop("_key", "_digest")


def _header(row: dict, now: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    name = lambda key: f"<{OWN_KEY}{'' if key is None else quote(key, safe='')}>"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(row["key"]), "WARC-Date": now,
        "WARC-Target-URI": quote(row["uri"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else row["bytes"]),
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": name(row["refers_to"])}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def write_archives(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows of :func:`plan_records` as archives; return their paths.

    A task that runs again writes new files; only those whose task succeeded are returned.
    """
    folder = folder or new_work_root(records.sparkSession, "archives")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored = F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(0)
    chunks = records.select(
        F.col("key").cast("string").alias("key"), "uri", F.col("refers_to").cast("string").alias("refers_to"), "bytes", "digest", "payload",
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(stored / CHUNK) - 1, F.lit(0)))).alias("chunk"), stored.alias("stored"),
    )
    part = F.when(F.col("stored") > 0, F.substring("payload", (F.col("chunk") * CHUNK + 1).cast("int"), F.lit(CHUNK)))
    chunks = chunks.withColumn("data", part).withColumn("last", (F.col("chunk") + 1) * CHUNK >= F.col("stored")).drop("payload", "stored")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, size, packer = None, "", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                if row["chunk"] == 0:
                    packer = zlib.compressobj(1, wbits=31)
                    out.write(packer.compress(_header(row, now)))
                out.write(packer.compress(row["data"] or b""))
                size += len(row["data"] or b"")
                if row["last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    if size >= ARCHIVE:
                        out.close()
                        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
                        out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return saved(chunks.mapInArrow(write, "path string"), "archive-list")


def _fields(stream) -> dict[str, str] | None:
    """Header lines up to an empty one, names in lower case; nothing at the end of a file."""
    first = stream.readline()
    if not first:
        return None
    fields = {"": first.decode(errors="replace").strip()}
    while (line := stream.readline()).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


class _Limited:
    """The next ``left`` bytes of a stream."""

    def __init__(self, stream, left: int):
        self.stream, self.left = stream, left

    def read(self, n: int) -> bytes:
        data = self.stream.read(min(n, self.left))
        if not data and self.left:
            raise EOFError("the archive ends inside a record")
        self.left -= len(data)
        return data

    def readline(self) -> bytes:
        line = self.stream.readline(self.left)
        self.left -= len(line)
        return line


def _key(name: str | None) -> str | None:
    """The key that a record identifier was written for; identifiers of other writers as they are."""
    name = (name or "").strip("<>")
    return (unquote(name[len(OWN_KEY):]) if name.startswith(OWN_KEY) else name) or None


def _records(stream) -> Iterator[dict]:
    while (fields := _fields(stream)) is not None:
        block, kind = _Limited(stream, int(fields["content-length"])), fields["warc-type"]
        if kind in PAGES:
            http = _fields(block) or {} if fields.get("content-type", "").lower().startswith("application/http") else {}
            row = {"key": _key(fields.get("warc-record-id")), "uri": fields.get("warc-target-uri"), "record_type": kind, "refers_to": _key(fields.get("warc-refers-to"))}
            if kind == "revisit":
                size, digest = http.get("content-length", ""), fields.get("warc-payload-digest")
                yield row | {"chunk": 0, "data": None, "bytes": int(size) if size.isdecimal() else None, "digest": digest and digest.removeprefix("sha256:"), "last": True}
            else:
                digest, done, chunk = hashlib.sha256(), 0, 0
                while chunk == 0 or block.left:
                    data = block.read(CHUNK) if block.left else b""
                    digest.update(data)
                    done += len(data)
                    yield row | {"chunk": chunk, "data": data, "bytes": done, "digest": digest.hexdigest(), "last": not block.left}
                    chunk += 1
        while block.left:
            block.read(CHUNK)
        stream.read(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of the archives named in ``path``: per chunk the record's fields, the
    data, and length and digest of the payload so far. Revisits have one row without data,
    with the length and digest of the payload they stand for, as far as the archive states
    them; a digest other than SHA-256 keeps its prefix. Records that hold no page are passed
    over. Addresses are those of the archive, which holds spaces and the like percent-encoded;
    payloads are as stored, with any transfer encoding. One task reads one archive."""
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
        schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORDS.split(", ")])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _store(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _records(stream):
                        rows.append(row)
                        size += len(row["data"] or b"")
                        if size >= 4 * CHUNK or len(rows) >= 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS).select(*names)


def whole_payloads(chunks: DataFrame) -> DataFrame:
    """One row per record: its fields with the full length and digest, without the data."""
    return chunks.where("last").drop("chunk", "data", "last")
