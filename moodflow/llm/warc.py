"""Web archive files written from records in tasks, and read back as a table of chunks.

A chunk row has its record's id and its own number, so a payload of any size
passes through in pieces; the digest and length up to a chunk are carried along,
and the last chunk has those of the whole payload.  Files hold one compressed
member for each record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.stored import stored
from moodflow.sources.storage import work_dir

CHUNK = 1 << 20

# A file is closed after so many bytes, and the task goes on with another.
FILE_BYTES = 256 << 20

CHUNKS = (
    "record_id string, chunk int, last boolean, data binary, bytes long, digest string, "
    "record_type string, refers_to string, target_uri string"
)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path names, local or remote, and the path in it."""
    if path.startswith("file:"):
        path = path[5:]
        path = "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = filesystem(folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    out, path, n = None, "", 0
    for batch in batches:
        for row in range(batch.num_rows):
            record = {name: batch.column(name)[row] for name in batch.schema.names}
            if out is None:
                # Each attempt of a task writes files of its own; only those of the attempt that succeeds are listed.
                path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(path, compression=None)
            payload = record["payload"].as_buffer() or b""
            revisit = record["refers_to"].as_py()
            head = [
                "WARC/1.1",
                f"WARC-Type: {'response' if revisit is None else 'revisit'}",
                f"WARC-Record-ID: <urn:record:{record['record_id'].as_py()}>",
                f"WARC-Date: {date}",
                f"WARC-Payload-Digest: sha1:{record['digest'].as_py()}",
                f"WARC-Payload-Length: {len(memoryview(payload))}",
                f"Content-Length: {len(memoryview(payload)) if revisit is None else 0}",
            ]
            if record["target_uri"].is_valid:
                head.append("WARC-Target-URI: " + " ".join(record["target_uri"].as_py().split()))
            if revisit is not None:
                head.append(f"WARC-Refers-To: <urn:record:{revisit}>")
            member = zlib.compressobj(1, zlib.DEFLATED, 31)
            out.write(member.compress(("\r\n".join(head) + "\r\n\r\n").encode()))
            if revisit is None:
                view = memoryview(payload)
                for at in range(0, len(view), CHUNK):
                    out.write(member.compress(view[at : at + CHUNK]))
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            n += 1
            if out.tell() > FILE_BYTES:
                out.close()
                out = None
                yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})


def write_archives(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write records (record_id, target_uri, payload binary, digest, refers_to); returns (folder, path, records) of the files.

    A record that refers to another is a revisit and stores no payload.  The
    files lie in a new folder on shared storage unless ``folder`` names one.
    Null payloads are empty; a null target has no such header line.
    """
    folder = folder or work_dir(records.sparkSession, "archives")
    store, root = filesystem(folder)
    store.create_dir(root)
    columns = records.select("record_id", "target_uri", "payload", "digest", "refers_to")
    files = columns.mapInArrow(lambda batches: _write(batches, folder), "path string, records long")
    return stored(files.withColumn("folder", F.lit(folder)), "archive_files")


class Members:
    """The unpacked bytes of a file of compressed members, read piece by piece."""

    def __init__(self, stream) -> None:
        self.stream, self.held, self.packed = stream, b"", b""
        self.member = zlib.decompressobj(31)

    def more(self) -> bool:
        while True:
            if self.member.eof:
                self.packed, self.member = self.member.unused_data or self.packed, zlib.decompressobj(31)
            if not self.packed:
                self.packed = self.stream.read(CHUNK)
                if not self.packed:
                    return False
            found = self.member.decompress(self.packed, CHUNK)
            self.packed = b"" if self.member.eof else self.member.unconsumed_tail
            if found:
                self.held += found
                return True

    def line(self) -> bytes | None:
        while b"\r\n" not in self.held:
            if not self.more():
                return None
        line, _, self.held = self.held.partition(b"\r\n")
        return line

    def take(self, n: int) -> bytes:
        """At most n of the next bytes; at least one unless the file is cut short."""
        if not self.held and not self.more():
            raise EOFError("an archive file ends within a record")
        found, self.held = self.held[:n], self.held[n:]
        return found


def chunks(stream) -> Iterator[dict]:
    """The chunk rows of one archive file."""
    members = Members(stream)
    while (line := members.line()) is not None:
        if not line:
            continue
        head = {}
        while line := members.line():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        left, digest, size, number = int(head["content-length"]), hashlib.sha1(), 0, 0
        revisit = head["warc-type"] == "revisit"
        own = {
            "record_id": head["warc-record-id"][12:-1],
            "record_type": head["warc-type"],
            "refers_to": head["warc-refers-to"][12:-1] if revisit else None,
            "target_uri": head.get("warc-target-uri"),
        }
        while True:
            data = members.take(min(left, CHUNK)) if left else b""
            left -= len(data)
            size += len(data)
            digest.update(data)
            known = (int(head["warc-payload-length"]), head["warc-payload-digest"][5:]) if revisit else (size, digest.hexdigest())
            yield own | {"chunk": number, "last": not left, "data": data, "bytes": known[0], "digest": known[1]}
            number += 1
            if not left:
                break
        if not revisit and digest.hexdigest() != head["warc-payload-digest"][5:]:
            raise ValueError(f"record {own['record_id']} does not match its digest")


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder, path in zip(batch.column("folder").to_pylist(), batch.column("path").to_pylist()):
            store, _ = filesystem(folder)
            with store.open_input_stream(path, compression=None) as stream:
                held, size = [], 0
                for row in chunks(stream):
                    held.append(row)
                    size += len(row["data"])
                    if size > CHUNK or len(held) >= 1000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk table of archive files (folder, path): a row for each piece of a payload, at least one for each record.

    ``bytes`` and ``digest`` (SHA-1) cover the payload up to the chunk; for a
    revisit they are those of the payload that it refers to.  A record whose
    payload does not match its digest makes the job fail.
    """
    kinds = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in CHUNKS.split(", "))])
    spread = files.select("folder", "path").repartition(max(files.count(), 1), "path")
    return spread.mapInArrow(lambda batches: _read(batches, schema), CHUNKS)


def with_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Records (record_id, order, target_uri, payload) with digest and refers_to.

    Of the records with the same payload of at least ``least_bytes`` the one with
    the largest ``order`` keeps it and the others refer to it; among repeated
    rows one keeps it.  A null order is the smallest; a null payload is empty.
    """
    records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    records = records.withColumn("digest", F.sha1("payload")).withColumn("_row", F.monotonically_increasing_id())
    large = records.where(F.octet_length("payload") >= least_bytes)
    kept = (
        large.groupBy("digest")
        .agg(F.max(F.struct("order", "_row", "record_id")).alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "kept")
    )
    refers = F.when((F.octet_length("payload") >= least_bytes) & (F.col("kept._row") != F.col("_row")), F.col("kept.record_id"))
    return records.join(kept, "digest", "left").withColumn("refers_to", refers).drop("_row", "kept")
