"""WARC archives: written record by record, and read back in byte ranges."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.storage import saved

#: First bytes of a gzip member that holds deflated data.
MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STEP = 1 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def encode_record(record_id: str, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Writes a record for each row of ``pages`` (``id`` long, ``url``, ``payload`` text) to
    gzipped archives in ``folder``; returns ``path`` and ``bytes`` of each archive.

    Of the records with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest id holds the payload and the others revisit it. Null payloads are empty. Each task
    writes an archive under a name of its own; only archives of tasks that succeeded are
    listed, so repeated tasks leave nothing twice. Rows with a null id are left out.
    """
    data = F.coalesce(F.col("payload"), F.lit("")).cast("binary")
    known = pages.where("id is not null").select("id", "url", data.alias("payload")).withColumn("sha1", F.sha1("payload"))
    digests = known.select("id", "sha1", F.octet_length("payload").alias("size"))
    firsts = digests.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.max("id").alias("first"))
    revisits = digests.join(firsts, "sha1").where("id < first").select("id", "sha1", "first").distinct()
    records = known.join(revisits, ["id", "sha1"], "left").select("id", "url", "payload", "first")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        files.create_dir(root)
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page, url, payload, first in zip(*batch.columns, strict=True):
                    data, first = payload.as_py(), first.as_py()
                    name = None if first is None else record_name(first)
                    record = encode_record(
                        record_name(page.as_py()), url.as_py(), data, payload_digest(data), len(data), name
                    )
                    size += out.write(record)
        if size:
            yield pa.RecordBatch.from_pydict({"path": [path.removeprefix(root)], "bytes": [size]})

    archives = saved(records.mapInArrow(written, "path string, bytes long"), "archives")
    return archives.select(F.concat(F.lit(folder), "path").alias("path"), "bytes")


def record_name(page: int) -> str:
    return f"urn:page:{page}"


class Record(NamedTuple):
    """A record as read: its place, named fields, and payload."""

    offset: int
    fields: dict[str, str]
    payload: bytes
    payload_bytes: int


def _member(file, start: int, only_head: bool = False) -> tuple[bytes, int] | None:
    """The decoded gzip member at ``start`` and where it ends; None if there is no WARC record."""
    packer, parts, at = zlib.decompressobj(31), [], start
    try:
        while not packer.eof:
            file.seek(at)
            if not (data := file.read(1 << 10 if at == start and only_head else 1 << 16)):
                return None
            at += len(data)
            parts.append(packer.decompress(data))
            if not b"WARC/1.".startswith(b"".join(parts)[:7]):
                return None
            if only_head and len(parts[0]) >= 7:
                return parts[0], at
            parts = [b"".join(parts)] if len(parts[0]) < 7 else parts
    except zlib.error:
        return None
    return b"".join(parts), at - len(packer.unused_data)


def _next_record(file, start: int, stop: int) -> int | None:
    """Where the first record that begins in [start, stop) begins."""
    while start < stop:
        file.seek(start)
        data = file.read(min(STEP, stop - start) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        while found >= 0 and start + found < stop:
            if _member(file, start + found, only_head=True):
                return start + found
            found = data.find(MAGIC, found + 1)
        start += STEP
    return None


def records_in_range(path: str, start: int, stop: int) -> Iterator[Record]:
    """The records of an archive that begin in the byte range [start, stop).

    The first is found by its gzip magic and confirmed by decoding its header; each next one
    begins where the last ended. After a damaged record the search for magic begins again.
    """
    files, name = _file_system(path)
    with files.open_input_file(name) as file:
        at = _next_record(file, start, stop)
        while at is not None and at < stop:
            if not (member := _member(file, at)):
                at = _next_record(file, at + 1, stop)
                continue
            content, end = member
            head, _, rest = content.partition(b"\r\n\r\n")
            fields = _fields(head)
            http, _, payload = rest[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
            size = int(_fields(http).get("content-length", len(payload)))
            yield Record(at, fields, payload, size)
            at = end if end < stop and _member(file, end, only_head=True) else _next_record(file, end, stop)


#: Tasks that read archives at once; more ranges than that share tasks.
MOST_TASKS = 20_000


def read_archives(archives: DataFrame, split_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """All records of ``archives`` (``path``, ``bytes``), read in ranges of ``split_bytes``.

    A range's task owns the records that begin in it, so large archives are read by many tasks
    and every record once. Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, for revisits too) and the
    ``payload`` as stored, empty for revisits. A response's digest is computed from what was
    read.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes)))
    ranges = archives.select("path", starts.alias("start"))
    # With a number given, Spark doesn't merge these small rows into one task.
    ranges = ranges.repartition(min(max(1, ranges.count()), MOST_TASKS), "path", "start")
    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
    names = names if with_payload else names[:-1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path, start in zip(*batch.columns, strict=True):
                for record in records_in_range(path.as_py(), start.as_py(), start.as_py() + split_bytes):
                    f = record.fields
                    stored = f["warc-type"] == "response"
                    digest = payload_digest(record.payload) if stored else f["warc-payload-digest"].removeprefix("sha1:")
                    size = len(record.payload) if stored else record.payload_bytes
                    told = f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f.get("warc-refers-to")
                    rows.append((*told, size, digest, record.payload)[: len(names)])
                    held += len(record.payload) if with_payload else 200
                    if held > 1 << 23:
                        yield _batch(rows, names)
                        rows, held = [], 0
        yield _batch(rows, names)

    kinds = [f"{n} {'long' if n == 'payload_bytes' else 'binary' if n == 'payload' else 'string'}" for n in names]
    return ranges.mapInArrow(read, ", ".join(kinds))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), kinds.get(n, pa.string())) for c, n in zip(columns, names, strict=True)], names
    )
