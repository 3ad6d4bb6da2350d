"""WARC archives of web pages: written by many tasks, read from any byte range.

Every record is a gzip member of its own, so a reader that starts anywhere
finds the next member by its magic bytes.  A candidate counts only if it
decodes to a WARC header.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.files import create, locate
from shelfmark.session import run_dir, stored

MAGIC = b"\x1f\x8b\x08"
FILE_BYTES = 1 << 28
SPLIT_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_PAGE = "urn:page:"


def _header(fields: list[tuple[str, str]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n"


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A gzip member with a response record, or with a revisit record if ``original`` is another page."""
    block = b"HTTP/1.1 200 OK\r\n" + _header(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]
    )
    revisit = original is not None and original != page_id
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{_PAGE}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{_PAGE}{page_id}")),
        ("WARC-Payload-Digest", "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields += [("WARC-Refers-To", f"<{_PAGE}{original}>"), ("WARC-Profile", profile)]
    else:
        block += payload
    head = b"WARC/1.1\r\n" + _header([*fields, ("Content-Length", str(len(block)))])
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) as a record; returns (uri, bytes) per archive.

    Of pages with equal html of ``least_revisit_bytes`` or more, the one with
    the largest ``page_id`` is stored and the others refer to it.  Rows that
    repeat both that id and the html are stored again.  A null html is empty.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = pages.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max("page_id").alias("original")
    ).filter("n > 1").select("digest", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out = [], None
        for batch in batches:
            for page_id, url, payload, original in zip(*batch.columns, strict=True):
                if out is None:
                    uri, size = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
                    out = create(uri)
                size += out.write(_record(page_id.as_py(), url.as_py(), payload.as_py(), original.as_py(), date))
                if size >= FILE_BYTES:
                    out.close()
                    files, out = [*files, (uri, size)], None
        if out is not None:
            out.close()
            files.append((uri, size))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in files], pa.string()), pa.array([f[1] for f in files], pa.int64())], ["uri", "bytes"]
        )

    known = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", "original")
    return stored(known.mapInArrow(write, "uri string, bytes bigint"), f"{folder}/files")


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at ``at`` and where the member ends; null if there is none."""
    unpack, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof:
            packed = file.read_at(_READ_BYTES if parts else 4096, end)
            if not packed:
                return None
            parts.append(unpack.decompress(packed))
            end += len(packed) - len(unpack.unused_data)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), end


def records_in(file: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    """Records whose gzip member starts at ``begin`` or later and before ``end``."""
    at, end = begin, min(end, file.size())
    while at < end:
        window = file.read_at(min(_READ_BYTES, end - at) + len(MAGIC) - 1, at)
        found = window.find(MAGIC)
        if found < 0:
            at += max(len(window) - len(MAGIC) + 1, 1)
            continue
        at += found
        if at >= end:
            return
        member = _member(file, at)
        while member is not None:
            record, at = member
            yield record
            member = _member(file, at) if at < end else None
        at += at < end


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _page_id(field: str | None) -> int | None:
    digits = (field or "").strip("<>").removeprefix(_PAGE)
    return int(digits) if re.fullmatch(r"-?\d+", digits) else None


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read archives (uri, bytes) in ranges of ``split_bytes``: one row per record.

    Digests are computed anew from stored payloads; a revisit has those of the
    page it refers to, as its record states them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, begin, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                system, path = locate(uri)
                with system.open_input_file(path) as file:
                    for record in records_in(file, begin, end):
                        head, _, block = record.partition(b"\r\n\r\n")
                        fields = _fields(head)
                        http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
                        digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), len(payload)
                        if fields["warc-type"] == "revisit":
                            size = int(_fields(http)["content-length"])
                        elif b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{uri}: the payload of {fields['warc-record-id']} is damaged")
                        rows.append((_page_id(fields["warc-record-id"]), size, digest, fields["warc-type"],
                                     _page_id(fields.get("warc-refers-to"))))
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                columns = zip(*rows, strict=True) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    begin = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("begin")
    ranges = files.filter("bytes > 0").select("uri", begin).withColumn("end", F.col("begin") + split_bytes)
    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives and read them back, a row per page."""
    return read_archives(write_archives(pages, run_dir(pages.sparkSession, "archives")))
