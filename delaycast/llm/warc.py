"""WARC archives: a writer that stores repeated payloads once, and a sequential reader.

Each record is its own gzip member. The reader decompresses a stream piece by
piece, frames records by Content-Length and verifies block and payload digests,
so it holds one record at a time whatever the archive's size.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.batches import slices

ID_PREFIX = "urn:record:"
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 16
PAYLOAD = "id string, uri string, type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member holding a response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{ID_PREFIX}{quote(record_id)}>"), ("WARC-Date", date)]
    if uri is not None:
        # Characters that cannot stand in a header line are percent-encoded.
        fields.append(("WARC-Target-URI", quote(uri, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<{ID_PREFIX}{quote(refers_to)}>")]
    fields += [("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """Decompressed records of an archive, read in small pieces."""
    unpacker, parts, data = zlib.decompressobj(31), [], b""
    while data := data or stream.read(READ_BYTES):
        parts.append(unpacker.decompress(data))
        data = b""
        if unpacker.eof:
            yield b"".join(parts)
            data, parts, unpacker = unpacker.unused_data, [], zlib.decompressobj(31)
    if any(parts):
        raise ValueError("the archive ends inside a record")


def verify(stated: str, data: bytes) -> bool:
    """Whether ``stated`` (``algorithm:value``, base32 or hexadecimal) is the digest of ``data``; unknown algorithms pass."""
    name, _, value = stated.partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return True
    own = hashlib.new(name, data).digest()
    return value.upper().rstrip("=") in (base64.b32encode(own).decode().rstrip("="), own.hex().upper())


def header(lines: list[str]) -> dict[str, str]:
    """Named fields with lower-case names; a line that starts with white space goes on with the one before."""
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse(record: bytes) -> dict:
    """Fields and payload of one record of any type; raises ValueError when its frame or a stated digest is wrong.

    The payload of an HTTP message is what follows its header lines, otherwise the whole
    block. That of a revisit is NULL: its size is the one its HTTP header states, if any.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no WARC record: {version[:40]!r}")
    fields = header(lines)
    name, kind = fields.get("warc-record-id"), fields.get("warc-type")
    if kind is None or not fields.get("content-length", "").isdigit():
        raise ValueError(f"record {name} lacks WARC-Type or Content-Length")
    size = int(fields["content-length"])
    block = rest[:size]
    if len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length does not frame record {name}")
    if not verify(fields.get("warc-block-digest", ""), block):
        raise ValueError(f"wrong block digest in record {name}")
    http, payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = header(lines.decode("latin-1").split("\r\n")[1:])
    stated = fields.get("warc-payload-digest")
    if kind == "revisit":
        length, payload = http.get("content-length", ""), None
        length = int(length) if length.isdigit() else None
    else:
        length = len(payload)
        if not verify(stated or "", payload):
            raise ValueError(f"wrong payload digest in record {name}")
        stated = stated or f"sha1:{digest(payload)}"
    return {"id": name, "uri": fields.get("warc-target-uri"), "type": kind, "payload_bytes": length,
            "payload_digest": stated and stated.removeprefix("sha1:"), "refers_to": fields.get("warc-refers-to"), "payload": payload}


def first_copies(pages: DataFrame, id_col: str, html_col: str, least_bytes: int) -> DataFrame:
    """Adds ``refers_to``: the smallest id with the same payload, NULL for that row itself and for small payloads."""
    pages = pages.withColumn("key", F.sha2(html_col, 256))
    ids = pages.filter(F.octet_length(html_col) >= least_bytes).select("key", F.col(id_col).alias("own"))
    first = ids.groupBy("key").agg(F.min("own").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = ids.join(first, "key").filter(~F.col("own").eqNullSafe(F.col("refers_to"))).distinct()
    # The wide rows are dealt by id, so a payload that many pages share stays spread.
    return pages.join(later, F.col(id_col).eqNullSafe(later["own"]) & (pages["key"] == later["key"]), "left").select(
        *[pages[c] for c in pages.columns if c != "key"], "refers_to")


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes one record per row into archives under ``folder``, which all executors must reach.

    Rows with equal payloads of at least ``least_bytes`` are stored once: that with
    the smallest id is a response, the others revisit it. NULL html is an empty
    payload. Returns the archives as rows of ``path`` and ``records``; each run of a
    task writes new files and only a successful one is listed, so a repeated task
    does no harm. The list must be stored before it is used twice.
    """
    source = first_copies(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("uri"),
                                       F.coalesce(html_col, F.lit("")).alias("html")), "id", "html", least_bytes)
    source = source.select(F.col("id").cast("string"), "uri", "html", F.col("refers_to").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out = path = None
        written, done = 0, []
        for part in slices(batches, "html"):
            for row in part.to_pylist():
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out, written = files.open_output_stream(path, compression=None), 0
                    done.append([path, 0])
                out.write(member(row["id"] or "", row["uri"], row["html"].encode(), row["refers_to"], date))
                done[-1][1] += 1
                written += len(row["html"])
                if written >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return source.mapInArrow(run, "path string, records long")


def read(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives, whoever wrote them: id, URI, type, payload size and digest, what it revisits, payload.

    ``folder`` names the file system that ``path`` belongs to. The payload of a
    revisit is NULL. A truncated archive, a wrong length or a wrong digest raises an
    error that names the record; digests that a record does not state are not checked.
    An empty list gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = pa.fs.FileSystem.from_uri(folder)
        schema = pa.schema([("id", pa.string()), ("uri", pa.string()), ("type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with files.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for record in map(parse, members(stream)):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 500
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # Ids of records written elsewhere stay as they are, without the angle brackets.
    own_id = lambda c: F.when(F.startswith(F.col(c), F.lit(f"<{ID_PREFIX}")), F.url_decode(F.regexp_extract(c, f"^<{ID_PREFIX}(.*)>$", 1))) \
        .otherwise(F.regexp_replace(c, "^<|>$", ""))
    return archives.select("path").mapInArrow(run, PAYLOAD).withColumns({"id": own_id("id"), "refers_to": own_id("refers_to")})
