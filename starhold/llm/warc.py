"""WARC archives: a sink that stores equal payloads once, and a splittable reader.

An archive is one gzip member per record, so a task can start anywhere: it scans its byte range
for the gzip magic, accepts a candidate only if it decodes to a WARC header and a record of the
stated length, and reads every record that starts inside its range, also where it ends beyond.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import written

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
RANGE_BYTES = 64 << 20

#: Payloads shorter than this are always stored in full.
REVISIT_BYTES = 1000

RECORD_ID = "urn:row:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to string, uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


# ---- writing ----


def originals(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """``id`` and ``refers_to`` of the rows whose payload another row, that with the largest id, stores.

    Only digests are grouped and joined. ``pages`` has ``id`` and ``payload``.
    """
    digests = written(
        pages.where(F.octet_length("payload") >= least).select("id", F.sha2("payload", 256).alias("digest")), "payload-digests"
    )
    repeated = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to")
    # Stored first, so that the join below reads both sides straight from a shuffle and can split a hot digest.
    return digests.join(written(repeated, "repeated-payloads"), "digest").where("id < refers_to").select("id", "refers_to")


def header_value(text: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in text)


def record_bytes(record_id: int, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header and leaves out the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{record_id}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(content)}"]
    if uri is not None:
        head.append(f"WARC-Target-URI: {header_value(uri)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + content + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, least: int = REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (``id`` long, ``uri``, ``payload`` binary) as archives; returns their paths and sizes.

    Each partition writes one archive under a name of its own attempt. Only archives that the
    returned table lists are complete, so a task that is run again leaves no doubled records. A null
    payload is stored as an empty one, a null uri is left out, an empty partition writes no archive.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, n, size = f"{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for record_id, uri, payload, refers_to in zip(batch["id"], batch["uri"], batch["payload"], batch["refers_to"]):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(record_id, uri, bytes(payload), None if pd.isna(refers_to) else int(refers_to))
                out.write(data)
                n, size = n + 1, size + len(data)
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{name}"], "n_records": [n], "n_bytes": [size]})

    pages = pages.select("id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = pages.join(written(originals(pages, least), "revisits"), "id", "left")
    return written(rows.mapInPandas(write, "path string, n_records long, n_bytes long"), "archives")


# ---- reading ----


class Blocks:
    """A file read block by block, at any position."""

    def __init__(self, file, size: int):
        self.file, self.size, self.at, self.data = file, size, 0, b""

    def _hold(self, position: int, least: int) -> int:
        """Index in the held block of ``position``, with ``least`` bytes after it where the file has them."""
        if not self.at <= position <= self.at + len(self.data) - least:
            self.at, self.data = position, self.file.read_at(min(BLOCK, max(0, self.size - position)), position)
        return position - self.at

    def some(self, position: int, most: int = 1 << 14) -> bytes:
        """The next bytes, none at the end."""
        at = self._hold(position, 1)
        return self.data[at : at + most]

    def find(self, what: bytes, position: int, end: int) -> int | None:
        """First place of ``what`` that starts at ``position`` or later, but before ``end``."""
        while position < end:
            at = self._hold(position, len(what))
            found = self.data.find(what, at)
            if found >= 0:
                return self.at + found if self.at + found < end else None
            position = max(position + 1, self.at + len(self.data) - len(what) + 1)
        return None


def decode_member(blocks: Blocks, position: int) -> tuple[bytes, int] | None:
    """The record of the gzip member at ``position`` and the member's end; None if there is no whole record."""
    unzip, parts = zlib.decompressobj(31), []
    try:
        while not unzip.eof:
            data = blocks.some(position)
            if not data:
                return None
            position += len(data)
            if not parts:  # a look at the start before more is decoded
                parts.append(unzip.decompress(data, 64))
                if not parts[0].startswith(b"WARC/1."[: len(parts[0])]):
                    return None
                data = unzip.unconsumed_tail
            parts.append(unzip.decompress(data))
    except zlib.error:
        return None
    return b"".join(parts), position - len(unzip.unused_data)


def parse_record(data: bytes) -> tuple | None:
    """Type, id, reference, uri, digest, payload size and payload of a record; None if it is damaged."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    length = fields.get("content-length", "")
    if not lines[0].startswith("WARC/1.") or not length.isdigit() or len(rest) != int(length) + 4:
        return None
    content = rest[:-4]
    kind, payload, size = fields.get("warc-type"), content, len(content)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = content.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            stated = [x.partition(b":")[2].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size = int(stated[0]) if stated else None
    digest = hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        stated = fields.get("warc-payload-digest", "")
        digest = base64.b32decode(stated.removeprefix("sha1:")).hex() if stated.startswith("sha1:") else None
        payload = None
    bare = lambda k: fields[k].strip("<>") if k in fields else None
    return kind, bare("warc-record-id"), bare("warc-refers-to"), fields.get("warc-target-uri"), digest, size, payload


def records_in_range(file, size: int, start: int, end: int) -> Iterator[tuple]:
    """Offset and parsed fields of the records that start in [start, end)."""
    blocks, position = Blocks(file, size), start
    while (position := blocks.find(MAGIC, position, end)) is not None:
        member = decode_member(blocks, position)
        record = member and parse_record(member[0])
        if record:
            yield position, *record
        position = member[1] if record else position + 1


def read_warc(spark: SparkSession, archives: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of gzip-compressed archives, as RECORD_SCHEMA.

    ``archives`` lists ``path`` and ``n_bytes``. Files are cut into ranges of ``range_bytes``, each read
    by one task at a time. Damaged members and bytes between members are passed over. A revisit has
    the digest and size of the payload it refers to, and a null payload. Without ``with_payload`` the
    payloads are only measured.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path, size, start in zip(batch["path"], batch["n_bytes"], batch["start"]):
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for offset, *fields, payload in records_in_range(file, size, start, min(size, start + range_bytes)):
                        rows.append((path, offset, *fields, payload if with_payload else None))
                        held += len(payload or b"") * with_payload + 500
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = archives.select("path", "n_bytes", starts.alias("start"))
    total = archives.agg(F.coalesce(F.sum(F.ceil(F.col("n_bytes") / range_bytes)), F.lit(0))).first()[0]
    tasks = max(1, min(int(total), 10 * spark.sparkContext.defaultParallelism))
    return ranges.repartition(tasks).mapInPandas(read, RECORD_SCHEMA)


def archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Paths and sizes of the archives that a path or pattern names, listed without reading them."""
    return spark.read.format("binaryFile").load(pattern).select("path", F.col("length").alias("n_bytes"))
