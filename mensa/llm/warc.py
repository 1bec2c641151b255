"""WARC archives of single Zstandard frames with a dictionary at their head.

An archive starts with a skippable frame that holds the dictionary.  Every record follows as a
frame of its own, so that one record can be read alone.  Empty skippable frames, which every
reader passes over, stand between the records: they serve as line ends for Spark's text writer,
which thus writes the archives to any file system and replaces the files of lost tasks.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DICTIONARY_FRAME = 0x184D2A5D
_EMPTY_FRAME = b"P*M\x18\0\0\0\0"
_PAGE_URN = "urn:mensa:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response, or a revisit of page ``refers_to`` without its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    name = "" if page_id is None else page_id
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE_URN}{name}>",
        f"WARC-Target-URI: {''.join((url or '').split()) or f'{_PAGE_URN}{name}'}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <{_PAGE_URN}{refers_to}>", f"WARC-Profile: {_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _with_response(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``refers_to``: the smallest page id with the same payload, null for that page itself."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    first = (
        pages.where(F.length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return pages.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )


def train_dictionary(pages: DataFrame, sample_rows: int = 1000, sample_bytes: int = 16_384, size: int = 65_536) -> bytes:
    """A Zstandard dictionary from the heads of about ``sample_rows`` records; empty if they are too few."""
    share = min(1.0, sample_rows / max(pages.count(), 1))
    rows = (
        pages.where(F.abs(F.xxhash64("page_id", "url") % 1_000_003) < share * 1_000_003)
        .select("page_id", "url", F.substring(F.col("html").cast("binary"), 1, sample_bytes).alias("head"))
        .limit(2 * sample_rows)
        .collect()
    )
    samples = [record(r["page_id"], r["url"], bytes(r["head"] or b""), None, _now()) for r in rows]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(
    pages: DataFrame, path: str, least_revisit_bytes: int = 0, level: int = 3, archive_bytes: int = 256 << 20
) -> None:
    """Writes one record for each row of ``pages(page_id, url, html)`` to archives below ``path``.

    Among pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    smallest id is stored whole and the others as revisits of it.  A null html is an empty payload.
    A null url is written as the record's own name.  Pages without an id are revisits of a page with
    one, or else stored whole; repeated rows are written as often as they come.  An existing
    ``path`` is an error.

    A task starts a further archive, with the dictionary at its head, once one has ``archive_bytes``
    bytes, since readers take an archive as a whole.
    """
    dictionary = train_dictionary(pages)
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)
    date = _now()

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=held, write_checksum=True)
        head = struct.pack("<II", _DICTIONARY_FRAME, len(shared.value)) + shared.value
        archive, position, size = -1, 0, archive_bytes
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                frames = []
                for p, u, b, r in zip(part["page_id"], part["url"], part["payload"], part["refers_to"]):
                    if size >= archive_bytes:
                        archive, size = archive + 1, 0
                        if shared.value:
                            frames.append((archive, position, head))
                            position += 1
                    frames.append((archive, position, packer.compress(record(_id(p), u, bytes(b), _id(r), date))))
                    position += 1
                    size += len(frames[-1][2])
                yield pd.DataFrame(frames, columns=["archive", "position", "value"])

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]  # exact also beside nulls
    frames = _with_response(pages, least_revisit_bytes).select(ids[0], "url", "payload", ids[1])
    frames = frames.mapInPandas(compress, "archive int, position long, value binary")
    # In this order the writer takes one archive after another, each from its head.
    frames = frames.sortWithinPartitions("archive", "position").select("archive", F.col("value").cast("string"))
    frames.write.option("lineSep", _EMPTY_FRAME.decode()).partitionBy("archive").text(path)


def records_in(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive."""
    dictionary = None
    if archive[:4] == struct.pack("<I", _DICTIONARY_FRAME):
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + struct.unpack_from("<I", archive, 4)[0]])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)
    while first := lines.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        headers = {}
        while line := lines.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = lines.read(int(headers["Content-Length"]))
        lines.read(4)
        yield headers, block


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record below ``path``: page, url, payload size and digest, type and reference.

    The digest of a response is worked out from its payload and must agree with its header; a
    revisit has the size and digest of the payload that it refers to.  ``payload`` is null for it.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for headers, block in records_in(archive):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of {headers['WARC-Record-ID']} differs from its digest")
                    rows.append(
                        (
                            _page(headers["WARC-Record-ID"]),
                            headers["WARC-Target-URI"],
                            length,
                            digest,
                            kind,
                            _page(headers.get("WARC-Refers-To", "")),
                            payload if kind == "response" and with_payload else None,
                        )
                    )
                    size += len(block)
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    types = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    rows = spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, types)
    return rows.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def new_archive_path(folder: str) -> str:
    """A path below ``folder`` that no archive has yet."""
    return f"{folder.rstrip('/')}/warc-{uuid.uuid4().hex[:12]}"


def _page(name: str) -> str | None:
    return name.strip("<>").removeprefix(_PAGE_URN) or None


def _id(value: str | None) -> str | None:
    return None if pd.isna(value) else value


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
