"""Web archives (WARC) compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the compression dictionary. Records of
which an earlier page has the same payload are revisits: they name that page and have no
payload of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text import read_table
from rillet.session import app_dir, fresh_app_id

#: Smallest payload that is worth a revisit, in bytes.
REVISIT_BYTES = 100

#: Bytes of payload in an archive, about. A task reads an archive whole.
ARCHIVE_BYTES = 32 << 20

#: The dictionary is trained on so many pages, and on so many bytes of each.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 16 << 10, 64 << 10

#: Starts of a skippable frame with a dictionary, of one to ignore, and of a Zstandard frame.
DICTIONARY_MAGIC, IGNORED_MAGIC, ZSTD_MAGIC = b"\x5D\x2A\x4D\x18", b"\x50\x2A\x4D\x18", b"\x28\xB5\x2F\xFD"

#: An empty skippable frame. It stands between records where a text file has its line ends.
BETWEEN = IGNORED_MAGIC + bytes(4)

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")

_FED_BYTES, _YIELDED_BYTES = 1 << 16, 8 << 20


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """An uncompressed WARC record. White space and control characters in the url are dropped."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    revisit = {} if refers_to is None else {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date, "WARC-Target-URI": url and "".join(c for c in url if c.isprintable() and not c.isspace()),
        "WARC-Payload-Digest": f"sha256:{digest}", **revisit, "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}) + block + b"\r\n\r\n"


def _read_headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of a header, by lower-case name, and what follows it."""
    head, end, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not end or not lines[0].startswith(first):
        raise ValueError(f"expected a header that starts with {first.decode()}")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError(f"not a header field: {name}")
        fields[name.lower()] = value.strip()
    return fields, rest


def parse_record(data: bytes) -> dict[str, object]:
    """A record's fields as in ``RECORDS``; fails if headers, lengths or the digest are wrong."""
    fields, rest = _read_headers(data, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"a record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a record of {len(rest) - 4} bytes instead of {length}")
    http, payload = _read_headers(rest[:length], b"HTTP/1.")
    kind, size, digest = fields["warc-type"], int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")

    def page(field: str) -> int | None:
        number = fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": page("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary; samples too few or too small to train on make it up as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def read_archive(data: bytes) -> Iterator[dict[str, object]]:
    """The records of an archive: one per frame, decoded with the dictionary of the leading frame."""
    view, at, dictionary = memoryview(data), 0, None
    if bytes(view[:4]) == DICTIONARY_MAGIC:
        at = 8 + int.from_bytes(view[4:8], "little")
        held = bytes(view[8:at])
        if held.startswith(ZSTD_MAGIC):
            held = zstandard.ZstdDecompressor().decompress(held)
        dictionary = zstandard.ZstdCompressionDict(held) if held else None
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(view):
        if view[at] & 0xF0 == 0x50 and bytes(view[at + 1:at + 4]) == IGNORED_MAGIC[1:]:
            at += 8 + int.from_bytes(view[at + 4:at + 8], "little")
            continue
        frame, record = reader.decompressobj(), []
        while not frame.eof:  # fed in pieces, as what lies behind the frame is copied
            piece = view[at:at + _FED_BYTES]
            if not piece:
                raise ValueError("the archive ends inside a record")
            record.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield parse_record(b"".join(record))


def _revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to``, the first page with an equal payload, of all
    pages (page_id, payload, digest) for which that is another."""
    rows = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    first = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str | None = None) -> None:
    """Write a record per page to archives in the new folder ``path``.

    The payload is the page in UTF-8; null counts as empty. Of equal payloads of at least
    REVISIT_BYTES, the page with the smallest id is a response and the others revisit it.
    Repeated rows with that id are all responses. An empty table makes no archives. Other columns
    are ignored. ``date`` is when the pages were fetched, by default now.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
                        ).withColumn("digest", F.sha2("payload", 256))
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    size = pages.agg(F.sum(F.octet_length(html_col))).first()[0] or 0
    sample = pages.select(html_col).where(F.octet_length(html_col) > 0).limit(SAMPLE_PAGES).collect()
    dictionary = train_dictionary([r[0].encode()[:SAMPLE_BYTES] for r in sample])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        frames = [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary]
        for batch in batches:
            for at in range(batch.num_rows):
                frames.append(writer.compress(make_record(*(batch[c][at].as_py() for c in (
                    "page_id", "url", "payload", "digest", "refers_to")), date)))
                if len(frames) == 256:
                    yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                    frames = []
            if frames and batch.num_rows:
                yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                frames = []

    # Payloads move once: the marks of revisits join them as they are dealt to archives.
    keys = ["_page", "digest"]
    dealt = rows.withColumn("_page", F.coalesce("page_id", F.lit(-1))).repartition(size // ARCHIVE_BYTES + 1, *keys)
    marked = dealt.join(_revisits(rows).withColumn("_page", F.coalesce("page_id", F.lit(-1))).drop("page_id"), keys, "left")
    archives = marked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(compress, "frame binary")
    # Spark's text files hold any bytes; this way a failed task leaves no half archive.
    archives.select(F.col("frame").cast("string")).write.option("lineSep", BETWEEN.decode()).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, with the columns ``RECORDS``. Revisits have no payload."""
    schema = RECORDS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                held, size = [], 0
                for record in read_archive(batch["content"][at].as_py()):
                    held.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size > _YIELDED_BYTES:
                        yield pa.RecordBatch.from_pylist(held, _ARROW)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, _ARROW)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)


_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record says, after all were written to archives and read back."""
    path = f"{app_dir(spark, fresh_app_id('archives'))}/pages"
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("url", "payload")
