"""Web archives (WARC 1.1): writing, normalising and reading.

Many tools leave an archive as one gzip stream, which can only be read from
its start. ``normalise_archives`` inflates such a stream once, rewrites each
record as a gzip member of its own, and writes an index of their offsets
beside the archives, so that single records can be fetched.

Files are read and written by Spark alone, so any file system that it knows
will do, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.frames import staged, with_package
from linewise.sources.tables import read_table
from linewise.sources.workdirs import fresh_dir, path_exists

ARCHIVE_BYTES = 16 << 20  # a normalised archive ends with the record that reaches this size
RECORD_END = "\r\n\r\n"
# Spark's text files end each row with a separator. The last byte of a gzip member is zero (the
# highest byte of the record's size), unless the record has 16 MB or more; an empty member follows then.
MEMBER_END = "\0"
_EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
_BATCH_BYTES = 8 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base32, as archives state it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``) to archives of one gzip stream each.

    Of pages with the same payload of ``least_bytes`` or more, the one with
    the smallest id is a response, and the others revisit it: they have its
    digest and length, but not the payload. A null ``html`` is an empty
    payload. A page without an id is a response only if no page with its
    payload has one. Rows that repeat the smallest id are all responses.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"), base32_sha1(html).alias("digest"))
    shared = own.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    records = own.join(staged(shared.where("n > 1").drop("n"), "shared-payloads"), "digest", "left")
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    # A line break within an address would end its header line.
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(RECORD_END))
    block = F.when(revisits, http).otherwise(F.concat(http, "html"))
    page_uri = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    of_revisit = F.concat(
        F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        page_uri(F.col("first_id")),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), page_uri(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisits, of_revisit).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(RECORD_END), block,
    )
    records.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", RECORD_END).text(path)


class _Pieces(io.RawIOBase):
    """The bytes of a file from its pieces, between which record ends stood."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces, self._left = (part for k, piece in enumerate(pieces) for part in (RECORD_END.encode() * (k > 0), piece)), b""

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while not self._left and (piece := next(self._pieces, None)) is not None:
            self._left = memoryview(piece)
        n = min(len(into), len(self._left))
        into[:n], self._left = self._left[:n], self._left[n:]
        return n


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields (names in lower case), header and block of each record.

    A last record that the file cuts off is kept as far as it goes, and marked as truncated.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in lines[1:])}
        size = int(fields.get("content-length", 0))
        block = stream.read(size)
        if len(block) < size:
            lines = [x for x in lines if not x.lower().startswith((b"content-length:", b"warc-truncated:"))]
            lines += [b"WARC-Truncated: unspecified\r\n", b"Content-Length: %d\r\n" % len(block)]
            fields |= {"warc-truncated": "unspecified", "content-length": str(len(block))}
        yield fields, b"".join(lines), block


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    data = packer.compress(record) + packer.flush()
    return data if data.endswith(MEMBER_END.encode()) else data + _EMPTY_MEMBER


def _batched(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, each with its size in bytes, in batches of bounded size."""
    held, size = [], 0
    for more, row in rows:
        held.append(row)
        size += more
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_WRITTEN = pa.schema([("index", pa.bool_()), ("archive", pa.int64()), ("place", pa.int64()), ("value", pa.binary())])


def _normalised(archive_bytes: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        pieces = ((file, piece) for batch in batches for file, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        archive, place, offset = TaskContext.get().partitionId() * 1_000_000, 0, 0
        for file, own in groupby(pieces, key=lambda p: p[0]):
            for fields, head, block in _records(io.BufferedReader(_Pieces(piece for _, piece in own))):
                if offset >= archive_bytes:
                    archive, offset = archive + 1, 0
                data = _member(b"".join((head, b"\r\n", block, RECORD_END.encode())))
                entry = {"offset": offset, "length": len(data), "source": file, "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri")}
                yield len(data), {"index": False, "archive": archive, "place": place, "value": data[:-1]}
                yield 200, {"index": True, "archive": archive, "place": place, "value": json.dumps(entry).encode()}
                place, offset = place + 1, offset + len(data)

    return lambda batches: _batched(members(batches), _WRITTEN)


def normalise_archives(spark: SparkSession, source: str, target: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Rewrite the gzipped archives in the folder ``source`` with a gzip member for each record, and an index.

    Each file is inflated once, as a stream, by one task. ``target`` gets the
    archives (``index=false/archive=<n>``, each of about ``archive_bytes``) and
    beside them, from the same pass, the lines of the index
    (``index=true/archive=<n>``). Records keep their order and content.
    """
    pieces = spark.read.option("lineSep", RECORD_END).option("pathGlobFilter", "*.gz").text(source)
    with_package(pieces)
    rows = pieces.select(F.col("_metadata.file_path"), F.col("value").cast("binary")).mapInArrow(
        _normalised(archive_bytes), "index boolean, archive bigint, place bigint, value binary"
    )
    ordered = rows.sortWithinPartitions("index", "archive", "place").select("index", "archive", F.col("value").cast("string").alias("value"))
    ordered.write.partitionBy("index", "archive").option("lineSep", MEMBER_END).text(target)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record of the normalised archives lies: archive, offset, length, source, record_id, record_type, target_uri."""
    schema = "offset bigint, length bigint, source string, record_id string, record_type string, target_uri string, index boolean, archive bigint"
    return spark.read.schema(schema).option("lineSep", MEMBER_END).json(path).where("index").drop("index")


_RECORD = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes bigint, payload binary"
_READ = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _RECORD.split(", "))])


def _row(fields: dict[str, str], block: bytes) -> tuple[int, dict]:
    head, _, payload = block.partition(RECORD_END.encode())
    announced = next((int(x.split(b":")[1]) for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")), None)
    whole = fields.get("warc-type") != "revisit"
    return len(payload) + 200, {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": len(payload) if whole else announced,
        "payload": payload if whole else None,
    }


def _read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = (io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(c.as_py()))) for batch in batches for c in batch.column(0))
    return _batched((_row(fields, block) for archive in archives for fields, _, block in _records(archive)), _READ)


def _read_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    members = (io.BytesIO(gzip.decompress(c.as_py())) for batch in batches for c in batch.column(0))
    return _batched((_row(fields, block) for member in members for fields, _, block in _records(member)), _READ)


def read_records(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """HTTP records of the normalised archives, all or those whose ``record_id`` is in ``wanted``.

    Wanted records are cut out by the index, and nothing else is inflated. A
    revisit has the digest and length of its payload, but no payload.
    """
    if not path_exists(spark, f"{path}/index=false"):  # no record was ever written
        return spark.createDataFrame([], _RECORD)
    archives = spark.read.format("binaryFile").load(path).where("NOT index").select("archive", "content")
    with_package(archives)
    if wanted is None:
        return archives.select("content").mapInArrow(_read_all, _RECORD)
    places = read_index(spark, path).join(wanted.select("record_id"), "record_id", "left_semi")
    places = places.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("places"))  # at most an archive's records
    members = archives.join(places, "archive").select("content", F.explode("places").alias("at"))
    return members.select(F.expr("substring(content, int(at.offset) + 1, int(at.length)) AS member")).mapInArrow(_read_wanted, _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives, normalised and read back: each page's payload and the page that holds it."""
    written, path = fresh_dir(spark, "archives"), fresh_dir(spark, "normalised-archives")
    write_archives(read_table(spark, tables_dir, "pages", "page_id", "url", "html"), written)
    normalise_archives(spark, written, path)
    page_id = lambda uri: F.expr(f"try_cast(regexp_extract({uri}, '^<urn:page:(-?[0-9]+)>$', 1) AS bigint)")
    return read_records(spark, path).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )
