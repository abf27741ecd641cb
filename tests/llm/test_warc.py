"""Archives against the payloads that went into them. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from linewise.llm import warc

SCHEMA = "page_id bigint, url string, html string, digest string, index int"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def made_up_pages():
    rng = random.Random(5)
    ends = ["\r\n\r\n", "\r", "\n", "\r\n", "\0", "WARC/1.1\r\n", "é", "x" * 50]
    texts = ["".join(rng.choices(ends, k=rng.choice([0, 1, 3, 50, 20_000]))) for _ in range(40)]
    texts += ["\r\n\r\n" * 3, "", None, "a\r\n\r\n", "\r\n\r\na", "\U0001f600" * 9]
    pages = [(i, f"http://a.example/{i}\r\nX: y", t, "x", 1) for i, t in enumerate(texts * 2)]
    rng.shuffle(pages)
    return [*pages, (None, None, texts[3], "x", 1), (None, None, "only here", "x", 1), (0, "again", texts[0], "x", 1)]


def archived(spark, scratch, pages, archive_bytes=warc.ARCHIVE_BYTES, **options):
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), f"{scratch}/written", **options)
    warc.normalise_archives(spark, f"{scratch}/written", f"{scratch}/normalised", archive_bytes)
    return f"{scratch}/normalised"


def test_pages_return_with_their_payloads(spark, scratch):
    pages = made_up_pages()
    first = {}
    for page_id, _, html, *_ in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    uri = lambda i: f"<urn:page:{'' if i is None else i}>"
    expected = []
    for page_id, _, html, *_ in pages:
        whole = first.get(html or "", page_id) == page_id
        expected.append((uri(page_id), "response" if whole else "revisit", digest(html), None if whole else uri(first[html or ""]), len((html or "").encode()), (html or "").encode() if whole else None))
    records = warc.read_records(spark, archived(spark, scratch, pages, archive_bytes=2000)).drop("target_uri").collect()
    assert sorted(((*r[:5], bytes(r[5]) if r[5] is not None else None) for r in records), key=repr) == sorted(expected, key=repr)


def test_small_payloads_are_all_responses(spark, scratch):
    pages = [(i, "u", "ab" if i % 2 else "abc", "x", 1) for i in range(8)]
    records = warc.read_records(spark, archived(spark, scratch, pages, least_bytes=3)).collect()
    assert sum(r.record_type == "revisit" for r in records) == 3


def test_single_records_are_found_through_the_index(spark, scratch):
    path = archived(spark, scratch, made_up_pages(), archive_bytes=5000)
    wanted = spark.createDataFrame([("<urn:page:7>",), ("<urn:page:41>",), ("<urn:page:999>",)], "record_id string")
    found = warc.read_records(spark, path, wanted)
    whole = warc.read_records(spark, path).join(wanted, "record_id", "left_semi")
    assert found.count() == 2 and sorted(map(repr, found.collect())) == sorted(map(repr, whole.collect()))
    for entry in warc.read_index(spark, path).collect():
        folder = f"{path}/index=false/archive={entry.archive}"
        (file,) = spark.read.format("binaryFile").load(folder).collect()
        record = gzip.decompress(file.content[entry.offset : entry.offset + entry.length])
        assert record.startswith(b"WARC/1.1\r\n") and f"WARC-Record-ID: {entry.record_id}\r\n".encode() in record


def test_large_and_cut_off_records(spark, scratch):
    # A record of over 16 MB, whose gzip member doesn't end with a zero byte; then a stream that ends within a record.
    page = b"0123456789abcdef" * (1 << 20) + b"end"
    head = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: %d\r\n\r\n"
    lines = [(head % len(page)).decode()[:-4], page.decode(), "\r\n\r\n".join([(head % 50).decode()[:-4], "cut\r\noff"])]
    frame = spark.createDataFrame([("\r\n\r\n".join(lines),)], "value string").coalesce(1)
    frame.write.option("compression", "gzip").option("lineSep", "\n").text(f"{scratch}/written")
    warc.normalise_archives(spark, f"{scratch}/written", f"{scratch}/normalised")
    files = spark.read.format("binaryFile").load(f"{scratch}/normalised").where("NOT index").orderBy("archive").collect()
    content = gzip.decompress(b"".join(bytes(f.content) for f in files))
    assert content.startswith((head % len(page)) + page + b"\r\n\r\nWARC/1.0")
    assert content.endswith(b"WARC-Truncated: unspecified\r\nContent-Length: 9\r\n\r\ncut\r\noff\n\r\n\r\n")


def test_empty_table(spark, scratch):
    path = archived(spark, scratch, [])
    assert warc.read_records(spark, path).count() == 0


def test_digest(spark):
    rows = spark.createDataFrame([("",), ("a page",), ("é" * 99,)], "html string").select("html", warc.base32_sha1(F.col("html")))
    assert all(found == digest(html) for html, found in rows.collect())
