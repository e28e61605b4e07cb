"""WARC archives: write captures, read them back, and assemble each transaction.

A capture is three records: the request, the response (or a revisit that points to an
equal payload) and metadata. The request and the metadata name the response in
``WARC-Concurrent-To``; reading joins them on it and gives one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import read_corpus, stored
from floodkit.session import checkpoint_dir

CRLF = "\r\n"
PER_FILE = 4000
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base 32: five hexadecimal digits make four of it."""
    h = F.sha1(payload)
    part = lambda i: F.lpad(F.conv(F.substring(h, 5 * i + 1, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*[part(i) for i in range(8)]), HEX32, BASE32)


def _record_id(*parts: Column) -> Column:
    name = F.md5(F.concat_ws("|", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the blank lines after it; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in [("WARC-Type", kind), *headers, ("Content-Length", F.octet_length(block).cast("string"))]]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, min_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one capture per row of ``pages`` (``page_id, url, html``) as gzipped WARC files under ``path``.

    Of equal payloads of at least ``min_revisit`` bytes the one with the largest id is
    stored; the others revisit it. A null ``html`` is an empty payload. ``date`` stands
    in every record, as pages carry no time.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("urn:unknown")), "\\s", "%20")
    p = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("page_id").cast("long").alias("n"), url.alias("url"), html.alias("html"))
    p = p.withColumn("digest", payload_digest(F.col("html")))
    # Only payloads that occur twice; counted before the shuffle.
    twice = p.where(F.octet_length("html") >= min_revisit).groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.max("n").alias("stored"))
    twice = stored(twice.where("copies > 1").select(F.col("digest").alias("d"), "stored"))
    p = p.join(twice, F.col("digest") == F.col("d"), "left")
    revisit = F.coalesce(F.col("n") != F.col("stored"), F.col("stored").isNotNull())
    me = _record_id(F.lit("response"), F.coalesce("page_id", F.concat("url", "digest")))
    target = _record_id(F.lit("response"), F.col("stored").cast("string"))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    common = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))]
    asked = F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{CRLF * 2}"))
    about = F.concat(F.lit("page-id: "), F.coalesce("page_id", F.lit("")), F.lit(CRLF))
    request = _record(F.lit("request"), [("WARC-Record-ID", _record_id(F.lit("request"), me)), ("WARC-Concurrent-To", me), *common, ("Content-Type", F.lit("application/http; msgtype=request"))], asked)
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        [
            ("WARC-Record-ID", me),
            *common,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Profile", F.when(revisit, PROFILE)),
            ("WARC-Refers-To", F.when(revisit, target)),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        F.when(revisit, head).otherwise(F.concat(head, F.col("html"))),
    )
    metadata = _record(F.lit("metadata"), [("WARC-Record-ID", _record_id(F.lit("metadata"), me)), ("WARC-Concurrent-To", me), *common, ("Content-Type", F.lit("application/warc-fields"))], about)
    capture = F.concat_ws(CRLF * 2, request, response, metadata).alias("value")
    p.select(capture).write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", PER_FILE).text(path)


def _unzipped(content: bytes) -> bytes:
    """``content`` with all its gzip members unpacked; other content as it is."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    while content:
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Lower-cased headers and block of each record; lengths decide where a record ends."""
    view, at = memoryview(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(headers["content-length"])
        yield headers, view[end + 4 : end + 4 + size]
        at = end + 4 + size


def read_records(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """One row per record of the archives under ``path``; response payloads only if asked for.

    ``payload_bytes`` is the length of the full payload, ``found_digest`` the digest
    computed from the payload at hand (null for revisits, which carry none).
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for content in b["content"]:
                rows = []
                for h, block in parse_records(_unzipped(bytes(content))):
                    kind, body, size, found, page = h["warc-type"], None, None, None, None
                    if kind in ("response", "revisit"):
                        head, _, body = bytes(block).partition(b"\r\n\r\n")
                        size = len(body)
                        if kind == "revisit":
                            fields = dict(x.lower().split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
                            size, body = int(fields.get("content-length", 0)), None
                        else:
                            found = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    elif kind == "metadata":
                        fields = dict(x.split(": ", 1) for x in bytes(block).decode("utf-8", "replace").split("\r\n") if ": " in x)
                        page = fields.get("page-id")
                    digest = h.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    rows.append((h.get("warc-record-id"), kind, h.get("warc-concurrent-to"), h.get("warc-refers-to"), h.get("warc-target-uri"), h.get("warc-date"), digest, found, size, page, body if payload else None))
                out = pd.DataFrame(rows, columns=names)
                yield out.astype({"payload_bytes": "Int64"})

    schema = "record_id string, type string, concurrent_to string, refers_to string, uri string, date string, digest string, found_digest string, payload_bytes long, page_id string, payload binary"
    names = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInPandas(parse, schema)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``response`` with the ``request`` and ``metadata`` that name it, or null."""
    r = stored(records)
    main = r.where(F.col("type").isin("response", "revisit"))
    side = lambda kind: r.where(F.col("type") == kind).select(F.col("concurrent_to").alias(f"{kind}_of"), F.struct("record_id", "uri", "date", "page_id").alias(kind))
    main = main.select("record_id", F.struct("*").alias("response"))
    for kind in ("request", "metadata"):
        main = main.join(side(kind), F.col("record_id") == F.col(f"{kind}_of"), "left").drop(f"{kind}_of")
    return main


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page as a WARC capture, read the archives back and list the captures."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archives(read_corpus(spark, root, "pages"), path)
    c = captures(read_records(spark, path)).select(
        "record_id",
        F.col("metadata.page_id").cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.coalesce("response.found_digest", "response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("target"),
        F.col("response.uri").alias("uri"),
    )
    c = stored(c)
    kept = c.where(F.col("record_type") == "response").select(F.col("record_id").alias("id"), F.col("page_id").alias("refers_to")).dropDuplicates(["id"])
    again = c.where(F.col("target").isNotNull()).join(kept, F.col("target") == F.col("id"), "left")
    first = c.where(F.col("target").isNull()).withColumn("refers_to", F.lit(None).cast("long"))
    out = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri"]
    return first.select(*out).unionByName(again.select(*out))
