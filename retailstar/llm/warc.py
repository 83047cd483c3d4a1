"""Web captures as WARC archives: written by Spark, read back and put together.

A capture is up to three records: the request, the response (or a revisit that
refers to an earlier response with the same payload) and metadata. Requests and
metadata name their response in ``WARC-Concurrent-To``; reading joins the
records on that, wherever in the archives they stand.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
# Captures per archive file: bounds what a reading task holds at a time.
FILE_RECORDS = 20_000
SALTS = 16
RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, body binary"
)
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32."""
    digest = F.sha1(data)
    fifths = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fifths), _HEX32, _BASE32)


def _record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """A record without its closing line breaks; headers that are null are left out."""
    lines = [F.lit(f"WARC/1.1{BREAK}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(BREAK * 2), block)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_revisit_bytes: int = 0,
) -> None:
    """Archive every page under ``path`` as request, response and metadata records in gzipped WARC files.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id is written as response; the others are revisits of
    it, without the payload. Null payloads are empty. Blanks and control
    characters in a URL are written as ``%20``. A page without an id goes by its
    payload's digest and is never referred to; repeated rows are written each.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload.cast("binary")).alias("digest"),
    ).withColumn("page", F.coalesce(F.col("id").cast("string"), F.concat(F.lit("none-"), F.col("digest"))))
    shared = F.octet_length("payload") >= least_revisit_bytes
    # The pages of a frequent payload go to several tasks.
    salt = F.pmod(F.xxhash64("page", "url"), F.lit(SALTS))
    first = (
        rows.where(shared).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    urn = lambda kind, page: F.concat(F.lit(f"<urn:capture:{kind}:"), page.cast("string"), F.lit(">"))
    response_id = urn("response", F.col("page"))
    together = {"WARC-Target-URI": F.col("url"), "WARC-Concurrent-To": response_id}
    of_payload = {"WARC-Target-URI": F.col("url"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    http = F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK * 2}")
    revisited = shared & F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    request = F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{BREAK * 2}"))
    answer = F.when(
        revisited,
        _record("revisit", response_id, of_payload | {"WARC-Refers-To": urn("response", F.col("first"))}, http),
    ).otherwise(_record("response", response_id, of_payload, F.concat(http, F.col("payload"))))
    records = F.array(
        _record("request", urn("request", F.col("page")), together, request),
        answer,
        _record("metadata", urn("metadata", F.col("page")), together, F.concat(F.lit("id: "), F.col("page"), F.lit(BREAK))),
    )
    (
        rows.withColumn("salt", salt).join(first, ["digest", "salt"], "left")
        .select(F.explode(records).alias("value"))
        .write.option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS)
        .text(path)
    )


def records_in(archive: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped or not, in order."""
    stream = gzip.open(io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        body = stream.read(int(headers["content-length"]))
        kind = headers.get("warc-type")
        if kind in ("response", "revisit", "request"):
            body = body.partition(b"\r\n\r\n")[2]
        whole = kind == "response"
        yield {
            "record_id": headers.get("warc-record-id"),
            "type": kind,
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": base64.b32encode(hashlib.sha1(body).digest()).decode() if whole
            else headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": len(body) if whole else None,
            "body": body,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``.

    ``body`` is the payload of a request or response and the whole block of any
    other record. A response's digest and size are computed from its payload.
    """
    names = [f.split()[0] for f in RECORD.split(", ")]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "body" else pa.string()) for n in names])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in records_in(archive.as_py()):
                    rows.append(record)
                    size += len(record["body"])
                    if size > 1 << 23 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(parsed, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: record_id, target_uri, response, request, metadata.

    ``response`` has type, refers_to, payload_digest, payload_bytes and body; a
    revisit's size is that of the response it refers to. ``request`` and
    ``metadata`` are the bodies of the records that are concurrent to it, null
    where there is none; of several, the one with the smallest record id.
    """
    answers = records.where(F.col("type").isin("response", "revisit"))
    sizes = (
        records.where("type = 'response'").groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max("payload_bytes").alias("first_bytes"))
    )
    beside = (
        records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
        .groupBy(F.col("concurrent_to").alias("record_id"))
        .agg(*[
            F.min(F.when(F.col("type") == kind, F.struct("record_id", "body")))["body"].alias(kind)
            for kind in ("request", "metadata")
        ])
    )
    # Responses know their own size, and without a reference they would all meet in one task.
    revisits = answers.where("type = 'revisit'").join(sizes, "refers_to", "left")
    sized = answers.where("type = 'response'").withColumn("first_bytes", F.col("payload_bytes")).unionByName(revisits)
    return sized.join(beside, "record_id", "left").select(
        "record_id",
        "target_uri",
        F.struct("type", "refers_to", "payload_digest", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "body").alias("response"),
        "request",
        "metadata",
    )
