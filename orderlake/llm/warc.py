"""Web archives (WARC 1.1): write pages as records and read them back.

Long HTTP messages are split into segments, as the format provides: a first
record and continuations that name it.  Reading groups the segments by the
record they continue, orders them by number, checks the total length and undoes
the chunked transfer coding.  Pages with equal payloads are stored once; the
others are revisit records that point to it.

Spark's text writer puts the archives out: records end in two line ends, which
is the writer's line separator, so commits, retries and remote stores work as
for any table.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import stored

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 16 * 1024
#: With segments of the above size, an archive file stays below 130 MB before compression.
RECORDS_PER_FILE = 2000
#: Records that are passed on together, unless fewer have that many bytes.
HELD_ROWS, HELD_BYTES = 1000, 4 << 20
_END = b"\r\n"
_RECORD = ("record_id string, type string, target string, page string, segment int, origin string, total long, "
           "payload_digest string, refers_to string, block binary")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [b"WARC/1.1"] + [f"{k}: {v}".encode() for k, v in headers.items() if v is not None]
    return _END.join([*lines, b"Content-Length: %d" % len(block), b"", block])


def _record_id(page: str | None, digest: str, copy: int) -> str:
    """Name of a record; the digest tells apart different payloads under one page id, or under none."""
    return f"<urn:page:{'' if page is None else f'{page}:'}{digest}:{copy}>"


def _page_records(page: str | None, copy: int, url: str | None, payload: bytes, original: str | None) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it takes."""
    digest = _digest(payload)
    name = _record_id(page, digest, copy)
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
              "X-Page": page, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if original is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, **common,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Refers-To": _record_id(original, digest, 1)}, head)
        return
    chunks = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    block = head + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield _record({"WARC-Type": "response", "WARC-Record-ID": name, **common,
                   "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{n}>",
                       "WARC-Date": common["WARC-Date"], "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": n,
                       "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   least_revisit: int = 0) -> None:
    """Write one record or segmented record per row below ``path``.

    Of rows with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest id is a response and the others revisit it.  A null
    payload is empty.  Rows that repeat an id get records of their own; of
    equal payloads under the largest id, the first copy is the response.  Rows
    without an id are responses.
    """
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("body"))
    keys = rows.select("id", F.sha1("body").alias("sha"), F.octet_length("body").alias("n")).where(
        F.col("id").isNotNull() & (F.col("n") >= least_revisit))
    latest = keys.groupBy("sha").agg(F.max("id").alias("original"), F.count("*").alias("rows")).where("rows > 1")
    revisits = keys.join(latest, "sha").select("id", "sha", "original").distinct()
    # Both sides are keyed by id, and so are the copies, so pages are shuffled once.
    named = rows.withColumn("sha", F.sha1("body")).join(revisits, ["id", "sha"], "left").withColumn(
        "copy", F.row_number().over(Window.partitionBy("id", "sha").orderBy("id", "sha")))
    named = named.withColumn("original", F.when((F.col("original") != F.col("id")) | (F.col("copy") > 1),
                                                F.col("original").cast("string")))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for rows in batches:
            for page, copy, url, payload, original in zip(*(rows[c] for c in ("id", "copy", "url", "body", "original"))):
                held += _page_records(page, copy, url, payload, original)
                size += len(payload)
                if size > HELD_BYTES or len(held) >= HELD_ROWS:
                    yield pd.DataFrame({"record": held})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"record": held})

    (named.select(F.col("id").cast("string"), "copy", "url", "body", "original").mapInPandas(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parsed(file: io.BufferedIOBase) -> Iterator[tuple]:
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while line := file.readline().rstrip(_END):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]) or file.read(4) != 2 * _END:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        number = {k: int(v) if (v := fields.get(k)) else None for k in ("warc-segment-number", "warc-segment-total-length")}
        yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("x-page"),
               number["warc-segment-number"], fields.get("warc-segment-origin-id"), number["warc-segment-total-length"],
               fields.get("warc-payload-digest"), fields.get("warc-refers-to"), block)


def read_records(spark: SparkSession, path: str, segmented: bool | None = None) -> DataFrame:
    """All records of the archives below ``path``, compressed or not, one row each.

    ``segmented`` picks those that are parts of a segmented record, or those that are not.
    """
    columns = [c.split()[0] for c in _RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                raw = io.BytesIO(content)
                held, size = [], 0
                for record in _parsed(gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw):
                    if segmented is not None and segmented == (record[4] is None):
                        continue
                    held.append(record)
                    size += len(record[-1])
                    if size > HELD_BYTES or len(held) == HELD_ROWS:
                        yield _frame(held, columns)
                        held, size = [], 0
                if held:
                    yield _frame(held, columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _RECORD)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    return frame.astype({"segment": "Int32", "total": "Int64"})


def reassembled(whole: DataFrame, segments: DataFrame) -> DataFrame:
    """Records with whole blocks: continuations are joined to the record that they continue.

    Only segmented records are shuffled.  One that lacks a segment, or whose
    length is not the stated total, raises an error.
    """
    whole = whole.select("record_id", "type", "page", "payload_digest", "refers_to", "block")
    first = F.first(F.when(F.col("segment") == 1, F.struct("type", "page", "payload_digest", "refers_to")),
                    ignorenulls=True)
    # One page's segments; a page is a single value before and after.
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = segments.groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        first.alias("first"), parts.alias("parts"), F.max("total").alias("total")).withColumn(
        "block", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["block"])))
    complete = (F.col("parts")[F.size("parts") - 1]["segment"] == F.size("parts")) & (
        F.octet_length("block") == F.col("total"))
    checked = F.when(complete, F.col("block")).otherwise(F.raise_error(
        F.concat(F.lit("incomplete segments of "), F.col("record_id"))).cast("binary"))
    return whole.unionByName(joined.select("record_id", "first.*", checked.alias("block")))


def unchunked(message: bytes) -> bytes:
    """Body of an HTTP message, freed from the chunked transfer coding."""
    head, _, body = message.partition(2 * _END)
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    file, parts = io.BytesIO(body), []
    while size := int(file.readline().partition(b";")[0] or b"0", 16):
        parts.append(file.read(size))
        file.readline()
    return b"".join(parts)


def read_pages(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per page in the archives below ``path``.

    ``page`` and ``refers_to`` are page ids as text; ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) describe the full payload of responses and
    revisits.  ``payload`` is null for revisits; without ``payloads`` there is no
    such column, and the archives are read once only.  A payload that doesn't
    match its digest raises an error.
    """
    @F.pandas_udf("payload binary, n long, digest string")
    def payload(blocks: pd.Series) -> pd.DataFrame:
        bodies = blocks.map(unchunked)
        return pd.DataFrame({"payload": bodies, "n": bodies.map(len), "digest": bodies.map(_digest)})

    @F.pandas_udf("n long, digest string")
    def measured(blocks: pd.Series) -> pd.DataFrame:
        bodies = blocks.map(unchunked)
        return pd.DataFrame({"n": bodies.map(len), "digest": bodies.map(_digest)})

    records = reassembled(read_records(spark, path, segmented=False), read_records(spark, path, segmented=True)).where(
        F.col("type").isin("response", "revisit"))
    read = records.withColumn("read", (payload if payloads else measured)("block"))
    stated, response = F.expr("substring(payload_digest, 6)"), F.col("type") == "response"
    pages = read.select(
        "record_id", "page", *([F.when(response, F.col("read.payload")).alias("payload")] if payloads else []),
        F.when(response, F.col("read.n")).cast("long").alias("payload_bytes"),
        F.when(~response | (stated == F.col("read.digest")), stated).otherwise(F.raise_error(F.concat(
            F.lit("wrong digest in "), F.col("record_id"))).cast("string")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").alias("original"))
    if not payloads:
        pages = stored(pages, "pages")
    shown = ["record_id", "page", *(["payload"] if payloads else []), "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = pages.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("string"))
    lengths = responses.select(F.col("record_id").alias("original"), "payload_bytes")
    revisits = pages.where("record_type = 'revisit'").drop("payload_bytes").join(lengths, "original", "left").withColumn(
        "refers_to", F.regexp_extract("original", "^<urn:page:(.*):[A-Z2-7]{32}:1>$", 1))
    return responses.select(*shown).unionByName(revisits.select(*shown))
