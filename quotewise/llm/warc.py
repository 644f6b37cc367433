"""WARC archives: writing pages and reassembling them from segments.

The writer stores each distinct payload once, as an HTTP response in chunked
transfer framing; pages with an equal payload become revisits.  Long responses
are cut into a first record and continuation records.  The reader groups these
by their origin's identifier, orders them by segment number, verifies the total
length, decodes the chunks and compares the payload with its digest.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.llm.storage import stored
from quotewise.llm.words import text_blocks
from quotewise.session import fresh_folder

#: Bytes of a response block in one record, and of one chunk of its body.
SEGMENT, CHUNK = 64 << 10, 8 << 10

#: Records in one archive file, which a single task reads.
FILE_RECORDS = 2_000

#: What a revisit has in common with the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END = b"\r\n"
_RECORDS = ("page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, "
            "origin string, segment long, total long, block binary")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the blank lines that end it."""
    lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in fields.items() if value is not None),
             b"Content-Length: %d" % len(block)]
    return _END.join(lines) + _END + _END + block


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [payload[at:at + CHUNK] for at in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; fails if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(_END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size + 2
        if body[at - 2:at] != _END:
            raise ValueError("a chunk doesn't end where its size says")
        parts.append(body[line + 2:at - 2])


def _target(url: str | None) -> str:
    return " ".join((url or "about:blank").split())


def page_records(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, refers_to_url: str | None,
                 date: str) -> Iterator[bytes]:
    """The records of one page: a response with its continuations, or a revisit."""
    payload = (html or "").encode()
    name = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": _target(url), "WARC-Page-ID": page_id,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": _target(refers_to_url),
                                "WARC-Refers-To-Date": date, "WARC-Refers-To-Page": refers_to}, head)
        return
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
             + chunked(payload))
    if len(block) <= SEGMENT:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:SEGMENT])
    for number, at in enumerate(range(SEGMENT, len(block), SEGMENT), 2):
        last = at + SEGMENT >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                       "WARC-Target-URI": _target(url), "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if last else None}, block[at:at + SEGMENT])


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an archive."""
    at = 0
    while at < len(data):
        head = data.index(_END + _END, at)
        lines = data[at:head].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("a record doesn't start where the last one ends")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        end = head + 4 + int(fields["content-length"])
        yield fields, data[head + 4:end]
        at = end + 4


def _http(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(_END + _END)
    lines = head.decode("latin-1").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, body


def response_payload(block: bytes) -> bytes:
    """The payload of a whole HTTP response block."""
    fields, body = _http(block)
    return dechunked(body) if fields.get("transfer-encoding") == "chunked" else body


def _verified(payload: bytes, digest: str) -> bytes:
    if payload_digest(payload) != digest:
        raise ValueError(f"a payload doesn't have the digest {digest}")
    return payload


def write_pages(pages: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as WARC files, dated by the time of writing.

    Files are compressed as a whole; readers that expect single compressed
    records need ``compression="none"``.
    Of pages with equal payloads the one with the largest id is the response.
    A null page counts as an empty one; rows that repeat a page repeat its
    record.  Other columns are not archived.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    digest = F.sha1(F.coalesce("html", F.lit("")))
    known = stored(pages.select("page_id", "url", digest.alias("digest")).distinct(), "page-digests")
    responses = stored(known.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("r")).select(
        "digest", F.col("r.page_id").alias("response"), F.col("r.url").alias("response_url")), "responses")
    revisits = stored(known.join(responses, "digest").filter(~F.col("page_id").eqNullSafe(F.col("response"))).select(
        F.col("page_id").alias("revisit"), F.col("digest").alias("revisited"), "response", "response_url").distinct(), "revisits")
    placed = pages.withColumn("digest", digest).join(revisits, F.col("page_id").eqNullSafe(F.col("revisit"))
                                                     & (F.col("digest") == F.col("revisited")), "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "html"):
            made = [record for row in zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "html", "response", "response_url")))
                    for record in page_records(*row, date)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])
    written = placed.select("page_id", "url", "html", "response", "response_url").mapInArrow(records, "record binary")
    # The text writer puts a row's bytes out as they are, and a separator after each one.
    written.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option(
        "compression", compression).option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of an archive folder, with their payloads.

    A revisit has the digest and length of the full payload but no payload.  A
    response whose segments are missing or too short for its total length fails,
    and so does one whose payload doesn't have its digest.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _RECORDS.split(", ")]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                data = content.as_py()
                for fields, block in parse_records(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data):
                    number = lambda name: int(fields[name]) if name in fields else None
                    row = dict.fromkeys(names) | {
                        "page_id": number("warc-page-id"), "record_type": fields["warc-type"],
                        "refers_to": number("warc-refers-to-page"),
                        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
                    if "warc-segment-number" in fields:
                        row |= {"origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]), "block": block,
                                "segment": number("warc-segment-number"), "total": number("warc-segment-total-length")}
                    elif fields["warc-type"] == "revisit":
                        row["payload_bytes"] = int(_http(block)[0]["content-length"])
                    else:
                        row["payload"] = _verified(response_payload(block), row["payload_digest"])
                        row["payload_bytes"] = len(row["payload"])
                    rows.append(row)
                yield from pa.Table.from_pylist(rows, schema).to_batches()
    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                        for name, kind in (part.split() for part in _RECORDS.split(", "))])
    records = files.mapInArrow(parse, _RECORDS)
    columns = ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for segments, total, digest in zip(*(batch.column(name).to_pylist() for name in ("segments", "total", "payload_digest"))):
                block = b"".join(segment["block"] for segment in segments)
                if [segment["segment"] for segment in segments] != list(range(1, len(segments) + 1)) or len(block) != total:
                    raise ValueError(f"segments of {len(block)} bytes don't make up a response of {total}")
                payloads.append(_verified(response_payload(block), digest))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array(["response"] * len(payloads)), pa.nulls(len(payloads), pa.int64()),
                 batch.column("payload_digest"), pa.array(map(len, payloads), pa.int64()), pa.array(payloads, pa.binary())],
                columns)
    segmented = records.filter("segment is not null").groupBy("origin").agg(
        F.max("page_id").alias("page_id"), F.max("total").alias("total"), F.max("payload_digest").alias("payload_digest"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("segments"))
    whole = segmented.select("page_id", "total", "payload_digest", "segments").mapInArrow(
        joined, "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
    return records.filter("segment is null").select(*columns).union(whole)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, read it back and describe each page's record."""
    folder = fresh_folder(spark, "warc")
    write_pages(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    pages = read_pages(spark, folder)
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
