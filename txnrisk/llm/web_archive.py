"""WARC archives of pages: segmented writing, and reassembly on reading.

Records are WARC/1.1. A response is an HTTP message with chunked transfer framing; one longer than
``SEGMENT_BYTES`` goes on in continuation records. A page whose payload an earlier page has is a
revisit record without a body. Reading groups the segments of a record by its identifier, orders them by number,
checks the total length and takes the chunked framing off.

Spark's text sink and its committer write the files, so they may lie in any store and survive lost
executors: the separator between "lines" is the one between WARC records.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.storage import new_folder, small_side, stored
from txnrisk.sources.tables import read_table

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
#: Payloads under this size are always written whole.
MIN_REVISIT_BYTES = 100
#: Records in a file, so that a reader holds one file in memory.
FILE_RECORDS = 4_000
RECORD_END = "\r\n\r\n"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def to_chunks(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload in a chunked ``body``; chunk extensions and trailers are skipped.

    Raises ValueError where the framing is broken or ends early.
    """
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].partition(b";")[0], 16)
        at = line_end + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[at : at + size])
        at += size + 2


def http_payload(message: bytes) -> bytes:
    """Body of an HTTP message, with chunked framing taken off if its header names it."""
    head, _, body = message.partition(b"\r\n\r\n")
    chunked = any(
        line.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for line in head.split(b"\r\n")
    )
    return from_chunks(body) if chunked else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block


def page_records(page: dict, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page, without the end marks between records."""
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    # A line end inside a URL would end its header field.
    url = None if page["url"] is None else page["url"].replace("\r", "%0D").replace("\n", "%0A")
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": origin, "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Target-URI": url,
        "Page-ID": page["page_id"], "Payload-Length": page["payload_bytes"],
        "WARC-Payload-Digest": "sha256:" + page["payload_digest"],
    }
    if page["refers_to"] is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Profile": profile, "Refers-To-Page-ID": page["refers_to"]}, b"")
        return
    block = _HTTP_HEAD + to_chunks(page["payload"])
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": fields["WARC-Date"], "WARC-Segment-Origin-ID": origin}
        last = at + segment_bytes >= len(block)
        yield _record(fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None}, block[at : at + segment_bytes])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of every record in an archive, gzipped or not."""
    if archive.startswith(b"\x1f\x8b"):
        archive = gzip.decompress(archive)
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        head_end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = head_end + 4
        at = start + int(fields["content-length"])
        yield fields, archive[start:at]


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzipped WARC files in ``folder``.

    Null html is an empty payload. Of equal payloads of ``MIN_REVISIT_BYTES`` or more, the page with the
    smallest page_id is the response, and the others refer to it; rows that repeat this page_id are
    responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    firsts = (
        page.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few pages at a time, as each becomes a Python object.
            for at in range(0, len(batch), 256):
                records = [r for row in batch.slice(at, 256).to_pylist() for r in page_records(row)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    (
        page.join(small_side(stored(firsts, "archive-firsts")), "payload_digest", "left")
        .select("page_id", "url", "payload", "payload_bytes", "payload_digest", refers_to)
        .mapInArrow(write, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", FILE_RECORDS)
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload, payload_bytes, payload_digest) per archived page.

    A response's size and digest are those of the payload put together again; the payload is null if segments
    are missing or the framing is broken. A revisit has those of the payload it refers to.
    """
    number = lambda fields, name: int(fields[name]) if name in fields else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = [
                    {
                        "origin": f.get("warc-segment-origin-id", f.get("warc-record-id")),
                        "type": f.get("warc-type"),
                        "page_id": number(f, "page-id"),
                        "refers_to": number(f, "refers-to-page-id"),
                        "length": number(f, "payload-length"),
                        "digest": f.get("warc-payload-digest", "").removeprefix("sha256:"),
                        "segment": number(f, "warc-segment-number"),
                        "total": number(f, "warc-segment-total-length"),
                        "block": block,
                    }
                    for f, block in parse_records(content.as_py())
                ]
                yield from pa.Table.from_pylist(rows, parsed).to_batches(max_chunksize=1000)

    parsed = pa.schema(
        [("origin", pa.string()), ("type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("length", pa.int64()),
         ("digest", pa.string()), ("segment", pa.int64()), ("total", pa.int64()), ("block", pa.binary())]
    )
    records = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
        .mapInArrow(parse, "origin string, type string, page_id bigint, refers_to bigint, length bigint, digest string, segment bigint, total bigint, block binary")
    )
    records = stored(records.where("type in ('response', 'revisit', 'continuation')"), "archive-records")
    head = ["type", "page_id", "refers_to", "length", "digest"]
    whole = records.where("segment is null").select(*head, F.array("block").alias("blocks"), F.lit(True).alias("complete"))
    segmented = (
        records.where("segment is not null")
        .groupBy("origin")
        .agg(
            F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("s"),
            *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in head),
            F.max("total").alias("total"),
            F.sum(F.octet_length("block")).alias("found"),
        )
        .where("type is not null")
        .select(*head, F.col("s.block").alias("blocks"), F.coalesce(F.col("total") == F.col("found"), F.lit(False)).alias("complete"))
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, blocks, complete in zip(*(batch.column(c).to_pylist() for c in ("type", "blocks", "complete")), strict=True):
                try:
                    payloads.append(http_payload(b"".join(blocks)) if complete and kind == "response" else None)
                except ValueError:
                    payloads.append(None)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in head), pa.array(payloads, pa.binary())], names=[*head, "payload"])

    response = F.col("type") == "response"
    return (
        whole.union(segmented)
        .mapInArrow(join, "type string, page_id bigint, refers_to bigint, length bigint, digest string, payload binary")
        .select(
            "page_id", F.col("type").alias("record_type"), "refers_to", "payload",
            F.when(response, F.octet_length("payload").cast("bigint")).otherwise(F.col("length")).alias("payload_bytes"),
            F.when(response, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and describe what reading them back gives."""
    folder = new_folder(spark, "archive")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
