"""Web archives (WARC): pages written as records, and read back by segment reassembly.

A page becomes the HTTP response that a crawler would have stored, its body in chunked
transfer framing. Responses longer than a segment go on in continuation records, so a
reader never holds more than a segment of a record that it skips. A page whose payload
an earlier page has already becomes a short revisit record that refers to it.

Reading groups the continuation records by their origin, orders them by segment number,
verifies the total length, and takes the payload out of its chunks. Spark's text source
does all file work: records end with two line breaks, which is its line separator here,
so archives can lie wherever Spark can read and write. A file is compressed as a whole;
archives of compressed records are read as well.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.operators.common import broadcast_if_small
from storelift.session import ensure_checkpoint_dir, scratch_dir, ship_package
from storelift.tables import read_table

RECORD_END = b"\r\n\r\n"
SEGMENT_BYTES, CHUNK_BYTES = 32 << 10, 8 << 10
YIELD_BYTES = 8 << 20
# A payload that more than one page in so many has is common; there are fewer such payloads than this.
COMMON_SHARE = 10_000

RAW_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, http boolean, "
    "origin string, segment int, total_length long, block binary, problem string"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, "
    "payload_digest string, problem string"
)


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_name(page: object, digest: str) -> str:
    """The record id of a page: equal only for rows with the same page id and payload."""
    return f"urn:record:{'' if page is None else quote(str(page), safe='')}:{digest}"


def page_of_record(name: str):
    """The page id, as text, in a column of record ids; null if the page had none."""
    return F.nullif(F.url_decode(F.split_part(name, F.lit(":"), F.lit(3))), F.lit(""))


def http_response(payload: bytes) -> bytes:
    """An HTTP response whose body is sent in chunks."""
    chunks = (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + body + b"0\r\n\r\n"


def archive_record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the two line breaks that end it; fields without a value are left out."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page: object, uri: str | None, payload: bytes, digest: str, first: object, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit of page ``first`` if there is one, else a response in as many segments as it takes."""
    name = record_name(page, digest)
    common = {"WARC-Date": date, "WARC-Target-URI": None if uri is None else quote(uri, safe="%/:?#[]@!$&'()*+,;=~"),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if first is not None:
        header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield archive_record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Refers-To": f"<{record_name(first, digest)}>",
                              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common}, header)
        return
    message = http_response(payload)
    segments = -(-len(message) // SEGMENT_BYTES)
    if segments == 1:
        yield archive_record({"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", **common}, message)
        return
    for number in range(1, segments + 1):
        own = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>"} if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Segment-Origin-ID": f"<{name}>"}
        total = len(message) if number == segments else None
        yield archive_record({**own, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total, **common},
                             message[(number - 1) * SEGMENT_BYTES:number * SEGMENT_BYTES])


def with_first_copy(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``first_id``, the smallest id of the pages with the same payload (null if there is no other page).

    Common payloads are looked up in a short list that every task has, so that no
    task receives all their pages; only the others are joined by their digest.
    """
    keyed = pages.withColumn("digest", F.sha1("payload"))
    copies = keyed.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").checkpoint()
    limit = (copies.agg(F.sum("copies")).first()[0] or 0) // COMMON_SHARE
    common = copies.where(F.col("copies") > limit).select("digest", F.col("first_id").alias("common_id"))
    rare = copies.where(F.col("copies") <= limit).select(F.col("digest").alias("rare_digest"), F.col("first_id").alias("rare_id"))
    found = keyed.join(F.broadcast(common), "digest", "left")
    own_key = F.when(F.col("common_id").isNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("id").cast("string")))
    found = found.withColumn("rare_digest", own_key).join(broadcast_if_small(rare), "rare_digest", "left")
    return found.select(*pages.columns, "digest", F.coalesce("common_id", "rare_id").alias("first_id"))


def write_archives(pages: DataFrame, path: str, crawled_at: dt.datetime) -> None:
    """Write the pages (id, uri, payload) as compressed archives, one for each partition, to a new folder.

    Of pages with equal payloads the one with the smallest id is a response, the
    others are revisits of it. Null payloads are empty ones. A null id comes last,
    and such pages are responses where no page of their payload has an id. Rows that
    repeat both id and payload are written each time, under one record id.
    """
    spark = pages.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    date = crawled_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, size = [], 0
            for row in range(batch.num_rows):
                page, uri, payload, digest, first = (batch.column(x)[row].as_py() for x in ("id", "uri", "payload", "digest", "first_id"))
                for record in page_records(page, uri, payload, base32_digest(bytes.fromhex(digest)), None if first == page else first, date):
                    records.append(record)
                    size += len(record)
                if size >= YIELD_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])
                    records, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    pages = pages.select("id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    records = with_first_copy(pages).select("id", "uri", "payload", "digest", "first_id").mapInArrow(write, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END.decode()).text(path, compression="gzip")


def header_fields(lines: bytes) -> dict[str, str]:
    """Header lines ``Name: value`` by their names in lower case."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def split_records(parts: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str] | None, bytes, bool]]:
    """Put files that were split at every pair of line breaks together again, record by record.

    Takes (file, part) in order. Yields the header fields, the block, and whether it
    is whole; the fields are None for a stretch that is no record.
    """
    current, fields, held, missing, lost = None, None, [], 0, False
    for file, part in parts:
        if file != current:
            if fields is not None:
                yield fields, RECORD_END.join(held), False
            current, fields, lost = file, None, False
        while part is not None:
            if fields is None:
                part = part.lstrip(b"\r\n")
                if part.startswith(b"WARC/"):
                    fields, held, lost = header_fields(part), [], False
                    length = fields.get("content-length", "")
                    missing = (int(length) if length.isdigit() else 0) + len(RECORD_END)
                elif part and not lost:
                    lost = True
                    yield None, b"", False
                part = None
                continue
            held.append(part)
            missing -= len(RECORD_END) + len(part)
            part = None
            if missing <= 0:
                block = RECORD_END.join(held)
                if missing < 0:
                    # The block ends with line breaks itself, so the last part goes on with the next record.
                    block, part = block[:missing], block[missing:][len(RECORD_END):]
                yield fields, block, True
                fields = None
    if fields is not None:
        yield fields, RECORD_END.join(held), False


def body_of_response(message: bytes) -> tuple[dict[str, str], bytes, str | None]:
    """Header fields and body of an HTTP message, the body taken out of its chunks, and what is wrong with it."""
    head, _, body = message.partition(RECORD_END)
    fields = header_fields(head)
    if "chunked" not in fields.get("transfer-encoding", "").lower():
        return fields, body, None
    chunks, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        try:
            size = int(body[at:line_end].split(b";")[0], 16) if line_end >= 0 else -1
        except ValueError:
            size = -1
        at = line_end + 2
        if size < 0 or at + size > len(body):
            return fields, b"".join(chunks), "broken chunk"
        if size == 0:
            return fields, b"".join(chunks), None
        chunks.append(body[at:at + size])
        at += size + 2


def parse_archives(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """The raw records of all archives, either those that are segments or all others."""

    def unbracketed(value: str | None) -> str | None:
        return value.strip("<>") if value is not None else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                            ("payload_digest", pa.string()), ("http", pa.bool_()), ("origin", pa.string()), ("segment", pa.int32()),
                            ("total_length", pa.int64()), ("block", pa.binary()), ("problem", pa.string())])
        parts = ((file, part) for batch in batches for file, part in zip(batch.column("file").to_pylist(), batch.column("part").to_pylist()))
        rows, size = [], 0
        for fields, block, whole in split_records(parts):
            fields = fields or {}
            segment = fields.get("warc-segment-number")
            if (segment is not None) != segmented:
                continue
            name, total = unbracketed(fields.get("warc-record-id")), fields.get("warc-segment-total-length")
            rows.append({
                "record_id": name, "record_type": fields.get("warc-type"),
                "target_uri": fields.get("warc-target-uri"), "refers_to": unbracketed(fields.get("warc-refers-to")),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "http": fields.get("content-type", "").startswith("application/http"),
                "origin": unbracketed(fields.get("warc-segment-origin-id")) or name, "segment": None if segment is None else int(segment),
                "total_length": None if total is None else int(total), "block": block,
                "problem": None if whole else "truncated record" if name else "no record",
            })
            size += len(block)
            if size >= YIELD_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Only compressed files are read, as Spark would cut large plain ones inside a record.
    parts = spark.read.option("lineSep", RECORD_END.decode()).text(path, pathGlobFilter="*.gz", recursiveFileLookup=True)
    return parts.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("part")).mapInArrow(parse, RAW_SCHEMA)


def reassemble(segments: DataFrame) -> DataFrame:
    """Put segmented records together: one row for each, with its blocks in order.

    A record that was written several times under one id comes back as often. Its
    copies are merged segment by segment first, so they don't gather in one task.
    """
    about = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "http"]
    merged = segments.groupBy("origin", "segment").agg(
        F.first(F.struct(*about, "total_length", "block", "problem")).alias("piece"), F.count("*").alias("times"))
    whole = merged.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("segment", "piece.block"))).alias("pieces"),
        F.max("piece.total_length").alias("total_length"), F.max("piece.problem").alias("problem"), F.max("times").alias("times"),
        F.max(F.when(F.col("segment") == 1, F.struct(*[F.col(f"piece.{x}") for x in about]))).alias("about"))
    pieces = F.col("pieces")
    length = F.aggregate(pieces, F.lit(0).cast("long"), lambda n, x: n + F.octet_length(x["block"]))
    complete = (pieces[F.size(pieces) - 1]["segment"] == F.size(pieces)) & F.col("about").isNotNull() & (length == F.col("total_length"))
    problem = F.when(~F.coalesce(complete, F.lit(False)), F.lit("missing segments"))
    return whole.select(
        F.coalesce("about.record_id", "origin").alias("record_id"), *[F.col(f"about.{x}") for x in about[1:]],
        F.transform(pieces, lambda x: x["block"]).alias("blocks"), F.coalesce("problem", problem).alias("problem"),
        F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))).alias("copy")).drop("copy")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of the compressed archives below a folder, segmented ones put together.

    Returns record_id, record_type, target_uri, refers_to, payload, payload_bytes,
    payload_digest (SHA-1 in base32) and problem. The payload of an HTTP response is
    its body without chunk framing; a revisit has none, and its size and digest are
    those that it states. ``problem`` is null for a sound record, and tells else what is
    wrong: a truncated record, missing segments, a broken chunk, another digest than
    stated, or data that is no record. Records are returned in spite of it.
    """
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, sizes, digests, problems = [], [], [], []
            for row in range(batch.num_rows):
                kind, http, stated, problem = (batch.column(x)[row].as_py() for x in ("record_type", "http", "payload_digest", "problem"))
                payload = b"".join(batch.column("blocks")[row].as_py())
                fields = {}
                if http:
                    fields, payload, broken = body_of_response(payload)
                    problem = problem or broken
                if kind == "revisit":
                    length = fields.get("content-length", "")
                    payload, size, digest = None, int(length) if length.isdigit() else None, stated
                else:
                    size, digest = len(payload), base32_digest(hashlib.sha1(payload).digest())
                    problem = problem or ("wrong digest" if stated not in (None, digest) else None)
                for column, value in zip((payloads, sizes, digests, problems), (payload, size, digest, problem)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("record_id", "record_type", "target_uri", "refers_to")), pa.array(payloads, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(problems, pa.string())],
                names=["record_id", "record_type", "target_uri", "refers_to", "payload", "payload_bytes", "payload_digest", "problem"])

    columns = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "http", "blocks", "problem"]
    whole = parse_archives(spark, path, segmented=False).withColumn("blocks", F.array("block")).select(columns)
    joined = reassemble(parse_archives(spark, path, segmented=True)).select(columns)
    return whole.unionByName(joined).mapInArrow(decode, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared scratch folder and tell how each reads back."""
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    path = f"{scratch_dir(spark, 'archives')}/pages"
    write_archives(pages, path, dt.datetime.now(dt.timezone.utc))
    records = read_archives(spark, path)
    return records.select(
        page_of_record("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of_record("refers_to").cast("long").alias("refers_to"), "problem")
