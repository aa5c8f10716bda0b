"""Web archives: a writer that stores equal payloads once, and a reader
that salvages damaged files.

Archives are written as gzip files with one member per record; the reader
also takes members of many records and plain files.  It checks each member
and record (compression checksum, version line, length, end marker, block
digest).  Where a check fails it searches for the next member or version line
that holds a valid record, inside unpacked content too, goes on from there,
and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labourlens.llm.common import shared_folder, written

GZIP_START = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_ID = "urn:row:"
STEP = 1 << 16


def digest(data: bytes) -> str:
    """SHA-1 as upper-case base32."""
    return b32encode(sha1(data).digest()).decode()


def archive_record(kind: str, record_id: str, url: str | None, payload_digest: str, payload_length: int,
                   payload: bytes, refers_to: str | None, captured: str) -> bytes:
    """One uncompressed record with an HTTP response block; a revisit carries the headers alone."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_length}"
             "\r\n\r\n").encode() + payload
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": captured,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{payload_digest}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit_bytes: int = 0, roll_bytes: int = 32 << 20) -> DataFrame:
    """Write a record per page to ``folder`` and return the files written: ``file``, ``records``.

    Of equal payloads of at least ``least_revisit_bytes`` bytes the one with
    the smallest id becomes a response record and the others revisit it.  A
    null payload is empty.  Rows without an id are responses under an id of
    their content, unless an equal payload has one to revisit.  Files are
    named by partition and renamed into place when whole, so a repeated task
    replaces its own files; the folder's file system may be any that
    executors reach.
    """
    captured = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root)
        context = TaskContext.get()
        names, counts = [], []
        file = None

        def finish() -> None:
            file.close()
            system.move(f"{root}/{names[-1]}.{context.taskAttemptId()}.part", f"{root}/{names[-1]}")

        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if file is None or size >= roll_bytes:
                    if file is not None:
                        finish()
                    names.append(f"pages-{context.partitionId():05d}-{len(names):04d}.warc.gz")
                    counts.append(0)
                    size = 0
                    file = system.open_output_stream(f"{root}/{names[-1]}.{context.taskAttemptId()}.part", compression=None)
                payload = row["payload"]
                own = digest(payload)
                first = row["first_id"]
                revisit = first is not None and first != row["id"]
                kind = "revisit" if revisit else "response"
                record = archive_record(kind, RECORD_ID + (own if row["id"] is None else str(row["id"])), row["url"], own,
                                        len(payload), b"" if revisit else payload,
                                        RECORD_ID + str(first) if revisit else None, captured)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                file.write(member)
                counts[-1] += 1
                size += len(member)
        if file is not None:
            finish()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())], ["file", "records"])

    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")) \
        .withColumn("sha", F.sha1("payload"))
    firsts = rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy(F.col("sha").alias("first_sha")) \
        .agg(F.min("id").alias("first_id"))
    linked = rows.join(firsts, rows["sha"] == firsts["first_sha"], "left").select("id", "url", "payload", "first_id")
    return written(linked.mapInArrow(store, "file string, records long"), "archive-files")


def parse_record(data: bytes, start: int) -> tuple[dict, int] | str:
    """The record at ``start`` and its end, or why there is none."""
    version = VERSION_LINE.match(data, start)
    if not version:
        return "no version line"
    headers_end = data.find(b"\r\n\r\n", version.end())
    if headers_end < 0:
        return "headers not ended"
    headers = {}
    for line in data[version.end():headers_end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdigit():
        return "no length"
    begin = headers_end + 4
    end = begin + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "length does not meet the record's end"
    block = data[begin:end]
    claimed = headers.get("warc-block-digest", "")
    if claimed.startswith("sha1:") and claimed != f"sha1:{digest(block)}":
        return "block digest differs"
    return {"headers": headers, "block": block}, end + 4


class Gap(str):
    """Why bytes are quarantined, and their range in a member's unpacked content if only a part of it is."""

    inner: tuple[int, int] | None = None


def read_member(data: memoryview, start: int) -> tuple[bytes, int, str]:
    """Content and end of the gzip member at ``start``, and why it can't be read further, if so."""
    unpacker = before = zlib.decompressobj(31)
    parts, at = [], start
    try:
        while not unpacker.eof:
            if at >= len(data):
                return b"".join(parts), at, "member cut off"
            before = unpacker.copy() if parts else zlib.decompressobj(31)
            parts.append(unpacker.decompress(data[at:at + STEP]))
            at += STEP
    except zlib.error:
        # The failed call returned nothing: take what comes before the damage byte by byte.
        with suppress(zlib.error):
            for i in range(at, min(at + STEP, len(data))):
                parts.append(before.decompress(data[i:i + 1]))
        return b"".join(parts), at, "damaged member"
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), ""


def unpacked_records(content: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """Every valid record and every gap of a member's content, in order."""
    at, gap, reason = 0, None, ""
    while at < len(content):
        found = parse_record(content, at)
        if isinstance(found, str):
            gap, reason = (at, found) if gap is None else (gap, reason)
            line = VERSION_LINE.search(content, at + 1)
            at = line.start() if line else len(content)
            continue
        if gap is not None:
            yield gap, at, reason
            gap = None
        yield at, found[1], found[0]
        at = found[1]
    if gap is not None:
        yield gap, len(content), reason


def member_records(content: bytes, failed: str) -> list[dict | Gap]:
    """Records and gaps of a member, each with its ``inner`` range.

    Of a member that ``failed`` only records that their digest proves are
    taken, and not the last one, which the damage may have reached.
    """
    found = list(unpacked_records(content))
    if failed:
        proven = [x for x in found if isinstance(x[2], dict)][:-1]
        proven = [x for x in proven if x[2]["headers"].get("warc-block-digest", "").startswith("sha1:")]
        ends = [0, *(end for _, end, _ in proven)]
        starts = [*(start for start, _, _ in proven), max(len(content), ends[-1] + 1)]
        gaps = [(end, start, failed) for end, start in zip(ends, starts) if end < start]
        found = sorted(proven + gaps, key=lambda x: x[0])
    rows: list[dict | Gap] = []
    for start, end, what in found:
        if isinstance(what, str):
            rows.append(Gap(what))
            rows[-1].inner = start, end
        else:
            rows.append(what | {"inner": (start, end)})
    return rows


def next_start(data: bytes, start: int) -> int:
    """Where the next gzip member or version line may begin, or the end."""
    member = data.find(GZIP_START, start)
    line = VERSION_LINE.search(data, start)
    return min(member if member >= 0 else len(data), line.start() if line else len(data))


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """Every valid record and every gap of an archive, in order.

    Yields (start, end, record), or (start, end, reason) for a gap.  What
    comes out of a gzip member has the range of the whole member, and in
    ``inner`` its own range in the unpacked content.
    """
    view, at, gap, reason = memoryview(data), 0, None, ""
    while at < len(data):
        if data.startswith(GZIP_START, at):
            content, end, failed = read_member(view, at)
            found = member_records(content, failed)
            if failed:
                end = next_start(data, at + 1)
        else:
            record = parse_record(data, at)
            found, end = ([Gap(record)], at) if isinstance(record, str) else ([record[0]], record[1])
            failed = ""
        if found and all(isinstance(x, str) for x in found):
            gap, reason = (at, failed or str(found[0])) if gap is None else (gap, reason)
            at = next_start(data, at + 1)
            continue
        if gap is not None:
            yield gap, at, reason
            gap = None
        for item in found:
            yield at, end, item
        at = end
    if gap is not None:
        yield gap, len(data), reason


def record_fields(record: dict) -> dict:
    """Columns of a record; payload and its full length come from the HTTP block."""
    headers, block = record["headers"], record["block"]
    payload, length = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
        length = int(told[1]) if told else len(payload)
    return {"record_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id", "").strip("<>"),
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or digest(payload),
            "payload_length": length, "payload": payload}


ARCHIVE_ROWS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("inner_start", T.LongType()), T.StructField("inner_end", T.LongType()),
    T.StructField("gap_reason", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload_length", T.LongType()), T.StructField("payload", T.BinaryType())])


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records and gaps of the archives in ``folder``.

    A gap has ``gap_reason`` set and the byte range ``start`` to ``end``; a
    record has it null.  For parts of a gzip member that is the member's
    range, and ``inner_start`` to ``inner_end`` is theirs in its unpacked content.  An empty file has no rows.  ``with_payload=False``
    leaves the payloads out.
    """
    arrow = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    kinds = pa.schema([(f.name, arrow[f.dataType.simpleString()]) for f in ARCHIVE_ROWS])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for start, end, found in salvage(content.as_py()):
                    fields = {"gap_reason": str(found)} if isinstance(found, str) else record_fields(found)
                    inner = getattr(found, "inner", None) if isinstance(found, str) else found.get("inner")
                    fields["inner_start"], fields["inner_end"] = inner or (None, None)
                    if not with_payload:
                        fields.pop("payload", None)
                    rows.append({"file": path, "start": start, "end": end} | fields)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder) \
        .select("path", "content").mapInArrow(parse, ARCHIVE_ROWS)


def archive_round_trip(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive ``pages`` in a new shared folder and return the records read back.

    Adds ``row_id`` and ``first_id``, the ids of the page and of the page it
    revisits, in the type of ``id_col``.  An empty table gives no records.
    """
    spark, kind = pages.sparkSession, pages.schema[id_col].dataType
    folder = shared_folder(spark, "archives")
    if write_archives(pages, folder, id_col, url_col, html_col).isEmpty():
        return spark.createDataFrame([], T.StructType([*ARCHIVE_ROWS, T.StructField("row_id", kind), T.StructField("first_id", kind)]))
    back = read_archives(spark, folder, with_payload=False).where("gap_reason IS NULL")
    number = len(RECORD_ID) + 1
    return back.withColumn("row_id", F.expr(f"try_cast(substr(record_id, {number}) AS {kind.simpleString()})")) \
        .withColumn("first_id", F.expr(f"try_cast(substr(refers_to, {number}) AS {kind.simpleString()})"))
