"""Web archives: write captures as WARC files, read them, and assemble each
capture from its records.

A capture is written as three records: the response, the request that led to it
and metadata, tied together by ``WARC-Concurrent-To``.  Equal payloads are stored
once; further captures of one become revisits that refer to it.  The reader takes
records as they come and joins those of one capture again, whichever of them
names the other.

Spark writes and reads the files as text whose line separator is the record's
version line, so archives can be in any store that Spark reaches and no file is
ever held in memory.

Defined results: a null payload is empty; among captures with equal payloads that
with the largest id is stored in full; ids may be null or repeated; a payload may
itself hold WARC records; a record cut short is kept and marked; requests and
metadata that belong to no capture are left out."""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from privlake.llm.joins import join_groups
from privlake.session import checkpointed, new_work_dir, read_table

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = ("response", "revisit", "resource")

_END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four of base 32, which Spark counts as 0-9A-V.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(archive: str, kind: str, key: Column) -> Column:
    digits = F.md5(F.concat(F.lit(f"{archive}/{kind}/"), key.cast("string")))
    return F.regexp_replace(F.concat(F.lit("<urn:uuid:"), digits, F.lit(">")),
                            "(:.{8})(.{4})(.{4})(.{4})(.{12}>)", "$1-$2-$3-$4-$5")


def _record(kind: Column, fields: dict[str, Column], content_type: str, block: Column) -> Column:
    """A record without its last blank lines; fields without a value are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields.items()]
    return F.concat(F.lit(f"{VERSION}\r\nWARC-Type: "), kind, F.lit("\r\n"), *lines,
                    F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"),
                    F.lit(_END), block)


def write_archives(captures: DataFrame, path: str, written: datetime | None = None, least_revisit: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each row to gzip archives.
    Payloads of fewer than ``least_revisit`` bytes are always stored."""
    spark = captures.sparkSession
    work = new_work_dir(spark, "warc")
    payload = F.coalesce(F.col("html"), F.lit(""))
    (captures.select("page_id", "url", payload.alias("payload"), F.monotonically_increasing_id().alias("key"))
     .withColumn("bytes", F.octet_length("payload").cast("long")).withColumn("digest", base32_sha1(F.col("payload")))
     .write.option("compression", "zstd").parquet(f"{work}/captures"))
    rows = spark.read.parquet(f"{work}/captures")
    slim = rows.where(F.col("bytes") >= least_revisit).select("key", "digest", "page_id")
    stored = checkpointed(slim.groupBy("digest").agg(F.max(F.struct("page_id", "key")).alias("stored"), F.count("*").alias("size"))
                          .where("size > 1"))
    revisits = (join_groups(slim.drop("page_id"), stored, "digest").where("key != stored.key")
                .select("key", F.col("stored.key").alias("stored_key")))
    rows = rows.join(revisits, "key", "left")

    date = F.lit((written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    archive = work.rsplit("-", 1)[-1]
    own, revisit = _record_id(archive, "response", F.col("key")), F.col("stored_key").isNotNull()
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", " ", "%20"), "\r", "%0D"), "\n", "%0A")
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        {"WARC-Record-ID": own, **common, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
         "WARC-Refers-To": F.when(revisit, _record_id(archive, "response", F.col("stored_key"))),
         "WARC-Profile": F.when(revisit, SAME_PAYLOAD)},
        "application/http;msgtype=response", F.when(revisit, head).otherwise(F.concat(head, "payload")))
    place = F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^#]*)", 2)
    request = _record(
        F.lit("request"), {"WARC-Record-ID": _record_id(archive, "request", F.col("key")), **common, "WARC-Concurrent-To": own},
        "application/http;msgtype=request",
        F.concat(F.lit("GET "), F.coalesce(F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)), F.lit("/")),
                 F.lit(" HTTP/1.1\r\nHost: "),
                 F.coalesce(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")), F.lit(_END)))
    metadata = _record(
        F.lit("metadata"), {"WARC-Record-ID": _record_id(archive, "metadata", F.col("key")), **common, "WARC-Concurrent-To": own},
        "application/warc-fields",
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")))
    (rows.select(F.concat_ws(_END, response, request, metadata).alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


#: Columns of a record.  Digest and size are those of the whole payload, also of
#: a revisit; ``fields`` are the header lines of an HTTP message, or metadata.
RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("date", pa.string()), ("target_uri", pa.string()),
    ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("complete", pa.bool_()), ("fields", pa.map_(pa.string(), pa.string())),
    ("payload", pa.binary())])

_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def _fields(head: bytes) -> dict[str, str]:
    """Names in lower case and values of header lines; the last of a name counts."""
    return {a.decode("utf-8", "replace").strip().lower(): b.decode("utf-8", "replace").strip() for a, b in _FIELD.findall(head)}


def _missing(text: bytes) -> int:
    """How many bytes of its block a record lacks, by its stated length."""
    head, _, block = text.partition(_END.encode())
    return int(_fields(head).get("content-length") or 0) - len(block)


def _whole_records(parts: Iterator[tuple[str, bytes]], version: bytes) -> Iterator[bytes]:
    """Records without their version lines, from what lies between such lines.
    A block that itself holds one came in parts, which are put together again."""
    file, text, missing = None, bytearray(), 0
    for name, part in parts:
        if missing > 0 and name == file:
            text += version + part
            missing -= len(version) + len(part)
        else:
            if text:
                yield bytes(text)
            file, text, missing = name, bytearray(part), _missing(part)
        if missing <= 0:
            yield bytes(text)
            text = bytearray()
    if text:
        yield bytes(text)


def parse_record(text: bytes) -> dict | None:
    """The columns of a record; None if it has no header."""
    head, _, block = text.partition(_END.encode())
    fields = _fields(head)
    if "warc-type" not in fields:
        return None
    complete = _missing(text) <= 0
    payload = block = block[:int(fields.get("content-length") or 0)]
    content, inner = fields.get("content-type", ""), {}
    if content.startswith("application/http"):
        head_of_block, _, payload = block.partition(_END.encode())
        inner = _fields(head_of_block)
    elif content.startswith("application/warc-fields"):
        inner = _fields(block)
    size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
    if fields["warc-type"] == "revisit":
        size, digest = int(inner.get("content-length") or size), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {"record_id": fields.get("warc-record-id"), "record_type": fields["warc-type"], "date": fields.get("warc-date"),
            "target_uri": fields.get("warc-target-uri"),
            "concurrent_to": [x.decode() for x in re.findall(rb"(?im)^warc-concurrent-to:[ \t]*(\S+)", head)],
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "complete": complete, "fields": list(inner.items()), "payload": payload}


def read_records(spark: SparkSession, path: str, version: str = VERSION, payloads: bool = True) -> DataFrame:
    """All records of gzip archives, each file read by one task from start to
    end.  Without ``payloads`` their bytes are counted and hashed but not kept."""
    line = f"{version}\r\n"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((name.as_py(), text.as_py()) for batch in batches for name, text in zip(*batch.columns))
        rows, size = [], 0
        for record in filter(None, map(parse_record, _whole_records(parts, line.encode()))):
            if not payloads:
                record["payload"] = None
            rows.append(record)
            size += len(record["payload"] or b"") + 500
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(rows, RECORD)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    texts = spark.read.option("lineSep", line).text(path)
    return texts.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(parse, from_arrow_schema(RECORD))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response, revisit or resource: its own columns, its
    ``request`` and its ``metadata`` records, found through concurrent-to ids in
    either direction.  The records are read several times."""
    captures = records.where(F.col("record_type").isin(*CAPTURES))
    others = records.where(F.col("record_type").isin("request", "metadata"))
    part = F.struct("record_id", "record_type", "date", "fields", "payload")
    naming = others.select(F.explode("concurrent_to").alias("capture_id"), part.alias("part"))
    named = captures.select(F.explode("concurrent_to").alias("other_id"), F.col("record_id").alias("capture_id"))
    named = others.join(named, F.col("record_id") == F.col("other_id")).select("capture_id", part.alias("part"))
    kind, by_id = F.col("part.record_type"), lambda a, b: (F.when(a["record_id"] < b["record_id"], -1)
                                                           .when(a["record_id"] > b["record_id"], 1).otherwise(0))
    parts = (naming.unionAll(named).groupBy("capture_id")
             .agg(F.min_by("part", F.when(kind == "request", F.col("part.record_id"))).alias("request"),
                  F.array_sort(F.collect_list(F.when(kind == "metadata", F.col("part"))), by_id).alias("metadata")))
    return captures.join(parts, F.col("record_id") == F.col("capture_id"), "left").drop("capture_id")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Captures with their ``page_id`` and, for revisits, that of the capture
    that holds the payload as ``refers_to``."""
    sizes = captures.where("refers_to is not null").groupBy("refers_to").agg(F.count("*").alias("size"))
    stored = checkpointed(sizes.join(captures.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("stored_page")),
                                     "refers_to", "left"))
    known = join_groups(captures.where("refers_to is not null"), stored, "refers_to")
    first = captures.where("refers_to is null").withColumn("stored_page", F.lit(None).cast("long"))
    return (known.drop("size").unionByName(first)
            .withColumn("refers_to", F.col("stored_page")).drop("stored_page"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and report how each is stored."""
    path = new_work_dir(spark, "archives") + "/warc"
    write_archives(read_table(spark, root, "pages"), path)
    page_id = F.get(F.col("metadata.fields"), F.lit(0))["page-id"].cast("long")
    captures = checkpointed(assemble_captures(checkpointed(read_records(spark, path, payloads=False)))
                            .select("record_id", page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                    "refers_to"))
    return resolve_revisits(captures).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
