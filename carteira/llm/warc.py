"""WARC archives of crawled pages, with repeated payloads stored once.

Archives are written and read as Spark files.  To remove repeated payloads, the
records' headers are shuffled by payload digest, each payload's page of smallest
id becomes the original response, and the other pages become revisit records
that name it.  New archives then hold one payload per digest, under headers
written afresh.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators.skew import hashed_slice, spread_lookup
from carteira.sources.tables import ensure_checkpoint_dir, work_dir

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
BATCH_BYTES = 8 << 20


def header_lines(fields: dict[str, Column]) -> Column:
    """One line per field that has a value; line ends inside a value become spaces."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(LINE)) for name, value in fields.items()]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def warc_record(payload: Column, record_type: Column, refers_to: Column, digest: Column, payload_bytes: Column) -> Column:
    """The text of a record up to, and without, the two line ends that close it."""
    revisit = record_type == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), payload_bytes.cast("string"), F.lit(LINE * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    page = F.col("page_id").cast("string")
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Profile": F.when(revisit, F.lit(PROFILE)),
        "Page-ID": page,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    return F.concat(F.lit(f"WARC/1.1{LINE}"), header_lines(fields), F.lit(LINE), block)


def write_archives(records: DataFrame, path: str, records_per_file: int = 5_000) -> None:
    """Write a column of records as gzip-compressed archives of at most ``records_per_file`` records."""
    writer = records.write.option("lineSep", LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
    writer.option("zlib.compress.level", "BEST_SPEED").text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of a gzip-compressed archive, split by their stated lengths."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)

    def fields() -> dict[str, str]:
        lines = iter(lambda: stream.readline().decode().rstrip(LINE), "")
        return {name: value for name, _, value in (line.partition(": ") for line in lines)}

    while first := stream.readline():
        if first.strip() != b"WARC/1.1":
            raise ValueError(f"expected the start of a record, found {first[:40]!r}")
        header = fields()
        block = stream.read(int(header["Content-Length"]))
        stream.read(len(LINE * 2))
        http, _, payload = block.partition(b"\r\n\r\n")
        if header["WARC-Type"] == "revisit":
            size, digest, payload = int(http.rpartition(b": ")[2]), header["WARC-Payload-Digest"].removeprefix("sha1:"), None
        else:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        number = [int(header[name]) if name in header else None for name in ("Page-ID", "Refers-To-Page-ID")]
        yield number[0], header.get("WARC-Target-URI"), header["WARC-Type"], number[1], size, digest, payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder; digests of stored payloads are computed, not trusted."""
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = [field.split()[0] for field in RECORD.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for content in batch["content"]:
                for record in parse_archive(content.as_py()):
                    rows.append(record if payloads else (*record[:-1], None))
                    size += 200 + len(rows[-1][-1] or b"")
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(parse, RECORD)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write one response record per page, its payload the page's HTML in UTF-8 (null: empty)."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    record = warc_record(payload, F.lit("response"), F.lit(None), F.lit(None), F.octet_length(payload))
    write_archives(pages.select(F.col("page_id").cast("long"), "url", "html").select(record.alias("record")), path)


def deduplicate_archives(spark: SparkSession, source: str, target: str, least_bytes: int = 0) -> None:
    """Rewrite archives so that each payload of at least ``least_bytes`` bytes is stored once.

    Pages of equal payload revisit the one of smallest id.  Repeated records of
    that page all stay responses, as do records without an id when no page of
    the payload has one.  Revisit records of the source join the original
    response of their digest, or stay as they are if it is not there.
    """
    ensure_checkpoint_dir(spark)
    keys = ["payload_digest", "payload_bytes"]
    records = read_archives(spark, source)
    headers = records.select(*keys, "page_id", "record_type").checkpoint()
    originals = headers.where("record_type = 'response'").groupBy(*keys).agg(F.min("page_id").alias("original"))
    resolved = spread_lookup(records, originals, keys, hashed_slice(records, "page_id"), narrow=headers)
    again = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
    kind = F.when(again, "revisit").otherwise(F.col("record_type"))
    refers = F.when(again, F.col("original")).otherwise(F.col("refers_to"))
    record = warc_record(F.col("payload").cast("string"), kind, refers, F.col("payload_digest"), F.col("payload_bytes"))
    write_archives(resolved.select(record.alias("record")), target)


def archive_and_resolve(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html), remove repeated payloads and read the result's headers.

    Archives go to two new folders under ``folder``, by default a fresh one in
    the shared checkpoint folder.  An empty table gives an empty result.
    """
    spark = pages.sparkSession
    base = folder or work_dir(spark, "warc", uuid.uuid4().hex)
    archive_pages(pages, f"{base}/crawl")
    deduplicate_archives(spark, f"{base}/crawl", f"{base}/deduplicated")
    return read_archives(spark, f"{base}/deduplicated", payloads=False).drop("payload")
