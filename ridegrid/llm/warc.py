"""Deduplicated WARC archives with revisit records.

Of pages with equal payloads only one response record holds the payload; the
others become revisit records that refer to it. Only headers (digest, size and
page id) are shuffled to find them. Archives are written by Spark's text
writer, whose line separator is the two line ends that close a WARC record,
and read back record by record with the lengths that the headers state.

Pages without html get an empty payload. Pages without an id are always
responses. Repeated rows each get a record of their own.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.lineage import kept

#: Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000

_RECORD = "<urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SCHEMA = "page_id long, record_type string, refers_to long, url string, stated_digest string, payload binary"


def payload_headers(pages: DataFrame) -> DataFrame:
    """Page id, payload size in bytes and hex SHA-1 of every page's html."""
    html = F.coalesce("html", F.lit(""))
    return pages.select("page_id", F.octet_length(html).cast("long").alias("payload_bytes"), F.sha1(html.cast("binary")).alias("payload_digest"))


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Headers of the pages that revisit another, with refers_to: the largest page id with the same payload."""
    long = headers.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull())
    same = ["payload_digest", "payload_bytes"]
    kept = long.groupBy(*same).agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    repeated = kept.where("least < refers_to").drop("least")
    return long.join(repeated, same).where("page_id < refers_to").select("page_id", *same, "refers_to").distinct()


def record_text(url: Column, page_id: Column, digest: Column, refers_to: Column, html: Column) -> Column:
    """One WARC record as text, without the two line ends that close it."""
    revisit = refers_to.isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(html))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    ident = lambda c: F.concat(F.lit(_RECORD), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", ident(page_id)),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(url.isNull(), "").otherwise(line("WARC-Target-URI", F.regexp_replace(url, r"[\x00-\x20\x7f]", "%20"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisit, F.concat(line("WARC-Refers-To", ident(refers_to)), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES, records_per_file: int = 20_000) -> None:
    """Write one record for each page as compressed WARC files in a new folder."""
    html = F.coalesce("html", F.lit(""))
    digest = F.sha1(html.cast("binary"))
    revisits = resolve_revisits(payload_headers(pages), min_bytes).withColumnRenamed("page_id", "revisit_id")
    same = (F.col("page_id") == F.col("revisit_id")) & (digest == F.col("payload_digest"))
    rows = pages.select("page_id", "url", "html").join(revisits, same, "left")
    records = rows.select(record_text(F.col("url"), F.col("page_id"), digest, F.col("refers_to"), html).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Fields of each record: page id, type, referred page id, address, stated digest, payload."""
    number = lambda x: int(x[len(_RECORD) : -1]) if x and x[len(_RECORD) : -1] else None
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := stream.readline().decode("utf-8").rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        payload = block.partition(b"\r\n\r\n")[2]
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield number(fields["warc-record-id"]), fields["warc-type"], number(fields.get("warc-refers-to")), fields.get("warc-target-uri"), digest, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of compressed WARC files; a revisit record has an empty payload."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        names = ["page_id", "record_type", "refers_to", "url", "stated_digest", "payload"]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for row in parse_archive(stream):
                        rows.append(row)
                        size += len(row[-1])
                        if size > 4 << 20 or len(rows) >= 5000:
                            yield pack(rows)
                            rows, size = [], 0
                if rows:
                    yield pack(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(records, _SCHEMA)


def resolved_payloads(records: DataFrame) -> DataFrame:
    """Size and digest of the full payload of each record, for revisits those of the response they refer to."""
    sizes = kept(records.select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")))
    responses = sizes.where("record_type = 'response' and page_id is not null").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest")
    )
    own = sizes.where("record_type = 'response'")
    referred = sizes.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(responses.dropDuplicates(["refers_to"]), "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return own.select(columns).unionByName(referred.withColumnsRenamed({"full_bytes": "payload_bytes", "full_digest": "payload_digest"}).select(columns))
