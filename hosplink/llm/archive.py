"""A content-addressed archive of WARC records.

``payloads`` holds every payload once, under the SHA-256 of its bytes; ``records`` holds each
record's exact header block and the digest of its payload. The original records come back by
joining the two. Reading checks every payload against its digest and stops on a damaged one.

Where several pages have the same payload, the record with the smallest id is a ``response`` and the
others are ``revisit`` records that refer to it; revisits share the stored payload.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder
from .tables import read

CRLF = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: F.Column) -> F.Column:
    """The SHA-1 of ``data`` in the upper-case base32 that WARC digests use."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uri(key: F.Column) -> F.Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", date: datetime | None = None
) -> None:
    """Write one WARC record per row of ``pages`` to the new archive in ``folder``.

    A NULL body is an empty payload; a NULL url leaves its header out. Line ends inside a url
    become spaces, so that it cannot add headers. Keys must differ from row to row. All records
    carry ``date``, when the pages were captured, by default the time of the call.
    """
    captured = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(key).cast("long").alias("id"),
        F.regexp_replace(F.col(url), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(body).cast("binary"), F.lit(b"")).alias("payload"),
    )
    described = rows.select(
        "id", "url", F.sha2("payload", 256).alias("digest"), sha1_base32(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("size"),
    )
    first = described.groupBy("digest").agg(F.min("id").alias("first"))
    revisit = F.col("id") != F.col("first")
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _uri(F.col("id"))),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _uri(F.col("first")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit(CRLF),
    )
    records = described.join(first, "digest").select("id", F.encode(header, "UTF-8").alias("header"), "digest")
    records.write.parquet(f"{folder}/records")
    stored = first.select(F.col("first").alias("id"), "digest")
    rows.select("id", "payload").join(stored, "id").select("digest", "payload").write.parquet(f"{folder}/payloads")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``digest, payload, payload_bytes, payload_digest`` of the stored payloads, each checked."""
    stored = spark.read.parquet(f"{folder}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    return stored.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(damaged.cast("string")).alias("digest"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its fields, its full payload and its original bytes (``record``).

    A revisit's ``payload`` is the one it refers to; its own bytes hold the header alone.
    """
    text = F.decode("header", "UTF-8")
    field = lambda name, what: F.regexp_extract(text, rf"(?md)^{name}: {what}\r$", 1)
    records = spark.read.parquet(f"{folder}/records")
    fields = records.select(
        "digest", "header",
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("long").alias("id"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long").alias("refers_to"),
        F.nullif(field("WARC-Target-URI", r"(.*)"), F.lit("")).alias("url"),
    )
    own = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return fields.join(read_payloads(spark, folder), "digest").select(
        "id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload",
        F.concat("header", own, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, read the archive back and describe each page's record."""
    folder = fresh_folder(spark, "archive")
    write_archive(read(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
