"""Content-addressed web archive: payloads stored once, record headers kept apart.

An archive is a folder with two Parquet tables.  ``payloads`` has the bytes
of every distinct payload under its SHA-256; ``records`` has the exact header
of every WARC record with the digest of its payload.  Reading joins the two
again and verifies each stored payload against its digest.

Of pages with equal payloads of at least ``min_revisit`` bytes, the one with
the smallest id is a response and the others are revisits of it, which is
how WARC files record unchanged pages.  Shorter payloads are always
responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"


def _line(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def _header(captured_at: str) -> Column:
    revisit = F.col("refers_to").isNotNull()

    def name(page_id: str) -> Column:
        return F.format_string("<urn:page:%d>", F.col(page_id))

    return F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", name("page_id")),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        _line("WARC-Refers-To", name("refers_to")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(_END),
    )


def write_archive(pages: DataFrame, folder: str, captured_at: str, min_revisit: int = 100) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in the new folder ``folder``.

    A null html is an empty payload, a null url leaves its header line out.
    Page ids must be present; of repeated ids each row becomes a record.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    sized = rows.select("page_id", "url", "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    first = (
        sized.where(F.col("payload_bytes") >= min_revisit)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"))
    )
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    records = sized.join(first, "digest", "left").withColumn("refers_to", refers_to)
    records.select("digest", _header(captured_at).alias("header")).write.parquet(f"{folder}/records")
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: the fields of its header, its full payload and its exact bytes.

    ``record`` is the record as a WARC file holds it; a revisit has no block
    of its own, but ``payload`` has the bytes that it refers to.  A payload
    that does not match its digest, or is missing, fails the read.
    """
    records = spark.read.schema("digest string, header string").parquet(f"{folder}/records")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    stored = payloads.select(
        F.col("digest").alias("stored"),
        F.sha2("payload", 256).alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload",
    )
    wrong = F.raise_error(F.concat(F.lit("payload missing or damaged: "), "digest"))
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (
        records.join(stored, F.col("digest") == F.col("stored"), "left")
        .select(
            _field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint").alias("page_id"),
            _field("WARC-Target-URI", r"([^\r]*)").alias("url"),
            _field("WARC-Type", r"(\w+)").alias("record_type"),
            _field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint").alias("refers_to"),
            F.when(F.col("digest") == F.col("payload_digest"), F.col("digest")).otherwise(wrong).alias("payload_digest"),
            "payload_bytes",
            "payload",
            "header",
        )
        .withColumn("record", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")))
        .drop("header")
    )
