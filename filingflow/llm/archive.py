"""A content-addressed WARC archive: each payload is stored once, under its SHA-256 digest.

The archive is two tables in one folder. ``headers`` holds the exact header of every record, ``payloads``
the bytes of every distinct payload. A record is rebuilt by joining the two on the digest, and its
payload is checked against the digest as it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages with equal payloads of fewer bytes each keep a response record of their own.
LEAST_REVISIT = 100
END = "\r\n"


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the smallest id becomes
    the response, the others revisit it. A NULL html is an empty payload, a NULL url an empty target.
    Rows that repeat an id give a record each. Other columns are not stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")
    light = records.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"))
    first = light.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("bytes") >= LEAST_REVISIT) & (F.col("page_id") != F.col("first_id"))
    light.join(first, "digest").select("digest", header(revisit, captured).alias("header")).write.parquet(f"{path}/headers")


def record_id(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def header(revisit: Column, captured: str) -> Column:
    """The header lines of a record, ended by an empty line; line breaks in a url are percent-encoded."""
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    lines = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id("page_id"),
        "WARC-Refers-To": F.when(revisit, record_id("first_id")),
        "WARC-Target-URI": target,
        "WARC-Date": F.lit(captured),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Length": F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string"),
    }
    fields = [F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *fields), F.lit(END * 2))


def field(name: str) -> Column:
    """A header field's value, NULL where the header lacks it."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(F.contains(F.col("header"), F.lit(f"{END}{name}: ")), value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, url, record_type, refers_to, digest, payload and the exact ``record``.

    ``payload`` is the full payload for revisits too; ``record`` is the record as a WARC file holds it.
    Reading fails if a payload does not have its digest.
    """
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", F.coalesce(sound, F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")).alias("payload")
    )
    page = lambda name: F.regexp_extract(field(name), "<urn:page:(.*)>", 1).try_cast("bigint")
    body = F.when(field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (
        spark.read.parquet(f"{path}/headers")
        .join(payloads, "digest")
        .select(
            page("WARC-Record-ID").alias("page_id"),
            field("WARC-Target-URI").alias("url"),
            field("WARC-Type").alias("record_type"),
            page("WARC-Refers-To").alias("refers_to"),
            "digest",
            "payload",
            F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"),
        )
    )
