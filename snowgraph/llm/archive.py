"""Content-addressed web archive: payload bytes once, exact record headers apart.

An archive is two tables.  ``payloads`` holds every distinct payload once under its
SHA-256 digest; ``headers`` holds one exact WARC header per captured page and the digest
of its payload.  Joining them on the digest gives back the original records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowgraph.llm.common import read_table, save

# Payloads from this size on are stored as a revisit of an equal payload.
REVISIT_BYTES = 1000
CAPTURED = "2024-01-01T00:00:00Z"


@dataclass(frozen=True)
class Archive:
    """``headers``: (digest, header); ``payloads``: (digest, payload)."""

    headers: DataFrame
    payloads: DataFrame


def write_archive(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html",
                  revisit_bytes: int = REVISIT_BYTES, captured: str = CAPTURED) -> Archive:
    """Archive every row of ``pages`` as one WARC record.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest key is the response and the others revisit it; smaller payloads are always
    responses.  A null body is an empty payload and a null url an empty target.  Rows
    that repeat both key and payload are equal records; a null key counts as the
    smallest.  An empty table gives an empty archive.  Other columns are ignored.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    facts = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                         F.length(payload).alias("size"), F.sha1(payload).alias("sha1"),
                         F.unhex(F.sha2(payload, 256)).alias("digest"))
    copies = save(facts.groupBy("digest").agg(F.max("key").alias("newest"),
                                              F.count("*").alias("copies"))
                  .where("copies > 1"), "archive_copies")

    revisit = ((F.col("size") >= revisit_bytes) & F.col("copies").isNotNull()
               & ~F.col("key").eqNullSafe(F.col("newest")))
    headers = facts.join(copies, "digest", "left").select(
        "digest", _header(revisit, captured).alias("header"))

    bodies = pages.select(F.unhex(F.sha2(payload, 256)).alias("digest"),
                          payload.alias("payload"))
    payloads = (bodies.join(copies, "digest", "left_anti")
                .unionByName(bodies.join(copies, "digest", "left_semi")
                             .dropDuplicates(["digest"])))
    return Archive(save(headers, "archive_headers"), save(payloads, "archive_payloads"))


def _header(revisit: Column, captured: str) -> Column:
    """The record's header text, ending in the empty line before the payload."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda key: F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")),
                                     F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("key"))),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", record_id(F.col("newest"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/"
                                       "identical-payload-digest"))))
        .otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"))


def read_payloads(archive: Archive) -> DataFrame:
    """The payloads; reading one whose bytes do not match its digest is an error."""
    same = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    return archive.payloads.withColumn("payload", F.when(same, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")))


def read_records(archive: Archive) -> DataFrame:
    """(header, payload, record) of every record; a revisit's record has no body."""
    body = F.when(_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(
        F.col("payload"))
    return archive.headers.join(read_payloads(archive), "digest").select(
        "header", "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
        .alias("record"))


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all of ``pages`` and describe each record as read back from the archive."""
    archive = write_archive(read_table(spark, root, "pages"))
    # Sizes and digests come from the stored bytes, taken before the join so that only
    # they, and no payloads, are shuffled.
    stored = read_payloads(archive).select(
        "digest", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))
    page = lambda name: F.regexp_extract(_field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return archive.headers.join(stored, "digest").select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        _field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
