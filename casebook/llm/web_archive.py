"""A content-addressed archive of web pages.

Payload bytes are stored once, under their SHA-256 digest, however many pages share them. Each
page keeps its own exact WARC record header in a second table. Joining the two by digest gives the
original records back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.components import keep
from casebook.operators.sizing import broadcast_if_small

#: Payloads of at least this many bytes that repeat an earlier page's are stored as revisits.
MIN_REVISIT_BYTES = 0
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Repeated digests are broadcast up to this many (about 100 bytes each), else joined by a shuffle.
MAX_BROADCAST_DIGESTS = 500_000
_HEX_FIVES = range(1, 41, 5)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC headers carry it: 20 bits at a time in four letters."""
    fives = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in _HEX_FIVES]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``payloads`` and ``headers`` tables under ``path``, one header for each row of ``pages``.

    A null page is an empty payload and a null address an empty one. Of pages with equal payloads,
    the one with the smallest id is the response and the others revisit it; rows that repeat its id
    are responses too. A page without an id is never referred to: if no page with its payload
    has an id, all of them are responses. ``date`` is the capture date to record. Other columns
    are not read.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Only digests that come more than once need a join, and only ids and digests are shuffled for them.
    # ``rivals`` counts the rows that bear the first id; null sorts after every id.
    repeated = (rows.groupBy("digest", "page_id").agg(F.count("*").alias("n"))
                .groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "n")).alias("x"), F.sum("n").alias("n"))
                .where("n > 1").select("digest", F.col("x.page_id").alias("first"), F.col("x.n").alias("rivals")))
    repeated = keep(repeated, "repeated")
    rows = rows.join(broadcast_if_small(repeated, MAX_BROADCAST_DIGESTS), "digest", "left")
    is_first = F.col("page_id").eqNullSafe(F.col("first"))
    payloads = rows.where(F.col("rivals").isNull() | (is_first & (F.col("rivals") == 1))).select("digest", "payload")
    if not repeated.where("rivals > 1").isEmpty():
        # Rows that share the first id can't be told apart by it, so their payloads are reduced to one.
        payloads = payloads.union(rows.where(is_first & (F.col("rivals") > 1)).select("digest", "payload").dropDuplicates(["digest"]))
    payloads.write.parquet(os.path.join(path, "payloads"))
    facts = rows.withColumns({"size": F.octet_length("payload"), "sha1": base32_sha1(F.col("payload"))})
    revisit = F.col("first").isNotNull() & ~is_first & (F.col("size") >= min_revisit_bytes)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        # An address is one header line, whatever it holds.
        line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("first"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")), F.lit("\r\n"))
    facts.select("page_id", "digest", header.alias("header")).write.parquet(os.path.join(path, "headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: fields of its header, its full payload, and the record's exact bytes.

    ``payload_bytes`` and ``payload_digest`` are measured on the payload as it stands in the rebuilt
    record, or for a revisit on the payload it refers to. ``verified`` tells whether that payload
    matches the digest it is stored under and the header's, and the content the header's length.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(os.path.join(path, "payloads"))
    headers = spark.read.parquet(os.path.join(path, "headers"))
    field = lambda name, pattern: F.nullif(F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1), F.lit(""))
    is_revisit = F.col("record_type") == "revisit"
    head, end = F.encode("header", "UTF-8"), F.lit(b"\r\n\r\n")
    content = F.substring("record", F.octet_length(head) + 1, F.octet_length("record") - F.octet_length(head) - 4)
    return (headers.join(payloads, "digest")
            .withColumns({"record_type": field("WARC-Type", "([a-z]+)"), "url": field("WARC-Target-URI", "([^\r\n]*)"),
                          "refers_to": field("WARC-Refers-To", "<urn:page:([^>]*)>")})
            .withColumn("record", F.concat(head, F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")), end))
            .withColumn("content", content)
            .withColumn("measured", F.when(is_revisit, F.col("payload")).otherwise(F.col("content")))
            .withColumns({"payload_bytes": F.octet_length("measured").cast("long"), "payload_digest": base32_sha1(F.col("measured"))})
            .withColumn("verified", (F.sha2("measured", 256) == F.col("digest")) & (field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)") == F.col("payload_digest"))
                        & (field("Content-Length", "([0-9]+)") == F.octet_length("content").cast("string")))
            .drop("digest", "content", "measured"))
