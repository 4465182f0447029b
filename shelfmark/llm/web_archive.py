"""Write web pages to WARC files with payload deduplication, and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    create_map,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from shelfmark.llm.rows import to_utf8_bytes
from shelfmark.llm.staging import sized, stage
from shelfmark.llm.warc_source import read_warc, register_warc
from shelfmark.operators.joins import lookup_join

PAGE_ID_HEADER = "X-Page-ID"

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_hex_to_base32(hex_digest: str) -> Column:
    """Convert a column of hexadecimal SHA-1 digests to the uppercase Base32 used in WARC headers."""
    chunks = (
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*chunks), _RADIX_DIGITS, _BASE32_DIGITS)


def archive_pages(pages: DataFrame, output_dir: str, min_dedup_bytes: int = 0) -> None:
    """Append one record per row of `pages` (`page_id`, `url`, `html`) to the archives in `output_dir`.

    Identical payloads of at least `min_dedup_bytes` are deduplicated: the page with the lowest ID is written as a
    `response` and the rest as `revisit` records that reference it. The aggregation groups digests rather than
    payloads, regardless of how many duplicates a page has.

    Null HTML becomes an empty payload, and large payloads are not truncated. A null ID or URL omits the corresponding
    header. Null IDs sort last, and ties on ID are broken by URL; rows with the same ID, URL and HTML produce identical
    records. Other columns are ignored, and an empty input creates an empty directory.
    """
    register_warc(pages.sparkSession)
    page = struct(
        col("page_id").isNull().alias("nameless"),
        col("page_id").cast("long").alias("page_id"),
        "url",
    )
    hashed = pages.select(
        page.alias("page"), to_utf8_bytes("html").alias("payload")
    ).withColumn("sha1", sha1("payload"))
    originals = (
        hashed.filter(length("payload") >= min_dedup_bytes)
        .groupBy("sha1")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select("sha1", _record_id("original").alias("original_id"))
    )
    with_record_ids = hashed.withColumn("record_id", _record_id("page"))
    joined = lookup_join(
        with_record_ids, sized(stage(originals, "repeated-payloads")), ["sha1"], "left"
    )

    is_revisit = coalesce(col("record_id") != col("original_id"), lit(False))
    http_header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    extra = {
        PAGE_ID_HEADER: col("page.page_id").cast("string"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
    }
    records = joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        col("page.url").alias("target_uri"),
        when(is_revisit, col("original_id")).alias("refers_to"),
        concat(lit("sha1:"), sha1_hex_to_base32("sha1")).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            *(expr for name, value in extra.items() for expr in (lit(name), value))
        ).alias("headers"),
        format_string(http_header_template, length("payload")).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(output_dir)


def read_pages(spark: SparkSession, path: str, *content_cols: Column) -> DataFrame:
    """Read one row per response or revisit, with `page_id`, `url`, `record_type`, `refers_to` and `content_cols`.

    `content_cols` are aliased expressions over a response's `payload`; by default the payload is decoded as `html`.
    A revisit takes these values from the referenced response, and `refers_to` is set to that response's `page_id`.
    All of them are null if the referenced record is missing.
    """
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    records = read_warc(
        spark,
        path,
        "record_type IN ('response', 'revisit')",
        maxPartitionBytes=partition_bytes,
    )
    captures = records.select(
        col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        "record_id",
        "refers_to",
        struct(*(content_cols or [col("payload").cast("string").alias("html")])).alias(
            "content"
        ),
    )
    captures = stage(captures, "captures")
    responses, revisits = (
        captures.filter(col("record_type") == warc_type)
        for warc_type in ("response", "revisit")
    )
    originals = responses.select(
        col("record_id").alias("refers_to"), col("page_id").alias("original"), "content"
    )
    resolved = lookup_join(
        revisits.drop("content"),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select(
        "page_id", "url", "record_type", col("original").alias("refers_to"), "content.*"
    )


def _record_id(page_col: str) -> Column:
    """Build a deterministic, name-based UUID from the page and payload digest, so task retries write the same IDs."""
    digest = md5(concat(to_json(page_col), col("sha1")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
