"""Queries that run each corpus operator on its full input table with the recipe's parameters.

Some queries have an equivalent DuckDB SQL statement, which the tests use as a reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sha1, transform

from shelfmark.llm import recipe
from shelfmark.llm.embedding_dedup import embedding_groups
from shelfmark.llm.extraction import extract_main_text
from shelfmark.llm.licenses import scan_licenses
from shelfmark.llm.line_dedup import dedup_lines
from shelfmark.llm.quality import score_quality
from shelfmark.llm.recipe import read_corpus
from shelfmark.llm.simhash import simhash_groups
from shelfmark.llm.vector_search import build_approximation_file, top_k_search
from shelfmark.llm.vectors import is_finite
from shelfmark.llm.web_archive import archive_pages, sha1_hex_to_base32, read_pages
from shelfmark.sources.scratch import new_scratch_path


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words the mix uses from each document, with its source's size and target."""
    return recipe.build_mix(read_corpus(spark, corpus, "documents")).usage()


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1] FOR i IN range(32)], ''
    ) AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""


def warc_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Archive all pages with payload deduplication, read them back, and return each payload's length and digest."""
    archive_dir = new_scratch_path(spark, "web-archive")
    archive_pages(read_corpus(spark, corpus, "pages"), archive_dir)
    length = F.length("payload").cast("long").alias("payload_bytes")
    pages = read_pages(spark, archive_dir, length, sha1("payload").alias("sha1"))
    digest = sha1_hex_to_base32("sha1").alias("payload_digest")
    return pages.select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def license_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Detect the licenses that each document names or quotes, with the span and coverage of every match."""
    return scan_licenses(read_corpus(spark, corpus, "documents"))


def sequence_packing(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 4,096 tokens."""
    return recipe.pack_sequences(spark, read_corpus(spark, corpus, "documents"), corpus)


def simhash_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(
        read_corpus(spark, corpus, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )


def html_extraction(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus(spark, corpus, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_corpus(spark, corpus, "documents"), recipe.LINE_SIMILARITY_THRESHOLD
    )


EXACT_TOP_K_SQL = """
WITH grid AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY query.vec_id ORDER BY list_dot_product(query.point, other.point) DESC, other.vec_id)::INT AS rank,
    other.vec_id, list_dot_product(query.point, other.point)::BIGINT AS score
FROM grid query JOIN grid other ON query.vec_id <> other.vec_id AND len(query.point) = len(other.point)
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def exact_top_k(spark: SparkSession, corpus: str) -> DataFrame:
    """For each id divisible by 50, return the top 5 other vectors by inner product, quantized in steps of 1/256."""
    finite_vectors = read_corpus(spark, corpus, "embeddings").filter(
        is_finite(col("embedding"))
    )
    quantized = finite_vectors.withColumn(
        "embedding", transform("embedding", lambda x: floor(256 * x.cast("double")))
    )
    indexed = build_approximation_file(quantized)
    return top_k_search(
        indexed.filter(col("vec_id") % 50 == 0), indexed, k=5, exclude_self=True
    )


def quality_classifier(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being high quality, given its text and site, and whether to keep it."""
    docs, labels = (
        read_corpus(spark, corpus, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, *recipe.document_site())


def embedding_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's links and near-duplicate group within its label, at cosine similarity >= 0.93."""
    return embedding_groups(
        read_corpus(spark, corpus, "embeddings"), threshold=0.93, within="label"
    )
