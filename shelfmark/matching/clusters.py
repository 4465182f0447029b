"""Entity resolution: cluster records into works, group publisher spelling variants and trace serial name changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    min_by,
    struct,
    substr,
    trim,
    when,
)

from shelfmark.functions.ids import content_digest
from shelfmark.functions.names import surname_key
from shelfmark.matching.exact import has_title
from shelfmark.operators.edit_join import edit_distance_join
from shelfmark.operators.graph import connected_components, trace_to_roots
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.scratch import materialise

PUBLISHER_MIN_LENGTH = 8
CONTINUES_PREFIX = "Continues:"


def _work_identifier() -> Column:
    """Return the trimmed identifier, or null for placeholders that contain no digits."""
    return when(col("identifier").rlike("[0-9]"), trim("identifier"))


def _with_component(df: DataFrame, node: Column, edges: DataFrame) -> DataFrame:
    labelled = lookup_join(
        df.withColumn("node", node), connected_components(edges), ["node"], "left"
    )
    return materialise(
        labelled.withColumn("component", coalesce("component", "node")).drop("node")
    )


def cluster_works(records: DataFrame) -> DataFrame:
    """Cluster cleaned records into works, linking them transitively by identifier or by title and surname.

    Records that share a key are represented by their lowest record ID. Each record adds at most one edge,
    between its two representatives, regardless of how many records share a key.
    """
    title_author_key = when(
        has_title() & col("surname").isNotNull(),
        content_digest("clean_title", "surname"),
    )
    keyed = materialise(
        records.withColumn("surname", surname_key("creator")).select(
            "record_id",
            "library",
            _work_identifier().alias("number"),
            title_author_key.alias("authored"),
        )
    )
    linked = keyed
    for key, endpoint_col in (("number", "a"), ("authored", "b")):
        representatives = (
            keyed.dropna(subset=key)
            .groupBy(key)
            .agg(F.min("record_id").alias(endpoint_col))
        )
        linked = lookup_join(linked, representatives, [key], "left").drop(key)
    linked = materialise(linked)

    members = _with_component(
        linked, coalesce("a", "b", "record_id"), linked.select("a", "b")
    )
    works = members.groupBy("component").agg(
        F.min("record_id").alias("work_id"),
        count("*").alias("work_size"),
        count_distinct("library").alias("library_count"),
    )
    return lookup_join(members, works, ["component"]).select(
        "record_id", "work_id", "work_size", "library_count"
    )


def cluster_publishers(entries: DataFrame) -> DataFrame:
    """Map each `publisher_key` to the most frequent spelling among keys transitively linked by single edits."""
    spellings = materialise(
        entries.dropna(subset="publisher_key")
        .groupBy("publisher_key")
        .agg(count("*").alias("entry_count"))
    )
    texts = spellings.filter(length("publisher_key") >= PUBLISHER_MIN_LENGTH).select(
        lit(0).alias("block"), col("publisher_key").alias("text")
    )
    edges = (
        edit_distance_join(texts, texts, max_edits=1)
        .select("left_text", "right_text")
        .toDF("a", "b")
    )
    members = _with_component(spellings, col("publisher_key"), edges)
    clusters = members.groupBy("component").agg(
        min_by("publisher_key", struct(-col("entry_count"), "publisher_key")).alias(
            "canonical_key"
        ),
        count("*").alias("cluster_keys"),
        F.sum("entry_count").alias("cluster_entries"),
    )
    return lookup_join(members, clusters, ["component"]).drop("component")


def trace_serials(records: DataFrame) -> DataFrame:
    """Return the root identifier and number of name changes for each serial that continues another.

    If a serial lists several predecessors, the smallest is used. Chains that reach a cycle are flagged `circular`.
    """
    relation = trim("relation")
    predecessor = trim(substr(relation, lit(len(CONTINUES_PREFIX) + 1)))
    edges = (
        records.filter(
            _work_identifier().isNotNull()
            & relation.startswith(CONTINUES_PREFIX)
            & (predecessor != "")
        )
        .groupBy(_work_identifier().alias("node"))
        .agg(F.min(predecessor).alias("parent"))
    )
    return trace_to_roots(edges).select(
        col("node").alias("identifier"),
        col("parent").alias("predecessor"),
        col("root").alias("first_identifier"),
        col("steps").cast("int").alias("name_changes"),
        col("root").isNull().alias("circular"),
    )
