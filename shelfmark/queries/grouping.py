"""Queries that cluster records into works, group publisher name variants and trace serial title changes."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.matching.clusters import cluster_publishers, cluster_works, trace_serials
from shelfmark.matching.variants import title_variants
from shelfmark.operators.cleaning import with_clean_title
from shelfmark.operators.entries import fill_dittos
from shelfmark.queries import shared_sql as sql
from shelfmark.sources.tables import read_table

# Connected components, labelled by their smallest node. `links(a, b)` must be symmetric and reflexive.
_COMPONENTS = """
reached(node, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT b, origin FROM reached JOIN links ON node = a WHERE origin < b
), components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)
"""


def work_clusters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster records from all libraries into works by shared identifier or shared title and author."""
    return cluster_works(
        with_clean_title(read_table(spark, warehouse, "library_records"))
    )


WORK_CLUSTERS_SQL = f"""
WITH RECURSIVE keyed AS (
    SELECT record_id, unnest([
        'record ' || record_id,
        if(regexp_matches(identifier, '[0-9]'), 'number ' || trim(identifier, ' '), NULL),
        'title ' || nullif(clean_title, '') || '/' || {sql.SURNAME}
    ]) AS shared
    FROM {sql.RECORDS}
), links AS (
    SELECT DISTINCT x.record_id AS a, y.record_id AS b FROM keyed x JOIN keyed y USING (shared)
), {_COMPONENTS}
SELECT record_id, component AS work_id, count(*) OVER (PARTITION BY component) AS work_size,
       count(DISTINCT library) OVER (PARTITION BY component) AS library_count
FROM library_records JOIN components ON record_id = node
"""


def publisher_name_clusters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster misspelled publisher names in the registers, using the most frequent spelling as canonical."""
    return cluster_publishers(
        fill_dittos(read_table(spark, warehouse, "register_entries"))
    )


PUBLISHER_NAME_CLUSTERS_SQL = f"""
WITH RECURSIVE spellings AS (
    SELECT publisher_key AS name, count(*) AS entry_count
    FROM {sql.ENTRIES} WHERE publisher_key IS NOT NULL GROUP BY publisher_key
), links AS (
    SELECT x.name AS a, y.name AS b FROM spellings x, spellings y
    WHERE x.name = y.name OR least(length(x.name), length(y.name)) >= 8 AND levenshtein(x.name, y.name) = 1
), {_COMPONENTS}
SELECT name AS publisher_key, entry_count,
       first_value(name) OVER (PARTITION BY component ORDER BY entry_count DESC, name) AS canonical_key,
       count(*) OVER (PARTITION BY component) AS cluster_keys,
       sum(entry_count) OVER (PARTITION BY component)::BIGINT AS cluster_entries
FROM spellings JOIN components ON name = node
"""


def serial_title_chains(spark: SparkSession, warehouse: str) -> DataFrame:
    """Trace each serial through its title changes back to the original title."""
    return trace_serials(read_table(spark, warehouse, "library_records"))


SERIAL_TITLE_CHAINS_SQL = """
WITH RECURSIVE links AS (
    SELECT trim(identifier, ' ') AS identifier, min(trim(trim(relation, ' ')[11:], ' ')) AS predecessor
    FROM library_records
    WHERE regexp_matches(identifier, '[0-9]') AND regexp_matches(relation, '^ *Continues: *[^ ]')
    GROUP BY 1
), traced AS (
    SELECT identifier, predecessor AS first_identifier, 1 AS name_changes
    FROM links WHERE predecessor NOT IN (SELECT identifier FROM links)
    UNION ALL
    SELECT links.identifier, first_identifier, name_changes + 1
    FROM links JOIN traced ON links.predecessor = traced.identifier
)
SELECT *, first_identifier IS NULL AS circular FROM links LEFT JOIN traced USING (identifier)
"""


def approx_title_variants(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find pairs of near-duplicate clean titles: spelling variants that still differ after cleaning."""
    return title_variants(
        with_clean_title(read_table(spark, warehouse, "library_records"))
    )
