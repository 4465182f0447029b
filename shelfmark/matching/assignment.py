"""Greedy one-to-one assignment of catalogue records to register entries.

Edit distances are processed in ascending order. At each distance, entries are processed in ID order and each is
assigned the available record with the lowest ID. A request (a row of `turns`) is one entry seeking a record from one
library. A request group (`wish`) holds the requests with the same title, year and library; a record group (`shelf`)
holds a library's records with the same title and matching years. Requests only compete within a connected component
(`contest`) of the bipartite graph of request groups and record groups.

If a component is complete bipartite, as with a single title and year, the n-th entry gets the n-th record, so a join
on rank handles it at any size. Only the remaining (`contested`) components depend on request order, and these are
delegated to `play_contests`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
    when,
)

from shelfmark.functions.ids import content_digest
from shelfmark.matching.contests import LEG_TURNS, play_contests
from shelfmark.matching.fuzzy import (
    ENTRY_TITLE,
    MAX_EDITS,
    TitleIndex,
    edit_distance_candidates,
)
from shelfmark.operators.graph import connected_components
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import balanced_blocks, number_rows
from shelfmark.sources.scratch import stage_table


def _build_candidate_graph(index: TitleIndex) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return requests with their group (`wish`), records with their group (`shelf`), and edges with their distance."""
    by_record = index.records.groupBy("record_id", "library", "right_text")
    records = by_record.agg(sort_array(collect_list("block")).alias("years"))
    records = stage_table(
        records.withColumn("shelf", content_digest("library", "right_text", "years")),
        "stock",
    )
    groups = records.select(
        explode("years").alias("block"), "right_text", "library", "shelf"
    ).distinct()
    candidates = edit_distance_candidates(index, groups).withColumn(
        "wish", content_digest(*ENTRY_TITLE, "library")
    )
    links = stage_table(candidates.drop("right_text"), "links")
    requests = lookup_join(
        index.entries,
        links.select(*ENTRY_TITLE, "library", "wish").distinct(),
        ENTRY_TITLE,
    )
    return (
        requests.drop(*ENTRY_TITLE),
        records.select("record_id", "shelf"),
        links.select("wish", "shelf", "distance"),
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its component (`contest`), flagged as `contested` if it is not complete bipartite."""
    members = connected_components(links.toDF("a", "b")).toDF("node", "contest")
    is_incomplete = count("*") < count_distinct("node") * count_distinct("shelf")
    grouped = lookup_join(links.toDF("node", "shelf"), members, ["node"]).groupBy(
        "contest"
    )
    return stage_table(
        lookup_join(
            members, grouped.agg(is_incomplete.alias("contested")), ["contest"]
        ),
        "contests",
    )


def _rank_within_components(
    requests: DataFrame, records: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rank both sides by ID within each component, as `place`. Contested records are ranked per record group."""
    record_nodes = records.select("shelf", "record_id", lit(None), lit(False))
    combined = requests.select("wish", "entry_id", "library", lit(True)).union(
        record_nodes
    )
    combined = combined.toDF("node", "id", "library", "is_turn")
    partition_key = when(col("contested") & ~col("is_turn"), col("node")).otherwise(
        col("contest")
    )
    keyed = lookup_join(combined, labels, ["node"]).withColumn("queue", partition_key)
    ranked = number_rows(
        keyed, ["queue", "is_turn"], ["id"], "place", balanced_blocks(combined, "id")
    )
    ranked = stage_table(ranked.drop("queue"), "ranks")
    return (
        ranked.filter("is_turn").withColumnsRenamed({"node": "wish", "id": "entry_id"}),
        ranked.filter("NOT is_turn")
        .withColumnsRenamed({"node": "shelf", "id": "record_id"})
        .drop("library"),
    )


def _assign_at_distance(
    requests: DataFrame, records: DataFrame, links: DataFrame, leg_turns: int
) -> DataFrame:
    """Assign records to requests using the candidate links for a single edit distance."""
    for side, key in ((requests, "wish"), (records, "shelf")):
        links = lookup_join(links, side.select(key).distinct(), [key], "left_semi")
    links = stage_table(links.select("wish", "shelf"), "open_links")
    components = _label_components(links)
    requests, records = _rank_within_components(requests, records, components)
    by_rank = requests.filter("NOT contested").join(
        records.filter("NOT contested"), ["contest", "place"]
    )
    matches = by_rank.select("entry_id", "library", "record_id")
    if components.filter("contested").isEmpty():
        return matches
    conflicts = lookup_join(
        links,
        components.filter("contested").withColumnRenamed("node", "wish"),
        ["wish"],
    )
    return matches.union(
        play_contests(
            requests.filter("contested"),
            records.filter("contested"),
            conflicts,
            leg_turns,
        )
    )


def assign_one_to_one(
    entries: DataFrame, records: DataFrame, leg_turns: int = LEG_TURNS
) -> DataFrame:
    """Assign at most one record per entry and library, using each record at most once.

    Each pair includes its edit `distance`. The result is equivalent to greedily accepting candidates ordered by
    distance, entry ID and record ID.
    """
    requests, available, links = _build_candidate_graph(
        TitleIndex.build(entries, records)
    )
    assignments: list[DataFrame] = []
    for distance in range(MAX_EDITS + 1):
        if assignments:
            requests = requests.join(
                assignments[-1], ["entry_id", "library"], "left_anti"
            )
            available = stage_table(
                available.join(assignments[-1], "record_id", "left_anti"), "stock"
            )
        requests = stage_table(requests, "turns")
        matches = _assign_at_distance(
            requests, available, links.filter(col("distance") == distance), leg_turns
        )
        assignments.append(
            stage_table(matches.withColumn("distance", lit(distance)), "won")
        )
    return reduce(DataFrame.union, assignments)
