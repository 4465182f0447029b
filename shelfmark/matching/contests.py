"""Parallel greedy assignment, in which each request in order gets the available candidate record with the lowest ID.

Requests (`turns`) belong to request groups (`wish`) and records (`stock`) to record groups (`shelf`). Candidate
`links` connect these groups into components (`contest`).

The result depends on request order, but a large component need not be processed sequentially. Its requests are split
into chunks (`leg`), and the only state a chunk needs from earlier chunks is its start offset in each record group.
The offsets are first estimated from a downsampled component. All chunks are then processed in parallel and the offsets
corrected, until each chunk starts where the previous one ends (the parareal algorithm; Lions, Maday and Turinici,
2001).

The result is exact. It converges in few iterations because record groups consumed by the same request group even out,
so a chunk propagates only their total offset error, regardless of how it was distributed among them.

A chunk receives only the links of its own request groups and, from each linked record group, as many records as it
has eligible requests; those records are streamed through the task. No task processes more than one chunk at a time:
offsets are corrected with joins and window functions.
"""

import heapq
import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.operators.graph import UnionFind
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import number_rows
from shelfmark.sources.scratch import stage_table

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Requests per chunk. This also caps the number of records a chunk receives from any one record group.
LEG_TURNS = 500_000

_TURN, _LINK, _STOCK = range(3)
_EVENT = ["contest", "leg", "kind", "id", "library", "wish", "shelf"]
_VISIT = ["contest", "shelf", "leg"]
_OUTCOME = pa.schema(
    dict.fromkeys(["contest", "wish", "shelf"], pa.binary())
    | {
        "leg": pa.int64(),
        "entry_id": pa.int64(),
        "library": pa.string(),
        "record_id": pa.int64(),
    }
)


def _pop_earliest_request(
    heads: list[int], queue_by_request: list[deque]
) -> int | None:
    """Pop the earliest pending request for a record group, or return None if there is none.

    `heads` is a min-heap of the last known head of each linked request queue. Stale heads are refreshed lazily.
    """
    while heads:
        queue = queue_by_request[heads[0]]
        if not queue:
            heapq.heappop(heads)
        elif queue[0] != heads[0]:
            heapq.heapreplace(heads, queue[0])
        else:
            return queue.popleft()
    return None


def _assign_chunk(events: Iterable[tuple]) -> Iterator[tuple]:
    """Assign records within one chunk. `events` must list requests in order, then links, then records by ID.

    The lowest record ID always goes to the earliest eligible request. Iterating over records therefore produces
    the same pairs as iterating over requests, without buffering any records.
    """
    pending = {}
    queue_by_request = []
    queues = defaultdict(deque)
    heads = defaultdict(list)
    for (
        component,
        chunk,
        event_type,
        row_id,
        library,
        request_group,
        record_group,
    ) in events:
        if event_type == _TURN:
            request_idx = len(queue_by_request)
            pending[request_idx] = request_group, row_id, library
            queues[request_group].append(request_idx)
            queue_by_request.append(queues[request_group])
        elif event_type == _LINK:
            heapq.heappush(heads[record_group], queues[request_group][0])
        elif (
            request_idx := _pop_earliest_request(heads[record_group], queue_by_request)
        ) is not None:
            request_group, entry_id, library = pending.pop(request_idx)
            yield component, request_group, record_group, chunk, entry_id, library, row_id
    for request_group, entry_id, library in pending.values():
        yield component, request_group, None, chunk, entry_id, library, None


def _assign_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    events = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    results = chain.from_iterable(
        _assign_chunk(chunk) for _, chunk in groupby(events, key=itemgetter(0, 1))
    )
    while rows := list(islice(results, 10_000)):
        yield pa.record_batch(list(zip(*rows)), schema=_OUTCOME)


def _play_legs(turns: DataFrame, stock: DataFrame, links: DataFrame) -> DataFrame:
    """Process all chunks in parallel and return one row per request, with a null `record_id` if unmatched."""
    event_dfs = (
        stock.withColumns({"kind": lit(_STOCK), "id": col("record_id")}),
        links.withColumn("kind", lit(_LINK)),
        turns.withColumns({"kind": lit(_TURN), "id": col("entry_id")}),
    )
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    ).select(*_EVENT)
    sorted_events = events.repartition("contest", "leg").sortWithinPartitions(
        "contest", "leg", "kind", "id"
    )
    return sorted_events.mapInArrow(_assign_sorted_batches, from_arrow_schema(_OUTCOME))


def _pool_chunk_allocations(takings: pd.DataFrame) -> pd.DataFrame:
    """For each record group a chunk used, return the assigned `count` and the group inheriting its error (`heir`).

    Record groups used by the same request group form a pool, whose offset errors go to its most recently used group.
    Unmatched requests count as one extra record group, so errors stop propagating once the records are exhausted.
    """
    takings = takings.sort_values("last_turn")
    takings["source"] = pd.factorize(takings["shelf"])[0] + 1
    sources = takings["source"].to_numpy()
    pools = UnionFind(len(takings) + 1)
    pools.link(sources, takings.groupby("wish")["source"].transform("first").to_numpy())
    last_group_by_pool = dict(zip(pools.roots[sources], takings["shelf"]))
    takings["heir"] = [last_group_by_pool[pool] for pool in pools.roots[sources]]
    takings["count"] = takings.groupby("source")["count"].transform("sum")
    return takings[sources > 0].drop_duplicates("source")[[*_VISIT, "count", "heir"]]


def _propagate_errors(errors: DataFrame, legs: int) -> DataFrame:
    """Add to each node (`visit`) the `error` of all nodes that reach it through `onward` pointers.

    Uses pointer jumping, so each iteration doubles the number of chunks covered.
    """
    for _ in range(max(legs - 2, 0).bit_length()):
        errors = stage_table(errors, "errors")
        incoming = errors.groupBy(col("onward").alias("visit")).agg(
            F.sum("error").alias("inflow")
        )
        pointers = errors.select(
            col("visit").alias("onward"), col("onward").alias("further")
        )
        errors = lookup_join(
            errors.join(incoming, "visit", "left"), pointers, ["onward"], "left"
        )
        errors = errors.withColumns(
            {"error": col("error") + zeroifnull("inflow"), "onward": col("further")}
        )
        errors = errors.drop("inflow", "further")
    return errors


def _corrected(starts: DataFrame, takings: DataFrame, legs: int) -> DataFrame:
    """Set each start offset to the end of the record group's previous chunk, allowing for that chunk's corrections."""
    start = col("start")
    chunk_window = Window.partitionBy("contest", "shelf").orderBy("leg")
    schema = "contest binary, shelf binary, leg bigint, count bigint, heir binary"
    pooled = takings.groupBy("contest", "leg").applyInPandas(
        _pool_chunk_allocations, schema
    )
    nodes = starts.join(pooled, _VISIT, "left").select(
        *_VISIT,
        "demand",
        "start",
        struct(*_VISIT).alias("visit"),
        when(col("count").isNull(), col("shelf")).otherwise(col("heir")).alias("heir"),
        (lag(start + zeroifnull("count"), 1, 0).over(chunk_window) - start).alias(
            "error"
        ),
    )
    targets = starts.select(
        *_VISIT, lead(struct(*_VISIT)).over(chunk_window).alias("onward")
    )
    errors = lookup_join(
        nodes,
        targets.withColumnRenamed("shelf", "heir"),
        ["contest", "heir", "leg"],
        "left",
    ).drop("heir")
    new_start = greatest(start + col("error"), lit(0))
    updated_cols = new_start.alias("start"), (new_start != start).alias("moved")
    return stage_table(
        _propagate_errors(errors, legs).select(*_VISIT, "demand", *updated_cols),
        "starts",
    )


def _links_by_chunk(turns: DataFrame, links: DataFrame) -> DataFrame:
    """Replicate each link for every chunk containing its request group, with the request count as `demand`."""
    request_counts = turns.groupBy("contest", "wish", "leg").agg(
        count("*").alias("demand")
    )
    return lookup_join(
        links.select("contest", "wish", "shelf"), request_counts, ["contest", "wish"]
    )


def _aggregate_demand(chunk_links: DataFrame) -> DataFrame:
    """Return the maximum number of records each chunk can consume from each record group."""
    return chunk_links.groupBy(*_VISIT).agg(F.sum("demand").alias("demand"))


def _estimate_allocations(
    turns: DataFrame, stock: DataFrame, links: DataFrame
) -> DataFrame:
    """Estimate allocations for a component of n chunks by sampling every n-th request and record of each group."""

    def downsample(df: DataFrame) -> DataFrame:
        return df.where(col("place") % col("legs") == floor(col("legs") / 2))

    sample = stage_table(
        downsample(
            number_rows(
                turns.drop("place"), ["wish"], ["entry_id"], "place", col("leg")
            )
        ),
        "few",
    )
    sampled_records = downsample(stock).withColumn(
        "place", floor(col("place") / col("legs"))
    )
    matches = _assign_first_chunk(
        sample.withColumn("leg", lit(0)), sampled_records, links
    ).dropna(subset="shelf")
    return (
        sample.join(matches.select("wish", "entry_id", "shelf"), ["wish", "entry_id"])
        .groupBy("contest", "leg", "shelf")
        .agg(
            F.sum("legs").alias("count"),
            col("shelf").alias("wish"),
            lit(0).alias("last_turn"),
        )
    )


def _assign_first_chunk(
    turns: DataFrame, stock: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign records for the first chunk of each component, where all start offsets are zero."""
    links = _links_by_chunk(turns, links)
    records = lookup_join(stock, _aggregate_demand(links), ["contest", "shelf"]).where(
        col("place") < col("demand")
    )
    return _play_legs(turns, records, links)


def _assign_multi_chunk(
    turns: DataFrame, stock: DataFrame, links: DataFrame, leg_turns: int, legs: int
) -> DataFrame:
    rank = col("place")
    start = col("start")
    end = col("start") + col("demand") - 1
    stock = stock.where(rank < col("legs") * leg_turns)
    chunk_links = stage_table(_links_by_chunk(turns, links), "leg_links")
    initial_starts = _aggregate_demand(chunk_links).withColumn("start", lit(0))
    starts = _corrected(
        initial_starts, _estimate_allocations(turns, stock, links), legs
    )
    binned_records = stock.withColumn("band", floor(rank / leg_turns))
    while True:
        ranges = starts.withColumn(
            "band", explode(sequence(floor(start / leg_turns), floor(end / leg_turns)))
        )
        records = lookup_join(
            binned_records, ranges, ["contest", "shelf", "band"]
        ).where(rank.between(start, end))
        assignments = stage_table(_play_legs(turns, records, chunk_links), "played")
        allocations = assignments.groupBy("contest", "leg", "wish", "shelf").agg(
            count("*").alias("count"), F.max("entry_id").alias("last_turn")
        )
        starts = _corrected(starts, allocations, legs)
        if starts.where("moved").isEmpty():
            return assignments


def play_contests(
    turns: DataFrame, stock: DataFrame, links: DataFrame, leg_turns: int = LEG_TURNS
) -> DataFrame:
    """Run the greedy assignment and return `entry_id`, `library` and `record_id` for each matched request.

    All inputs need a component ID (`contest`). `turns` holds requests with their group (`wish`) and rank within the
    component (`place`). `stock` holds records with their group (`shelf`) and rank within that group (`place`).
    `links` lists the record groups each request group may be assigned from.
    """
    turns = turns.withColumn("leg", floor(col("place") / leg_turns))
    assignments = _assign_first_chunk(
        turns.where(col("leg") == 0), stock.where(col("place") < leg_turns), links
    )
    sizes = stage_table(
        turns.where(col("leg") > 0)
        .groupBy("contest")
        .agg((F.max("leg") + 1).alias("legs")),
        "long",
    )
    if max_chunks := sizes.agg(F.max("legs")).first()[0]:
        inputs = (lookup_join(df, sizes, ["contest"]) for df in (turns, stock, links))
        assignments = assignments.union(
            _assign_multi_chunk(*inputs, leg_turns, max_chunks).where(col("leg") > 0)
        )
    return assignments.dropna(subset="record_id").select(
        "entry_id", "library", "record_id"
    )
