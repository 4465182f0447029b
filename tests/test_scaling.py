"""Tests for skew handling, deep graph traversal, physical plans and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, row_number, when

from shelfmark.errors import ConfigError
from shelfmark.operators.changes import get_latest_changes
from shelfmark.operators.graph import connected_components, trace_to_roots
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import balanced_blocks, forward_fill, number_rows
from shelfmark.queries.matching import exact_title_matches
from shelfmark.queries.selection import assign_registers
from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.scratch import new_scratch_path, stage_table, temporary_scratch
from shelfmark.sources.tables import read_table
from tests.comparison import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    largest_task_share,
    collect_sorted_rows,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with non-contiguous positions, where half the rows share one key."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1_000)
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), (col("id") * 7 - 9_000).alias("position")
    )


def test_row_numbering_and_forward_fill_match_window_functions(lopsided):
    sparse_value = when(col("position") % 9_973 == 0, col("position"))
    window = Window.partitionBy("key").orderBy("position")
    expected = lopsided.select(
        "*",
        row_number().over(window) - 1,
        last(sparse_value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    numbered = number_rows(lopsided, ["key"], ["position"], "place")
    assert_same_rows(
        collect_sorted_rows(
            forward_fill(numbered, ["key"], ["position"], sparse_value, "carried")
        ),
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize(
    "position", ["position", "position * 1048576", "position * position * position"]
)
def test_number_rows_spreads_hot_key_across_tasks_with_sparse_ids(
    lopsided, settings, position
):
    df = lopsided.withColumn("position", expr(position))
    with settings(LARGE_DATA_SETTINGS):
        assert largest_task_share(number_rows(df, ["key"], ["position"], "place")) < 0.1
        block_sizes = [
            size
            for _, size in df.groupBy(balanced_blocks(df, "position")).count().collect()
        ]
    assert len(block_sizes) <= 256 and max(block_sizes) < 1_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_key_across_tasks(lopsided, settings, how):
    lookup = lopsided.groupBy("key").agg(F.max("position").alias("last"))
    with settings(LARGE_DATA_SETTINGS):
        assert largest_task_share(lopsided.join(lookup, "key", how)) >= 0.5
        assert largest_task_share(lookup_join(lopsided, lookup, ["key"], how)) < 0.1


def test_latest_changes_applies_window_group_limit_before_shuffle(spark, sample):
    plan = get_executed_plan(
        get_latest_changes(read_table(spark, sample, "record_changes"))
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_register_selection_prunes_columns_and_avoids_shuffle(spark, sample):
    plan = get_executed_plan(assign_registers(spark, sample))
    assert "struct<record_id:bigint,library:string,date:string>" in plan
    assert not any(
        node in plan
        for node in ("ShuffleQueryStage", "NestedLoop", "Cartesian", "Python")
    )


def test_filters_do_not_recompute_title_cleaning(spark, sample):
    filters = [
        line
        for line in get_executed_plan(exact_title_matches(spark, sample)).splitlines()
        if " Filter " in line
    ]
    assert filters and not any("regexp" in line for line in filters)


@pytest.mark.parametrize("task_edges", [1_000_000, 400])
def test_connected_components_handles_long_chains_stars_and_cycles(spark, task_edges):
    nodes = random.Random(1).sample(range(10**6), 4_010)
    chain = nodes[:1_000]
    star = nodes[1_000:4_000]
    cycle = nodes[4_000:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (-1, -1),
    ]
    components = {}
    edges_df = spark.createDataFrame(edges * 2, "a long, b long")
    for node, component in connected_components(edges_df, task_edges).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )


def test_trace_to_roots_handles_deep_chains_and_detects_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 131)]
    cycles = [
        (200, 200),
        (301, 302),
        (302, 303),
        (303, 301),
        *((node, node - 1) for node in range(304, 900)),
    ]
    traced = trace_to_roots(
        spark.createDataFrame(chain + cycles, "node long, parent long")
    )
    assert_same_rows(
        collect_sorted_rows(traced),
        [(*edge, 0, edge[0]) for edge in chain]
        + [(*edge, None, None) for edge in cycles],
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "x")


def test_temporary_scratch_deletes_only_files_staged_in_its_context(spark):
    outer_df = stage_table(spark.range(3), "outside")
    with temporary_scratch(spark):
        temp_files = stage_table(spark.range(3), "inside").inputFiles()
    assert temp_files and not any(map(HadoopFileSystem(spark).exists, temp_files))
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises_config_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_local_mode_creates_checkpoint_dir_when_unset():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    assert Path(
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")
    ).parent.is_dir()
