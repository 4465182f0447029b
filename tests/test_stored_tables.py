"""Tests that stored tables give the same result regardless of batching, input order, replays or interrupted writes."""

import pytest
from pyspark.sql.functions import xxhash64

from shelfmark.errors import ExportMismatchError
from shelfmark.plans.catalogue_store import CatalogueStore
from shelfmark.plans.export_delta import ExportStore, export_changes
from shelfmark.plans.import_table import merge_candidates
from shelfmark.plans.register_lines import RegisterLineStore
from shelfmark.plans.verdict_store import merge_reviews
from shelfmark.queries import shared_sql as sql
from shelfmark.queries.maintenance import (
    APPLY_RECORD_CHANGES_SQL,
    TOLERANCE_BACKFILL_SQL,
)
from shelfmark.queries.registers import REGISTER_LINE_UPSERT_SQL
from shelfmark.queries.reviews import REVIEW_VERDICTS_SQL
from shelfmark.sources import keyed_table
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.tables import read_table, read_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table [1]"), "key bigint, value string", ["key"]
    )


def pairs(spark, values: dict):
    return spark.createDataFrame(
        list(values.items()), "key bigint, value string"
    ).coalesce(1)


def overlapping_batches(df, column: str) -> list:
    """Split rows into two batches by hash, then repeat the first to simulate a replay."""
    in_first_batch = xxhash64(column) > 0
    return [
        df.filter(in_first_batch),
        df.filter(~in_first_batch),
        df.filter(in_first_batch),
    ]


def test_upsert_replaces_rows_by_key_and_triggers_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    expected = {}
    assert collect_sorted_rows(table.read()) == []
    for updates in ({1: "a", 2: "b"}, {2: None, 3: "c"}, {2: "d"}, {1: "e"}, {}):
        table.upsert(pairs(spark, updates))
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert not any("v00000000" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(table.read(before=1)) == [(1, "a"), (2, "b")]


def test_committed_version_is_not_rewritten(spark, table):
    table.upsert(pairs(spark, {1: "first"}), version=0)
    table.upsert(pairs(spark, {1: "replayed"}), version=0)
    table.insert_missing(pairs(spark, {1: "ignored", 2: "new"}))
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "new")]


def test_uncommitted_write_leaves_table_unchanged(spark, table, tmp_path):
    table.replace(pairs(spark, {1: "kept"}))
    pairs(spark, {1: "never committed"}).write.parquet(
        str(tmp_path / "table [1]" / "v00000001")
    )
    assert collect_sorted_rows(table.read()) == [(1, "kept")]
    table.upsert(pairs(spark, {2: "next"}))
    assert collect_sorted_rows(table.read()) == [(1, "kept"), (2, "next")]


def test_changes_can_be_merged_in_any_order(spark, awkward, tmp_path):
    records, changes = read_tables(spark, awkward, "library_records", "record_changes")
    CatalogueStore(spark, str(tmp_path)).load(records)
    for batch in overlapping_batches(changes, "change_id"):
        CatalogueStore(spark, str(tmp_path)).merge(batch)
    assert_matches_sql(
        CatalogueStore(spark, str(tmp_path)).read(), awkward, APPLY_RECORD_CHANGES_SQL
    )


def test_backfill_is_idempotent(spark, awkward, tmp_path):
    tables = read_tables(spark, awkward, "library_records", "register_years")
    for tolerance in (1, 2, 2, 1):
        merged = merge_candidates(*tables, tolerance, str(tmp_path))
    assert_matches_sql(merged, awkward, TOLERANCE_BACKFILL_SQL)


def test_every_transcription_is_current_or_superseded(spark, awkward, tmp_path):
    entries = read_table(spark, awkward, "register_entries")
    store = RegisterLineStore(spark, str(tmp_path))
    for batch in overlapping_batches(entries, "entry_id"):
        store.load(batch)
    assert_matches_sql(store.current(), awkward, REGISTER_LINE_UPSERT_SQL)
    current_ids = collect_sorted_rows(store.current(), "entry_id")
    assert sorted(
        current_ids + collect_sorted_rows(store.replaced(), "entry_id")
    ) == sorted(collect_sorted_rows(entries, "entry_id"))
    assert set(collect_sorted_rows(store.replaced(), "replaced_by")) <= set(current_ids)


def test_reviews_can_be_merged_in_any_order(spark, awkward, tmp_path):
    for batch in overlapping_batches(
        read_table(spark, awkward, "match_reviews"), "review_id"
    ):
        merged = merge_reviews(batch, str(tmp_path))
    assert_matches_sql(merged, awkward, REVIEW_VERDICTS_SQL)


def test_incremental_export_matches_full_rebuild(spark, awkward, tmp_path):
    export_changes(
        *read_tables(
            spark, awkward, "library_records", "record_changes", "register_years"
        ),
        str(tmp_path),
    )
    exports = ExportStore(spark, str(tmp_path / "exports"))
    columns = ", ".join(f'"{name}"' for name in exports.read().columns)
    assert_matches_sql(
        exports.read(),
        awkward,
        f"SELECT {columns} FROM {sql.taken(sql.CHANGED_RECORDS)}",
    )
    with pytest.raises(ExportMismatchError):
        exports.verify(exports.read().fillna({"rights": ""}))


def test_subsequent_run_preserves_previous_delta(spark, awkward, tmp_path):
    records, changes, registers = read_tables(
        spark, awkward, "library_records", "record_changes", "register_years"
    )
    first_delta = export_changes(
        records, changes, registers, str(tmp_path), verify=False
    )
    delta_rows = collect_sorted_rows(first_delta)
    assert (
        delta_rows
        and export_changes(
            records, changes.limit(0), registers, str(tmp_path), verify=False
        ).isEmpty()
    )
    assert sorted(path.name for path in (tmp_path / "deltas").iterdir()) == [
        "00000000",
        "00000001",
    ]
    assert collect_sorted_rows(first_delta) == delta_rows
