"""Tests for formatting and exporting records from libraries that supply tabular data."""

from dataclasses import replace
from datetime import date

import pytest

from shelfmark.config import ExportConfig
from shelfmark.errors import DuplicateIdError, ExportMismatchError, UnknownColumnError
from shelfmark.operators.exports import format_for_import
from shelfmark.plans.library_export import export_libraries, write_manifest
from shelfmark.sources.tables import read_tables
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.files import to_export_rows, read_export

CONFIG = ExportConfig({"1863b": 1863, "undated": None}, 1)
SELECTION_SCHEMA = (
    "Title string, ID int, Shelf string, Min_Date int, Max_Date int, `Old.Mark` string"
)


@pytest.fixture
def records(spark):
    rows = [
        ("CAL", "7", "Salt", "1863", "x"),
        ("CAL", "7", "Sea", "1864", "x"),
        ("CAL", "7", "Tides", None, "x"),
    ]
    rows.append(("BTL", "7", "Salt", "1863", "x"))
    return spark.createDataFrame(
        rows, ["Library", "LOCAL_ID", "Title", "Date", "Shelf"]
    )


def test_formats_selection_for_import(spark):
    selection = spark.createDataFrame(
        [("Salt", 17, "B2", 1863, 5623, "m")], SELECTION_SCHEMA
    )
    export = format_for_import(selection, "TCD", "1863b", ["shelf"])
    assert export.columns == [
        "id",
        "title",
        "min_date",
        "max_date",
        "old.mark",
        "source_library",
        "register",
    ]
    assert collect_sorted_rows(export) == [
        ("TCD:17", "Salt", date(1863, 1, 1), None, "m", "TCD", "1863b")
    ]


def test_rejects_selection_with_duplicate_id(spark):
    selection = spark.createDataFrame(
        [("Salt", 17, "B2", 1863, 1863, "m")] * 2, SELECTION_SCHEMA
    )
    with pytest.raises(DuplicateIdError, match="TCD:17"):
        format_for_import(selection, "TCD", "1863b")


def test_rejects_only_partition_with_duplicate_id(records, tmp_path):
    export = export_libraries(records, ["shelf", "date"], CONFIG, str(tmp_path))
    assert export.rows.columns == [
        "id",
        "clean_title",
        "title",
        "min_date",
        "max_date",
        "source_library",
        "register",
    ]
    assert collect_sorted_rows(export.rows, "id", "register") == [
        ("BTL:7", "1863b"),
        ("CAL:7", "undated"),
    ]
    assert read_export(tmp_path / "refused_sets.tsv")[1] == [
        ["CAL", "1863b", "CAL:7", "2"]
    ]
    assert len(list(tmp_path.glob("library_exports/of_library=*/for_register=*"))) == 3


def test_rejects_unknown_column_in_drop_list(records, tmp_path):
    with pytest.raises(UnknownColumnError, match="shelves"):
        export_libraries(records, ["shelves"], CONFIG, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_exported_files_match_returned_rows(spark, awkward, tmp_path):
    records, registers = read_tables(
        spark, awkward, "library_records", "register_years"
    )
    export = export_libraries(
        records, [], ExportConfig.from_table(registers), str(tmp_path)
    )
    assert read_export(tmp_path / "library_exports") == (
        export.rows.columns,
        to_export_rows(export.rows.collect()),
    )


def test_empty_partition_has_header_and_manifest_detects_missing_file(
    records, tmp_path
):
    export = export_libraries(records, [], CONFIG, str(tmp_path))
    assert "regexp" not in get_executed_plan(export.rows)
    empty_partition = (
        tmp_path / "library_exports" / "of_library=BTL" / "for_register=undated"
    )
    assert read_export(empty_partition) == (export.rows.columns, [])
    manifest = collect_sorted_rows(write_manifest(export))
    assert manifest == [
        ("1863b", "BTL", "exported", 1, 0, 1),
        ("1863b", "CAL", "refused", 2, 1, None),
        ("undated", "BTL", "empty", 0, 0, 0),
        ("undated", "CAL", "exported", 1, 0, 1),
    ]
    assert read_export(tmp_path / "manifest.tsv")[1] == to_export_rows(manifest)
    next(empty_partition.glob("part-*")).unlink()
    with pytest.raises(ExportMismatchError, match="undated"):
        write_manifest(export)


def test_years_are_exported_unchanged_without_year_bounds(spark, tmp_path):
    records = spark.createDataFrame(
        [("CAL", "1", "Salt", "1500-9999")], ["library", "local_id", "title", "date"]
    )
    export = export_libraries(
        records, [], replace(CONFIG, year_bounds=None), str(tmp_path)
    )
    assert collect_sorted_rows(export.rows, "min_date", "max_date") == [
        (date(1500, 1, 1), date(9999, 1, 1))
    ]
    assert read_export(tmp_path / "library_exports")[1] == to_export_rows(
        export.rows.collect()
    )
