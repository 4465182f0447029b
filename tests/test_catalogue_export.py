"""Tests for the single-run and resumable catalogue exports."""

from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest

from shelfmark.config import ExportConfig
from shelfmark.errors import ConfigError, DuplicateIdError
from shelfmark.plans.catalogue_export import export_catalogue
from shelfmark.plans.resumable_export import resume_catalogue_export
from shelfmark.queries.exports import CATALOGUE_EXPORT_JOB_SQL
from shelfmark.schema import CLEANED_COLUMNS
from shelfmark.sources.archive import restore_dump
from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.tables import read_tables
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.files import (
    to_export_rows,
    dump_line,
    snapshot_folder,
    read_export,
    write_dump,
)

CONFIG = ExportConfig({"1863a|1863b": 1863, "1557": 1557, "undated": None}, 1.0)
HEADER = ["id", *CLEANED_COLUMNS, "source_library", "register"]
FILES = {
    "part_01.txt": [
        dump_line(f"Tides, vol {year}", str(year)) for year in range(1861, 1866)
    ],
    "part_02.txt": [
        dump_line("Salt", "1600-1900"),
        "",
        dump_line("Sea", "[n.d.]"),
        dump_line("Sea", "[n.d.]"),
    ],
    "blank.txt": [""],
}
EXPECTED_IDS = {
    "1863a|1863b": ["NLS:01:1", "NLS:01:2", "NLS:01:3", "NLS:02:0"],
    "1557": [],
    "undated": ["NLS:02:1", "NLS:02:2"],
}


@pytest.fixture
def dump(tmp_path):
    return write_dump(tmp_path / "shelves", FILES)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def read_exported_ids(out_dir) -> dict[str, list[str]]:
    return {
        name: [row[0] for row in read_export(out_dir / f"shelves_{name}_export.tsv")[1]]
        for name in CONFIG.registers
    }


def test_writes_one_export_per_register(spark, dump, out):
    export = export_catalogue(spark, dump + "/", str(out), CONFIG)
    assert {path.name for path in out.iterdir()} == {
        f"shelves_{name}_export.tsv" for name in EXPECTED_IDS
    }
    assert read_exported_ids(out) == EXPECTED_IDS
    assert read_export(export.exports["1557"]) == (HEADER, [])
    assert (export.total_records, export.counts) == (
        8,
        {name: len(ids) for name, ids in EXPECTED_IDS.items()},
    )
    record = dict(zip(HEADER, read_export(export.exports["1863a|1863b"])[1][-1]))
    expected = {
        "clean_title": "salt",
        "title": " Salt",
        "min_date": "1678-01-01",
        "max_date": "1900-01-01",
    }
    assert (
        record.items()
        >= {**expected, "source_library": "NLS", "register": "1863a|1863b"}.items()
    )


def test_exported_files_match_returned_rows(spark, awkward, out):
    lines, registers = read_tables(spark, awkward, "catalogue_lines", "register_years")
    export = export_catalogue(
        spark, restore_dump(lines), str(out), ExportConfig.from_table(registers)
    )
    rows = export.rows.collect()
    for register, path in export.exports.items():
        assert read_export(path) == (
            HEADER,
            to_export_rows([row for row in rows if row.register == register]),
        )


def test_export_of_dump_restored_in_parts_matches_reference_sql(
    spark, awkward, settings, out
):
    lines, registers = read_tables(spark, awkward, "catalogue_lines", "register_years")
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 40,
        }
    ):
        dump = restore_dump(lines)
    assert HadoopFileSystem(spark).is_flat(dump)
    export = export_catalogue(spark, dump, str(out), ExportConfig.from_table(registers))
    assert_matches_sql(export.rows, awkward, CATALOGUE_EXPORT_JOB_SQL)


def test_years_are_not_clamped_without_year_bounds(spark, dump, out):
    write_dump(Path(dump), {"part_03.txt": [dump_line("Old", "1450-5623")]})
    export = export_catalogue(spark, dump, str(out), replace(CONFIG, year_bounds=None))
    record = dict(zip(HEADER, read_export(export.exports["1863a|1863b"])[1][-1]))
    assert (record["min_date"], record["max_date"]) == ("1450-01-01", "5623-01-01")


def test_rerun_overwrites_only_export_files(spark, dump, out):
    export_catalogue(spark, dump, str(out), CONFIG)
    (out / "notes.md").write_text("mine")
    legacy_export = export_catalogue(
        spark, dump, str(out), replace(CONFIG, skip_first_record=True)
    )
    assert read_exported_ids(out)["1863a|1863b"] == ["NLS:01:0", "NLS:01:1", "NLS:01:2"]
    assert legacy_export.total_records == 6
    assert (out / "notes.md").read_text() == "mine"


def test_debug_writes_snapshots_only_to_output_folder(spark, dump, tmp_path, out):
    input_before = snapshot_folder(tmp_path / "shelves")
    export = export_catalogue(spark, dump, str(out), CONFIG, debug=True)
    assert read_exported_ids(out) == EXPECTED_IDS
    assert snapshot_folder(tmp_path / "shelves") == input_before
    assert len(list((out / "snapshots").iterdir())) == 6 + len(CONFIG.registers)
    assert read_export(export.snapshots["filtered_1557"]) == (
        ["id", *CLEANED_COLUMNS],
        [],
    )
    assert read_export(export.snapshots["datetypes"])[1][-1] == [
        "02:0",
        "1",
        "",
        "",
        "1900",
    ]


def test_duplicate_id_is_reported_before_export(spark, dump, tmp_path, out):
    write_dump(tmp_path / "shelves", {"part_102.txt": [dump_line("Clash", "1863")]})
    with pytest.raises(DuplicateIdError, match="NLS:02:0"):
        export_catalogue(spark, dump, str(out), CONFIG)
    assert [path.name for path in out.iterdir()] == ["repeated_ids.tsv"]
    assert read_export(out)[1] == [["NLS", "1863a|1863b", "NLS:02:0", "2"]]


@pytest.mark.parametrize(
    "registers, tolerance",
    [
        ({}, 1),
        (None, 1),
        ({"a": "1863"}, 1),
        ({1863: 1863}, 1),
        *(({"a": 1}, bad) for bad in (None, "1", -1, True)),
    ],
)
def test_rejects_invalid_config_parameters(registers, tolerance):
    with pytest.raises(ConfigError):
        ExportConfig(registers, tolerance)


def test_loads_config_from_json_or_python_literal(tmp_path):
    (tmp_path / "a.json").write_text(
        '{"NLS": {"registers": {"x": 1850, "y": null}, "date_range": 2}}'
    )
    (tmp_path / "a.py").write_text(
        '{"NLS": {"registers": {"x": 1850, "y": None}, "date_range": 2.}}'
    )
    for name in ("a.json", "a.py"):
        assert ExportConfig.from_file(str(tmp_path / name)) == ExportConfig(
            {"x": 1850, "y": None}, 2
        )


@pytest.mark.parametrize(
    "text",
    [
        '{"NLS": {"registers" {}}}',
        '{"XYZ": {}}',
        '{"NLS": {"registers": {"x": 1}}}',
        "f()",
    ],
)
def test_rejects_invalid_config_file(tmp_path, text):
    (tmp_path / "config.py").write_text(text)
    with pytest.raises(ConfigError):
        ExportConfig.from_file(str(tmp_path / "config.py"))


def test_resumed_export_skips_finished_files(spark, dump, tmp_path, out):
    first_run = resume_catalogue_export(
        spark, dump, str(out), CONFIG, files_per_step=2, max_steps=1
    )
    assert collect_sorted_rows(first_run.finished_files, "file_name") == [
        ("blank.txt",),
        ("part_01.txt",),
    ]
    write_dump(tmp_path / "shelves", {"part_01.txt": [dump_line("Never read", "1557")]})
    resume_catalogue_export(spark, dump, str(out), CONFIG)
    assert read_exported_ids(out) == EXPECTED_IDS

    completed_snapshot = snapshot_folder(out)
    resume_catalogue_export(spark, dump, str(out), CONFIG)
    assert snapshot_folder(out) == completed_snapshot
    with pytest.raises(ConfigError):
        resume_catalogue_export(spark, dump, str(out), replace(CONFIG, tolerance=2))
    with pytest.raises(ConfigError):
        export_catalogue(spark, dump, str(out), CONFIG)


@pytest.mark.parametrize("moves_before_failure", [0, 1, 3])
def test_resume_after_failure_exports_rows_exactly_once(
    spark, dump, out, monkeypatch, moves_before_failure
):
    original_move = HadoopFileSystem.move
    call_counter = count()

    def failing_move(fs, source, target):
        if next(call_counter) == moves_before_failure:
            raise OSError("lost the file system")
        original_move(fs, source, target)

    monkeypatch.setattr(HadoopFileSystem, "move", failing_move)
    with pytest.raises(OSError):
        resume_catalogue_export(spark, dump, str(out), CONFIG)
    resume_catalogue_export(spark, dump, str(out), CONFIG)
    assert read_exported_ids(out) == EXPECTED_IDS


def test_files_sharing_id_prefix_are_counted_separately_and_checked_for_duplicates(
    spark, tmp_path, out
):
    files = {
        "a_07.txt": [dump_line("Salt", "1863")],
        "b_07.txt": [dump_line("Sea"), dump_line("Tides", "1863")],
    }
    dump = write_dump(tmp_path / "shelves", files)
    counts = resume_catalogue_export(
        spark, dump, str(out), CONFIG, files_per_step=1
    ).rows_by_file()
    assert_same_rows(
        collect_sorted_rows(counts.filter("exported_rows > 0")),
        [
            ("a_07.txt", "1863a|1863b", 1, 0, 0),
            ("b_07.txt", "1863a|1863b", 1, 1, 1),
            ("b_07.txt", "undated", 1, 0, 0),
        ],
    )
    write_dump(tmp_path / "shelves", {"c_07.txt": [dump_line("Clash", "1864")]})
    with pytest.raises(DuplicateIdError):
        resume_catalogue_export(spark, dump, str(out), CONFIG)
    assert read_exported_ids(out)["1863a|1863b"] == ["NLS:07:0", "NLS:07:1"]
