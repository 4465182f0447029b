"""Tests for register file validation and export. All entries are synthetic."""

import pytest

from shelfmark.errors import ConfigError, MissingHeadersError, NoInputError
from shelfmark.plans.register_export import export_registers
from shelfmark.schema import REGISTER_EXPORT_COLUMNS, REQUIRED_HEADERS
from shelfmark.sources.archive import restore_register_files
from shelfmark.sources.register_folder import read_register_files
from shelfmark.sources.tables import read_table
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.files import to_export_rows, read_csv, read_export

HEADER = list(REGISTER_EXPORT_COLUMNS)
VALID_CSV = (
    "\ufeffBook Title,Notes,Register Year,Register Block,Page in PDF,Line number,Publisher\r\n"
    '"Tides, ""New"" Series\nNos 4 - 5",x,1863b,1,07,1,Marlow & Pell\r\n'
    "\r\n"
    "NA,,1837,1,7.0\r\n"
    ",,,,,,\r\n"
)
INVALID_CSV = ",Register Block,Page in PDF,Line Number,Book Title,Publisher\n1863b,1,1,1,Tides,Pell\n"


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.csv").write_bytes(VALID_CSV.encode())
    return input_dir


def test_exports_register_as_single_csv_in_row_order(spark, inbox, tmp_path):
    export_registers(spark, [str(inbox / "good.csv")], str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["good_export.csv"]
    title = 'Tides, "New" Series\nNos 4 - 5'
    assert read_csv(tmp_path / "out" / "good_export.csv") == [
        HEADER,
        [
            "1863b:0",
            "1863b",
            "1",
            "07",
            "1",
            title,
            "Marlow & Pell",
            "",
            "tides new series",
        ],
        ["1837:1", "1837", "1", "7.0", "", "NA", "", "", "na"],
        [""] * len(HEADER),
    ]


def test_rerun_overwrites_export_and_debug_writes_snapshot(spark, inbox, tmp_path):
    export_registers(spark, [str(inbox)], str(tmp_path / "out"), debug=True)
    assert read_csv(tmp_path / "out" / "snapshots" / "good_clean_titles.csv")[1][
        :2
    ] == ["0", "tides new series"]
    (inbox / "good.csv").write_text(",".join(REQUIRED_HEADERS))
    export_registers(spark, [str(inbox)], str(tmp_path / "out"))
    assert read_csv(tmp_path / "out" / "good_export.csv") == [HEADER]


@pytest.mark.parametrize("text", [INVALID_CSV, ""])
def test_missing_header_error_lists_all_required_headers(spark, inbox, tmp_path, text):
    (inbox / "bad.csv").write_text(text)
    with pytest.raises(MissingHeadersError, match="bad.csv") as exc_info:
        export_registers(spark, [str(inbox)], str(tmp_path / "out"))
    assert all(header in str(exc_info.value) for header in REQUIRED_HEADERS)
    assert not (tmp_path / "out").exists()


def test_rejects_missing_inputs_and_duplicate_export_names(spark, inbox, tmp_path):
    with pytest.raises(NoInputError):
        export_registers(spark, [str(inbox / "missing.csv")], str(tmp_path / "out"))
    (inbox / "good.txt").write_text(VALID_CSV)
    with pytest.raises(ConfigError):
        export_registers(spark, [f"{inbox}/good.*"], str(tmp_path / "out"))


def test_each_export_matches_its_source_file_rows(spark, awkward, tmp_path):
    files = read_table(spark, awkward, "register_files")
    export = export_registers(
        spark, [restore_register_files(files)], str(tmp_path), strict=False
    )
    rejected = {row[0] for row in read_export(tmp_path / "refused_files.tsv")[1]}
    assert (
        rejected
        == {row.file_name for row in export.refused.collect()}
        == {"empty.csv", "mark.csv", "wrong.csv"}
    )

    rows = export.rows.collect()
    accepted = {row.file_name for row in files.collect()} - rejected
    assert len(list(tmp_path.glob("*_export.csv"))) == len(accepted)
    for name in accepted:
        header, *actual = read_csv(tmp_path / name.replace(".csv", "_export.csv"))
        assert (header, sorted(actual)) == (
            HEADER,
            to_export_rows([row[2:] for row in rows if row.file_name == name]),
        )


def test_detects_empty_files_without_shuffling_file_content(spark, inbox, settings):
    (inbox / "empty.csv").touch()
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        files = read_register_files(spark, str(inbox))
        assert collect_sorted_rows(files) == [
            ("empty.csv", ""),
            ("good.csv", VALID_CSV),
        ]
        text_branch, _, name_branch = get_executed_plan(files).partition("Join")
    assert (
        "content" in text_branch
        and "Exchange" not in text_branch
        and "content" not in name_branch
    )
