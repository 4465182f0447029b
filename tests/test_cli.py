"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from shelfmark.cli import main
from shelfmark.queries.registry import all_queries
from shelfmark.schema import REQUIRED_HEADERS
from tests.files import dump_line, read_csv, read_export, write_dump

CONFIG = str(Path(__file__).parent.parent / "examples" / "registers.json")

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inputs(tmp_path):
    register_lines = [
        ",".join(REQUIRED_HEADERS),
        "1863b,1,1,1,Tides vol 2,Pell",
        "1863b,1,1,2,Salt,do",
    ]
    return write_dump(
        tmp_path / "in",
        {"a_01.txt": [dump_line("TIDES.", "c1864")], "page.csv": register_lines},
    )


@pytest.mark.parametrize("options", [[], ["--resumable"]])
def test_catalogue(inputs, tmp_path, options):
    assert main(["catalogue", inputs, str(tmp_path / "out"), CONFIG, *options]) == 0
    assert [
        row[:2] for row in read_export(tmp_path / "out" / "in_1863b_export.tsv")[1]
    ] == [["NLS:01:0", "tides"]]


def test_register(inputs, tmp_path):
    assert main(["register", f"{inputs}/page.csv", str(tmp_path / "out")]) == 0
    assert [row[0] for row in read_csv(tmp_path / "out" / "page_export.csv")] == [
        "id",
        "1863b:0",
        "1863b:1",
    ]


def test_match(inputs, tmp_path):
    assert main(["match", inputs, inputs, str(tmp_path / "out")]) == 0
    header, rows = read_export(tmp_path / "out" / "matches.tsv")
    assert header == [
        "file_name",
        "row_no",
        "id",
        "clean_title",
        "match_count",
        "first_match_id",
    ]
    assert rows == [
        ["page.csv", "0", "1863b:0", "tides", "1", "NLS:01:0"],
        ["page.csv", "1", "1863b:1", "salt", "0", ""],
    ]


def test_libraries(awkward, tmp_path):
    assert (
        main(
            [
                "libraries",
                f"{awkward}/library_records.parquet",
                str(tmp_path),
                CONFIG,
                "--drop",
                "rights",
            ]
        )
        == 0
    )
    assert "rights" not in read_export(tmp_path / "library_exports")[0]


def test_query_and_list(spark, awkward, tmp_path, capsys):
    assert (
        main(["query", "clean_titles", awkward, str(tmp_path / "titles")])
        == main(["list"])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "titles")).columns == [
        "record_id",
        "title",
        "clean_title",
    ]
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_invalid_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["catalogue", str(tmp_path), str(tmp_path / "out"), CONFIG]) == 1
    assert "no *.txt file" in capsys.readouterr().err
