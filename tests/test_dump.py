"""Tests for reading dump files. The malformed lines are synthetic."""

from xml.etree import ElementTree

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from shelfmark.errors import NoInputError
from shelfmark.functions.ids import id_prefix
from shelfmark.operators.dump import parse_fields
from shelfmark.operators.xml_sections import parse_xml_lines
from shelfmark.plans.quarantine import import_xml_sections, quarantine_faulty_lines
from shelfmark.plans.union_store import store_union_catalogue
from shelfmark.schema import FIELDS
from shelfmark.sources.dump_folder import read_dump
from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.named_files import write_named_files
from shelfmark.sources.tables import read_table, read_tables
from tests.comparison import (
    assert_same_rows,
    evaluate,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.files import dump_line, write_dump


def test_fields_are_read_by_position(spark):
    expected_by_line = {
        "   Title: Tides: a tale\tWrong key: Pell\tno colon\t\tDate:": (
            " Tides: a tale",
            " Pell",
            "",
            None,
            "",
        ),
        '"Title: a\ttab, ""quoted"""\tCreator: 8" wide\t""': (
            ' a\ttab, "quoted"',
            ' 8" wide',
            None,
            None,
            None,
        ),
        '"Title: never closed\tCreator: Pell': (
            " never closed",
            " Pell",
            None,
            None,
            None,
        ),
    }
    lines = [*expected_by_line, dump_line("Tides", source="last") + "\t\tsurplus"]
    records = parse_fields(
        spark.createDataFrame([(line,) for line in lines], "line_text string")
    )
    *malformed_rows, extra_fields_row = records.collect()
    assert records.columns == list(FIELDS)
    assert [tuple(record)[:5] for record in malformed_rows] == list(
        expected_by_line.values()
    )
    assert (
        extra_fields_row.title,
        extra_fields_row.creator,
        extra_fields_row.source,
    ) == (" Tides", " ", " last")


def test_id_prefix_is_file_number_or_stem(spark):
    prefixes = {
        "a_01.txt": "01",
        "x_134.txt": "34",
        "x_7.txt": "x_7",
        "12.txt.txt": "12.txt",
        "a b.txt": "a b",
    }
    assert evaluate(spark, id_prefix(col("text")), list(prefixes)) == list(
        prefixes.values()
    )


@pytest.mark.parametrize("split_bytes", [1_500, 7_001, 1 << 27])
def test_row_numbers_are_independent_of_input_split_size(
    spark, settings, tmp_path, split_bytes
):
    files = {
        name: [
            dump_line(f"{name} {n}" + "é" * (n % 50) ** 2) if n % 7 else " \t"
            for n in range(size)
        ]
        for name, size in {"a_01.txt": 60, "b.txt": 15, "empty.txt": 0}.items()
    }
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    ):
        actual = collect_sorted_rows(
            read_dump(spark, write_dump(tmp_path, files)),
            "file_name",
            "row_no",
            "line_text",
        )
    assert_same_rows(
        actual,
        [
            (name, *row)
            for name in files
            for row in enumerate(filter(str.strip, files[name]))
        ],
    )


def test_reads_only_top_level_txt_files(spark, tmp_path):
    included = ["a.txt", "_b.txt", "c [1]+%20.txt"]
    excluded = ["d.TXT", "e.bak", "sub/f.txt", "year=1863/g.txt", "h.txt/i.txt"]
    folder = write_dump(
        tmp_path / "dump {1}", {name: [dump_line(name)] for name in included + excluded}
    )
    assert_same_rows(
        collect_sorted_rows(read_dump(spark, folder), "file_name", "line_text"),
        [(n, dump_line(n)) for n in included],
    )


def test_strips_byte_order_mark_and_crlf(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"\xef\xbb\xbfone\r\n\r\ntw\ro\nthree")
    assert collect_sorted_rows(
        read_dump(spark, str(tmp_path)), "row_no", "line_text"
    ) == [(0, "one"), (1, "tw\ro"), (2, "three")]


@pytest.mark.parametrize("folder", ["dump", "missing"])
def test_rejects_folder_without_dump_files(spark, tmp_path, folder):
    write_dump(tmp_path / "dump", {"a.xml": ["<records>"]})
    with pytest.raises(NoInputError):
        read_dump(spark, str(tmp_path / folder))


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    lines = spark.createDataFrame(
        [("../escaped.txt", 0, "x")], "file_name string, position int, line string"
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_named_files(lines, str(tmp_path / "inside"))
    assert not (tmp_path / "escaped.txt").exists()


def test_writes_named_files_to_hadoop_filesystem(spark, settings, tmp_path):
    rows = [
        (name, -number, f"é {number}")
        for name in ("a 100%.txt", "b=1.txt")
        for number in range(500)
    ]
    lines = spark.createDataFrame(rows, "file_name string, position int, line string")
    (tmp_path / "b=1.txt").write_text("from an earlier run")
    with settings({"fs.viewfs.mounttable.shelves.link./mounted": tmp_path.as_uri()}):
        write_named_files(lines, "viewfs://shelves/mounted")
    text = "".join(f"é {number}\n" for number in reversed(range(500)))
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        "a 100%.txt": text,
        "b=1.txt": text,
    }


def test_merges_part_files_from_multiple_tasks_on_hadoop_filesystem(
    spark, settings, tmp_path, monkeypatch
):
    lines = spark.range(2_000).selectExpr(
        "'a.txt' AS file_name", "-id AS position", "string(id) AS line"
    )
    part_files = []
    original_find = HadoopFileSystem.find

    def find_spy(*args) -> list[str]:
        part_files.extend(paths := original_find(*args))
        return paths

    monkeypatch.setattr(HadoopFileSystem, "find", find_spy)
    mount_config = {"fs.viewfs.mounttable.stacks.link./mounted": tmp_path.as_uri()}
    with settings(
        mount_config | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_named_files(lines, "viewfs://stacks/mounted")
    assert len(part_files) > 1
    assert (tmp_path / "a.txt").read_text() == "".join(
        f"{number}\n" for number in reversed(range(2_000))
    )


def _parse_single_line(line: str) -> tuple:
    try:
        record = ElementTree.fromstring(line)
    except ElementTree.ParseError:
        return False, *[None] * len(FIELDS)
    field_texts = (
        [(child.text or "").strip(" \t") for child in record.findall(field)]
        for field in FIELDS
    )
    return True, *(" ".join(filter(None, texts)) or None for texts in field_texts)


@pytest.mark.parametrize("warehouse", ["awkward", "sample"])
def test_xml_parsing_matches_elementtree(spark, request, tmp_path, warehouse):
    warehouse = request.getfixturevalue(warehouse)
    lines = fetch_sql_rows(
        warehouse,
        "FROM catalogue_lines WHERE file_name LIKE '%.xml' AND line_text LIKE '<record>%'",
    )
    parsed = import_xml_sections(
        read_table(spark, warehouse, "catalogue_lines"), str(tmp_path / "bad")
    )
    assert_same_rows(
        collect_sorted_rows(parsed),
        [(name, line_no, *_parse_single_line(text)) for name, line_no, text in lines],
    )
    malformed = [line for line in lines if not _parse_single_line(line[2])[0]]
    assert malformed
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "bad"))), malformed
    )


def test_xml_parsing_matches_elementtree_for_truncated_or_corrupt_lines(spark):
    xml = '<record><title n="1"> A &amp; &#66;</title><x><y/></x><date><![CDATA[<1>]]></date><!--c--></record> '
    texts = {
        xml[:i] + suffix
        for i in range(8, len(xml))
        for suffix in ("", xml[i + 1 :], "&" + xml[i:])
    }
    lines = spark.createDataFrame(
        [("a.xml", text) for text in texts], "file_name string, line_text string"
    )
    assert_same_rows(
        collect_sorted_rows(parse_xml_lines(lines)),
        [("a.xml", text, *_parse_single_line(text)) for text in texts],
    )


def test_faulty_lines_are_quarantined_unchanged(spark, awkward, tmp_path):
    lines = read_table(spark, awkward, "catalogue_lines")
    quarantine_faulty_lines(lines, str(tmp_path / "bad"))
    quarantined = spark.read.parquet(str(tmp_path / "bad"))
    assert {"too_short", "loses_text", "first_misplaced"} <= set(quarantined.columns)
    assert (
        set()
        < set(collect_sorted_rows(quarantined, *lines.columns))
        < set(collect_sorted_rows(lines))
    )


def test_union_catalogue_is_partitioned_by_library(spark, awkward, tmp_path):
    store_union_catalogue(
        *read_tables(spark, awkward, "catalogue_lines", "library_records"),
        str(tmp_path / "all"),
    )
    partition = spark.read.parquet(str(tmp_path / "all" / "source_library=CAL"))
    expected = fetch_sql_rows(
        awkward, "SELECT 'CAL:' || local_id FROM library_records WHERE library = 'CAL'"
    )
    assert_same_rows(collect_sorted_rows(partition, "id"), expected)


def test_rejects_non_empty_output_folder_without_modifying_it(spark, awkward, tmp_path):
    lines, records = read_tables(spark, awkward, "catalogue_lines", "library_records")
    (tmp_path / "notes.txt").write_text("kept")
    jobs = {
        quarantine_faulty_lines: [lines],
        import_xml_sections: [lines],
        store_union_catalogue: [lines, records],
    }
    for job, tables in jobs.items():
        with pytest.raises(AnalysisException, match="already exists"):
            job(*tables, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
