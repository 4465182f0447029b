"""Tests for reading and writing WARC files. All pages and records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource as filters
from pyspark.sql.types import StructType

from shelfmark.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from shelfmark.llm.warc_records import RecordReader, encode_record
from shelfmark.llm.warc_source import SCHEMA, WarcPushdownReader, WarcReader, read_warc
from shelfmark.llm.web_archive import archive_pages, read_pages
from tests.comparison import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns

BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 3\r\n\r\n",
    random.Random(0).randbytes(300_000),
    b"\r\n\r\n",
    b"last",
]
MEMBERS = [
    encode_record({"WARC-Type": "resource", "X-No": str(i)}, block)
    for i, block in enumerate(BLOCKS)
]
UNCOMPRESSED_RECORDS = list(map(gzip.decompress, MEMBERS))
LAYOUTS = {
    "members with lengths": b"".join(MEMBERS),
    "members without lengths": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
    "plain": b"".join(UNCOMPRESSED_RECORDS),
}


def corrupt_member(member: bytes) -> bytes:
    """Return the gzip member with its trailing bytes overwritten so that decompression fails."""
    return member[:-5_000] + b"\xff" * 5_000


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", ["01234", "024", "13", ""])
def test_blocks_can_be_read_or_skipped_in_any_layout(layout, wanted):
    reader = RecordReader(io.BytesIO(LAYOUTS[layout]))
    actual = [
        reader.block() if headers["x-no"] in wanted else None for headers in reader
    ]
    assert actual == [
        block if str(i) in wanted else None for i, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_error(layout):
    with pytest.raises(ValueError, match="ends inside"):
        list(RecordReader(io.BytesIO(LAYOUTS[layout][:100_000])))


def test_parses_folded_repeated_and_mixed_case_headers():
    record = (
        b"WARC/1.0\nwarc-TYPE:request\nNote: a\n\tb\nNote: c\nContent-Length: 0\n\n"
    )
    assert list(RecordReader(io.BytesIO(record))) == [
        {"warc-type": "request", "note": "a b, c", "content-length": "0"}
    ]


@pytest.fixture
def archives(tmp_path):
    response_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http",
        "WARC-Target-URI": "http://a.example/",
    }
    crawl_dir = tmp_path / "crawl 100%"
    (crawl_dir / "deeper").mkdir(parents=True)
    (crawl_dir / "a.warc.gz").write_bytes(
        corrupt_member(MEMBERS[2])
        + encode_record(response_headers, b"HTTP/1.1 404 No\r\n\r\ngone")
    )
    (crawl_dir / "deeper" / "b.warc").write_bytes(UNCOMPRESSED_RECORDS[4])
    (crawl_dir / "c.warc.gz.open").write_bytes(b"unfinished")
    return str(crawl_dir)


def test_filter_pushdown_skips_decoding_excluded_payloads(spark, archives):
    condition = "record_type = 'response' AND target_uri LIKE 'http://a.%' AND http_status = 404"
    filtered_df = read_warc(spark, archives, condition)
    assert collect_sorted_rows(filtered_df, "http_headers", "payload") == [
        ("HTTP/1.1 404 No", b"gone")
    ]
    residual_filters = "".join(
        line
        for line in get_executed_plan(filtered_df).splitlines()
        if " Filter " in line
    )
    assert "http_status" in residual_filters and "record_type" not in residual_filters


def test_pushed_filters_do_not_leak_between_queries(spark, archives):
    schema = "record_type string, content_length long"
    filtered_df = read_warc(spark, archives, "content_length > 0", schema)
    for records_df in (filtered_df, spark.read.load(archives, "warc", schema)):
        responses_df = records_df.filter("record_type = 'response'")
        others_df = records_df.filter("record_type <> 'response'")
        assert (
            responses_df.count(),
            records_df.count(),
            responses_df.union(others_df).count(),
        ) == (1, 3, 3)


@pytest.mark.parametrize(
    "condition, count",
    [
        (filters.IsNull(("target_uri",)), 2),
        (filters.Not(filters.StringContains(("target_uri",), "b.example")), 1),
        (filters.Not(filters.In(("record_type",), ("request", None))), 0),
        (filters.Not(filters.EqualNullSafe(("target_uri",), "http://a.example/")), 2),
        (filters.GreaterThan(("content_length",), 4), 2),
    ],
)
def test_header_filters_follow_sql_null_semantics(spark, archives, condition, count):
    reader = WarcPushdownReader(
        archives, StructType.fromDDL("record_type string"), partition_bytes=1_000
    )
    assert reader.pushFilters([condition]) == [] and len(reader.partitions()) == 2
    assert (
        sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == count
    )


def test_corrupt_file_error_includes_file_name(spark, archives):
    reader = WarcReader(archives, StructType.fromDDL(SCHEMA), partition_bytes=2**27)
    with pytest.raises(ValueError, match="a.warc.gz"):
        list(reader.read(*reader.partitions()))


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    long_page = "<p>long</p>" * 300_000
    rows = [
        (7, "http://a.example/", page),
        (3, None, page),
        (None, "http://b.example/", page),
        (4, "c", long_page),
    ]
    rows += [(1, "d", None), (2, "e", ""), (5, "f", "x"), (6, "g", "x"), rows[0]]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    archive_pages(pages_df, str(tmp_path), min_dedup_bytes=1)
    original_ids = {7: 3, None: 3, 6: 5}
    record_metadata = [
        (
            ("revisit", original_ids[row[0]])
            if row[0] in original_ids
            else ("response", None)
        )
        for row in rows
    ]
    expected = [
        (page_id, url, *metadata, html or "")
        for (page_id, url, html), metadata in zip(rows, record_metadata)
    ]
    assert_same_rows(collect_sorted_rows(read_pages(spark, str(tmp_path))), expected)

    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert archive_bytes.count(page.encode()) == 1
    assert (
        archive_bytes.count(
            b"sha1:" + base64.b32encode(hashlib.sha1(page.encode()).digest())
        )
        == 4
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], "page_id long, url string, html string"),
        str(tmp_path / "none"),
    )
    assert collect_sorted_rows(read_pages(spark, str(tmp_path / "none"))) == []


def test_sample_round_trip_matches_reference_sql(spark, sample):
    assert_same_rows(
        collect_sorted_rows(warc_round_trip(spark, sample)),
        run_corpus_sql(sample, WARC_ROUND_TRIP_SQL),
    )
