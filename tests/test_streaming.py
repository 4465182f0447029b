"""Streaming jobs neither lose nor double anything when they fail after storing a batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import monotonically_increasing_id

from shelfmark.config import ExportConfig
from shelfmark.plans.catalogue_export import export_catalogue
from shelfmark.queries import streams
from shelfmark.queries.registry import get_reference_sql
from shelfmark.schema import REQUIRED_HEADERS
from shelfmark.sources.tables import SCHEMAS, read_table, read_tables
from shelfmark.streaming.exports import CatalogueExportStream, RegisterIntake
from shelfmark.streaming.inbox import replay, read_parquet_stream
from shelfmark.streaming.job import AppendStreamJob
from shelfmark.streaming.matches import EntryMatchStream, FoundEntryAlerts
from shelfmark.streaming.monitors import (
    DuplicateIdWatch,
    RegisterCountStream,
    ReviewProgress,
)
from tests.comparison import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    largest_task_share,
    collect_sorted_rows,
)
from tests.files import dump_line, read_csv, write_dump

# For each job: the query that states its result, the table that streams, and the tables that stand still.
JOBS = {
    RegisterIntake: (streams.stream_register_intake, "register_files", ()),
    DuplicateIdWatch: (streams.stream_duplicate_ids, "library_records", ()),
    ReviewProgress: (streams.stream_review_progress, "match_reviews", ()),
    EntryMatchStream: (
        streams.stream_entry_matches,
        "register_entries",
        ("library_records",),
    ),
    FoundEntryAlerts: (
        streams.stream_found_entries,
        "record_changes",
        ("register_entries", "library_records"),
    ),
    RegisterCountStream: (
        streams.stream_register_counts,
        "record_changes",
        ("library_records", "register_years", "libraries"),
    ),
}


def fail_before_commit(job, stream) -> None:
    """Run the job so that its batch is stored but Spark does not learn of it, and so will replay it."""
    write_batch = job.write_batch

    def write_then_fail(batch, batch_id):
        write_batch(batch, batch_id)
        raise OSError("lost the machine")

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        job.catch_up(stream)


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_a_replayed_batch_and_a_shuffled_feed_change_nothing(
    spark, awkward, tmp_path, job_class
):
    query, feed_name, still = JOBS[job_class]
    feed = read_table(spark, awkward, feed_name)
    inbox = str(tmp_path / "inbox")
    early = monotonically_increasing_id() % 2 == 0

    def new_job():
        return job_class(
            *(read_tables(spark, awkward, *still) or [spark]), str(tmp_path / "job")
        )

    feed.filter(early).write.parquet(f"{inbox}/first")
    stream = read_parquet_stream(spark, inbox, feed.schema)
    fail_before_commit(new_job(), stream)
    feed.filter(~early).write.parquet(f"{inbox}/second")
    job = new_job()
    job.catch_up(stream)
    assert_matches_sql(job.read(), awkward, get_reference_sql(query))


def test_intake_exports_good_files_and_quarantines_bad_ones_unchanged(
    spark, awkward, tmp_path
):
    files = read_table(spark, awkward, "register_files")
    job = RegisterIntake(spark, str(tmp_path))
    log = dict(
        collect_sorted_rows(
            replay(job, files, "received_at", batches=2), "file_name", "status"
        )
    )
    exported = {
        name.replace(".csv", "_export.csv")
        for name, status in log.items()
        if status == "exported"
    }
    assert {path.name for path in (tmp_path / "exports").iterdir()} == exported
    refused = [
        row
        for row in collect_sorted_rows(files, "file_name", "csv_text")
        if log[row[0]] == "refused"
    ]
    assert (
        collect_sorted_rows(job.quarantine.read(), "file_name", "csv_text") == refused
    )


def test_dump_files_are_exported_once_and_a_repeated_id_fails_the_stream(
    spark, tmp_path
):
    inbox = write_dump(
        tmp_path / "inbox",
        {"a_01.txt": [dump_line("Salt", "1700"), dump_line("Sea", "1863")]},
    )

    def new_job():
        return CatalogueExportStream(
            spark, inbox, str(tmp_path / "out"), ExportConfig({"1863b": 1863}, 1)
        )

    stream = new_job().arrivals()
    fail_before_commit(new_job(), stream)
    write_dump(
        tmp_path / "inbox",
        {
            "a_02.txt": [dump_line("Tides", "1864")],
            "a_03.bak": [dump_line("Old", "1863")],
        },
    )
    new_job().catch_up(stream)
    write_dump(tmp_path / "inbox", {"b_02.txt": [dump_line("Clash", "1862")]})
    with pytest.raises(StreamingQueryException, match="NLS:02:0"):
        new_job().catch_up(stream)
    assert collect_sorted_rows(new_job().read(), "id", "clean_title") == [
        ("NLS:01:1", "sea"),
        ("NLS:02:0", "tides"),
    ]


def test_a_running_stream_exports_long_and_oddly_named_files_like_the_batch_job(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    config = ExportConfig({"1863b": 1863}, 1)
    inbox.mkdir()
    job = CatalogueExportStream(spark, str(inbox), str(tmp_path / "out"), config)
    arrivals = {"_b_02.txt": [], "long [1].txt": ["Title: undated"] * 250_000}
    query = job.start(job.arrivals(), "200 milliseconds")
    try:
        for number, (name, lines) in enumerate(arrivals.items(), 1):
            write_dump(tmp_path, {name: [*lines, dump_line("Salt", "1863")]})
            (tmp_path / name).rename(inbox / name)
            query.processAllAvailable()
            assert job.read().count() == number
    finally:
        query.stop()
    batch = export_catalogue(spark, str(inbox), str(tmp_path / "batch"), config)
    assert (
        collect_sorted_rows(job.read(), "id")
        == collect_sorted_rows(batch.rows, "id")
        == [("NLS:02:0",), ("NLS:long [1]:250000",)]
    )


def test_a_file_never_replaces_the_export_of_another_with_the_same_stem(
    spark, tmp_path
):
    def text(name: str) -> str:
        return ",".join(REQUIRED_HEADERS) + f"\n1863,1,1,1,{name},Pell"

    job = RegisterIntake(spark, str(tmp_path))
    for batch_id, names in enumerate([["a.csv"], ["a.CSV", "b.csv", "b.txt"]]):
        files = spark.createDataFrame(
            [(name, None, text(name)) for name in names], SCHEMAS["register_files"]
        )
        job.write_batch(files, batch_id)
    exports = tmp_path / "exports"
    assert {
        str(path.relative_to(exports)): read_csv(path)[1][5]
        for path in exports.rglob("*.csv")
    } == {
        "a_export.csv": "a.csv",
        "b_export.csv": "b.csv",
        "same_stem/a.CSV_export.csv": "a.CSV",
        "same_stem/b.txt_export.csv": "b.txt",
    }
    assert (
        collect_sorted_rows(job.read(), "status", "exported_rows")
        == [("exported", 1)] * 4
    )


def test_the_finds_of_a_hot_title_are_spread_over_tasks(spark, settings, tmp_path):
    title = "if(id % 2 = 0, 'tides', translate(string(id), '0123456789', 'abcfghijkl'))"
    entries = spark.range(0, 30_000, 1, 8).selectExpr(
        "id entry_id", "'1863' register_year", f"{title} book_title"
    )
    changes = spark.range(0, 30_000, 1, 8).selectExpr(
        "id change_id",
        "id record_id",
        "'CAL' library",
        "localtimestamp() changed_at",
        "'1863' date",
        f"{title} title",
    )
    with settings(LARGE_DATA_SETTINGS):
        finds = FoundEntryAlerts(entries, changes.limit(0), str(tmp_path)).finds_in(
            changes
        )
        assert largest_task_share(finds) < 0.1
        assert collect_sorted_rows(finds.groupBy("find_count").count()) == [
            (1, 15_000),
            (15_000, 15_000),
        ]


def test_forty_appended_batches_write_each_row_once(spark, tmp_path):
    class Copy(AppendStreamJob):
        schema = "id bigint"

        def rows_for(self, batch):
            return batch

    job = Copy(spark, str(tmp_path))
    for batch_id in [*range(40), 39]:
        job.write_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert job.read().count() == len(list(tmp_path.rglob("*.parquet"))) == 40
    assert issubclass(EntryMatchStream, AppendStreamJob)
