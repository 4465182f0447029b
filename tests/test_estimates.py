"""Tests that sketches, Bloom filters and samples stay within their stated error bounds."""

import math
from collections import Counter
from itertools import product

import pytest

from shelfmark.matching import variants
from shelfmark.operators.cleaning import clean_records
from shelfmark.plans.holdings_screen import save_title_bloom_filters
from shelfmark.queries import shared_sql as sql
from shelfmark.queries.grouping import approx_title_variants
from shelfmark.queries.matching import approx_holdings_screen
from shelfmark.queries.profiles import approx_distinct_titles, approx_year_quantiles
from shelfmark.queries.registers import transcription_check_sample
from shelfmark.reports.register_audit import sample_for_proofreading
from shelfmark.sources.tables import read_table
from tests.comparison import (
    get_executed_plan,
    collect_sorted_rows,
    fetch_sql_rows,
    stored_plans,
)


@pytest.fixture(params=["awkward", "sample"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_titles_are_within_tolerance(spark, warehouse):
    exact = fetch_sql_rows(
        warehouse,
        f"""SELECT register, coalesce(library, '*'), count(*), count(DISTINCT clean_title)
            FROM {sql.taken(sql.RECORDS)} WHERE clean_title <> '' GROUP BY register, ROLLUP (library)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_distinct_titles(spark, warehouse))
    }
    assert set(estimates) == {row[:3] for row in exact}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_year_quantile_rank_error_is_within_one_percent(spark, warehouse):
    exact = fetch_sql_rows(
        warehouse,
        f"""SELECT library, coalesce(lower(trim(type)), ''), count(*), list(min_date)
            FROM {sql.RECORDS} WHERE min_date IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_year_quantiles(spark, warehouse))
    }
    assert set(estimates) == {row[:3] for row in exact}
    for *group, years in exact:
        for quantile, year in zip(
            (0.1, 0.5, 0.9), estimates[tuple(group)], strict=True
        ):
            assert year in years
            assert (
                sum(other < year for other in years)
                <= (quantile + 0.01) * len(years) + 1
            )
            assert (
                sum(other <= year for other in years)
                >= (quantile - 0.01) * len(years) - 1
            )


def test_holdings_screen_has_no_false_negatives_and_few_false_positives(
    spark, warehouse
):
    exact = fetch_sql_rows(
        warehouse,
        f"""SELECT entry_id, library, clean_title, list_contains(titles, clean_title)
            FROM {sql.ENTRIES}, (SELECT library, list(clean_title) AS titles FROM {sql.RECORDS} GROUP BY 1)
            WHERE clean_title <> ''""",
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_holdings_screen(spark, warehouse))
    }
    assert set(estimates) == {row[:2] for row in exact}
    assert all(estimates[row[:2]] for row in exact if row[3])
    false_positive_flags = {row[1:3]: estimates[row[:2]] for row in exact if not row[3]}
    assert sum(false_positive_flags.values()) <= max(
        5, 0.02 * len(false_positive_flags)
    )


def test_saved_bloom_filters_contain_no_text_except_library_code(
    spark, awkward, tmp_path
):
    save_title_bloom_filters(
        clean_records(read_table(spark, awkward, "library_records")), str(tmp_path)
    )
    for path in tmp_path.iterdir():
        assert [
            name
            for name, dtype in spark.read.parquet(str(path)).dtypes
            if dtype != "bigint"
        ] == ["library"]


@pytest.mark.parametrize("max_bucket", [variants.MAX_BUCKET, 1])
def test_title_variants_have_perfect_precision_and_high_recall(
    spark, warehouse, monkeypatch, max_bucket
):
    monkeypatch.setattr(variants, "MAX_BUCKET", max_bucket)
    titles = fetch_sql_rows(
        warehouse,
        f"SELECT DISTINCT clean_title FROM {sql.RECORDS} WHERE length(clean_title) > 2",
    )
    trigrams = [
        (title, {title[i : i + 3] for i in range(len(title) - 2)}) for title, in titles
    ]
    candidates = (
        (a, b, x, y)
        for a, x in trigrams
        for b, y in trigrams
        if a < b and 0.8 <= len(x) / len(y) <= 1.25
    )
    true_pairs = {
        (a, b, len(x & y) / len(x | y))
        for a, b, x, y in candidates
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    }
    actual_pairs = collect_sorted_rows(approx_title_variants(spark, warehouse))
    assert set(actual_pairs) <= true_pairs
    assert len(set(actual_pairs)) == len(actual_pairs) >= 0.95 * len(true_pairs) > 0


@pytest.fixture
def stock_titles(spark, tmp_path):
    """Return Parquet-backed synthetic titles that share a prefix and differ only in the final name."""
    names = map(
        "".join,
        product(
            ["lei", "mor", "dun", "kel"],
            ["th", "bar", "so"],
            ["", "e", "wick", "minster"],
        ),
    )
    titles = [(f"annual report of the harbour board of {name}",) for name in names]
    spark.createDataFrame(titles, "clean_title string").write.parquet(
        str(tmp_path / "titles")
    )
    return spark.read.parquet(str(tmp_path / "titles"))


def test_variant_search_does_not_broadcast_small_inputs(spark, stock_titles):
    with stored_plans(spark) as plans:
        plans.append(get_executed_plan(variants.title_variants(stock_titles)))
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_splitting_and_tiling_oversized_buckets_preserves_variants(
    stock_titles, monkeypatch
):
    baseline = collect_sorted_rows(variants.title_variants(stock_titles))
    monkeypatch.setattr(variants, "MAX_CROWD", 4)
    assert collect_sorted_rows(variants.title_variants(stock_titles)) == baseline != []


def test_sample_is_proportionally_stratified_by_file(spark, warehouse):
    entries = fetch_sql_rows(
        warehouse,
        """SELECT entry_id, file_name, book_title,
                  (row_number() OVER (file ORDER BY entry_id) - 0.5) / count(*) OVER file
           FROM register_entries WINDOW file AS (PARTITION BY file_name)""",
    )
    positions = {row[:3]: row[3] for row in entries}
    sizes = Counter(row[1] for row in entries)
    sampled = collect_sorted_rows(transcription_check_sample(spark, warehouse))
    quotas = {name: math.ceil(size / 50) for name, size in sizes.items()}
    assert (
        len(set(sampled)) == len(sampled)
        and Counter(row[1] for row in sampled) == quotas
    )
    assert all(row[3] == sizes[row[1]] / quotas[row[1]] for row in sampled)
    assert abs(
        sum(positions[row[:3]] for row in sampled) / len(sampled) - 0.5
    ) <= 1.5 / math.sqrt(len(sampled))


def test_sample_depends_on_seed_but_not_partitioning(spark, sample):
    entries = read_table(spark, sample, "register_entries")
    sampled = collect_sorted_rows(sample_for_proofreading(entries, seed=7))
    assert sampled == collect_sorted_rows(
        sample_for_proofreading(entries.repartition(5, "book_title"), seed=7)
    )
    assert sampled != collect_sorted_rows(sample_for_proofreading(entries, seed=8))
