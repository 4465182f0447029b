"""Reports on library holdings by year and register, and their overlap. Inputs are cleaned records."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfmark.functions.text import normalise_code, words
from shelfmark.functions.years import EXPORT_YEARS, is_undated, year_gap
from shelfmark.matching.exact import has_title
from shelfmark.operators.selection import join_registers
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.scratch import materialise
from shelfmark.sources.tables import collect_lookup_table

SWEEP_TOLERANCES = (0, 1, 2, 5, 10)
ALL_LIBRARIES = "*"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def count_shared_titles(
    holdings: DataFrame, registers: DataFrame, libraries: DataFrame
) -> DataFrame:
    """Count each library's distinct titles and the shared titles, per register and pair in `libraries`.

    Titles are pre-aggregated by their set of holding libraries, so the pairwise comparison only runs
    on a small table of counts.
    """
    library_codes = sorted(row.library for row in collect_lookup_table(libraries))
    counts_by_holders = (
        join_registers(
            holdings.filter(has_title() & col("library").isin(library_codes)), registers
        )
        .groupBy("register", "clean_title")
        .agg(sort_array(collect_set("library")).alias("holders"))
        .groupBy("register", "holders")
        .count()
    )
    pairs = array(*(struct(lit(a), lit(b)) for a, b in combinations(library_codes, 2)))
    in_a, in_b = (
        array_contains("holders", col(name)) for name in ("library_a", "library_b")
    )
    conditions = {"titles_a": in_a, "titles_b": in_b, "shared_titles": in_a & in_b}
    union_size = col("titles_a") + col("titles_b") - col("shared_titles")
    return (
        registers.join(counts_by_holders, "register", "left")
        .select(
            "*",
            inline(pairs.cast("array<struct<library_a: string, library_b: string>>")),
        )
        .groupBy("register", "library_a", "library_b")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumn("overlap", try_divide("shared_titles", union_size))
    )


def count_holdings_by_year(
    records: DataFrame, bounds: tuple[int, int] = EXPORT_YEARS
) -> DataFrame:
    """Compute the possible, certain and expected record counts per library and publication year.

    Expected counts spread a record uniformly over its year range. Identical ranges are aggregated before exploding.
    """
    min_year = col("min_date")
    max_year = col("max_date")
    row_count = col("count")
    ranges = (
        records.filter((min_year <= bounds[1]) & (max_year >= bounds[0]))
        .groupBy("library", *YEAR_RANGE)
        .count()
    )
    years = sequence(
        greatest(min_year, lit(bounds[0])), least(max_year, lit(bounds[1]))
    )
    return (
        ranges.withColumn("publication_year", explode(years))
        .groupBy("library", "publication_year")
        .agg(
            F.sum(row_count).alias("possible_records"),
            F.sum(when(min_year == max_year, row_count).otherwise(0)).alias(
                "certain_records"
            ),
            F.sum(row_count / (max_year - min_year + 1)).alias("expected_records"),
        )
    )


def sweep_tolerances(
    records: DataFrame,
    registers: DataFrame,
    tolerances: Sequence[int] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Count selected records and distinct titles per register and tolerance, joining once at the maximum tolerance."""
    gap = zeroifnull(year_gap("year"))
    title_counts = (
        join_registers(records, registers, max(tolerances))
        .groupBy("register", "clean_title")
        .agg(
            array(*(count_if(gap <= tolerance) for tolerance in tolerances)).alias(
                "selected"
            )
        )
    )

    def build_totals(index: int, tolerance: int):
        selected_count = get("selected", index)
        return struct(
            lit(tolerance).alias("date_range"),
            zeroifnull(F.sum(selected_count)).alias("selected_records"),
            count_if(has_title() & (selected_count > 0)).alias("distinct_titles"),
        )

    padded = title_counts.unionByName(
        registers.select("register"), allowMissingColumns=True
    )
    totals = padded.groupBy("register").agg(
        array(*(build_totals(*item) for item in enumerate(tolerances))).alias("sweep")
    )
    return totals.select("register", inline("sweep"))


def estimate_distinct_titles(records: DataFrame, registers: DataFrame) -> DataFrame:
    """Count titled records and estimate distinct titles per register, for each library and across all libraries."""
    sketches = (
        join_registers(records.filter(has_title()), registers)
        .groupBy("register", "library")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("clean_title", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("library", explode(array("library", lit(ALL_LIBRARIES))))
        .groupBy("register", "library")
        .agg(
            F.sum("records").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_titles"),
        )
    )


def estimate_year_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of dated records' `min_date` per library and material type."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "min_date", [percentile / 100 for percentile in percentiles]
    )
    return (
        records.filter(~is_undated())
        .groupBy("library", normalise_code("type").alias("material"))
        .agg(
            count("*").alias("dated_records"),
            *(
                quantiles[index].alias(f"year_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_words(records: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return words that make up at least `min_share` of all words in the clean titles, with their `count`.

    Exact counts are affordable because map-side aggregation reduces each task's output to its distinct words.
    """
    counts = materialise(
        records.select(explode(words("clean_title")).alias("word"))
        .groupBy("word")
        .count()
    )
    return counts.filter(
        col("count") >= min_share * counts.agg(F.sum("count")).scalar()
    )
