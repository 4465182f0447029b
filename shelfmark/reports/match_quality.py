"""Metrics for evaluating the cleaning steps, matching rules and year tolerance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    zeroifnull,
)

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.text import has_text
from shelfmark.functions.titles import clean_title, normalise_text, strip_metadata
from shelfmark.functions.years import is_undated, year_gap
from shelfmark.matching.exact import matches_entry_year
from shelfmark.matching.fuzzy import title_rules
from shelfmark.operators.cleaning import with_year_range
from shelfmark.operators.entries import with_entry_year
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.reviews import CONFIRMED
from shelfmark.schema import YEAR_RANGE

TITLE_VARIANTS = ("raw", "lowered", "stripped", "normalised", "clean")


def _count_by_title_key(
    df: DataFrame, title_col: str, year_cols: list[str], count_col: str
) -> DataFrame:
    """Count rows by title variant, the join key for that variant, and `year_cols`."""
    keys = df.select(
        *year_cols,
        col(title_col).alias("raw"),
        lower(trim(title_col)).alias("lowered"),
        strip_metadata(title_col).alias("stripped"),
        normalise_text(title_col).alias("normalised"),
    ).withColumn("clean", normalise_text("stripped"))
    unpivoted = keys.unpivot(year_cols, list(TITLE_VARIANTS), "variant", "key").filter(
        has_text("key")
    )
    return unpivoted.groupBy("variant", "key", *year_cols).agg(
        count("*").alias(count_col)
    )


def count_matches_by_cleaning_step(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Count matching entries, records and pairs for each variant of the title join key.

    Pair counts are computed by multiplying group sizes, without materialising the pairs.
    """
    entry_counts = _count_by_title_key(
        with_entry_year(entries), "book_title", ["entry_year"], "entries"
    )
    record_counts = _count_by_title_key(
        with_year_range(records).filter(~is_undated()),
        "title",
        list(YEAR_RANGE),
        "records",
    )
    entry_keys = ["variant", "key", "entry_year", "entries"]
    record_keys = ["variant", "key", *YEAR_RANGE, "records"]
    matched_groups = (
        lookup_join(record_counts, entry_counts, ["variant", "key"])
        .filter(matches_entry_year())
        .withColumn("partners", col("records"))
        .groupingSets(
            [entry_keys, record_keys], *dict.fromkeys(entry_keys + record_keys)
        )
        .agg(F.sum("partners").alias("partners"))
    )
    variants = entries.sparkSession.range(1).select(
        explode(lit(list(TITLE_VARIANTS))).alias("variant")
    )
    metrics = {
        "matched_entries": col("entries"),
        "matched_records": col("records"),
        "pair_count": col("entries") * col("partners"),
    }
    return (
        matched_groups.unionByName(variants, allowMissingColumns=True)
        .groupBy("variant")
        .agg(*(zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()))
    )


def _join_entries_and_records(
    verdicts: DataFrame, entries: DataFrame, records: DataFrame
) -> DataFrame:
    """Add titles and years to reviewed pairs, dropping pairs whose entry or record is missing."""
    pairs = lookup_join(
        verdicts,
        entries.select("entry_id", "register_year", "book_title"),
        ["entry_id"],
    )
    pairs = lookup_join(
        pairs, records.select("record_id", "library", "title", "date"), ["record_id"]
    )
    return with_year_range(with_entry_year(pairs))


def evaluate_match_rules(
    verdicts: DataFrame, entries: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute the precision and recall of each title rule against manually reviewed pairs."""
    title_cols = {
        "entry_title": clean_title("book_title"),
        "record_title": clean_title("title"),
    }
    pairs = _join_entries_and_records(verdicts, entries, records).withColumns(
        title_cols
    )
    rules = title_rules(col("entry_title"), col("record_title"))
    is_confirmed = col("verdict") == CONFIRMED

    def build_metrics(rule_name: str) -> Column:
        is_predicted_match = col(rule_name)
        true_positives = count_if(is_predicted_match & is_confirmed)
        return struct(
            lit(rule_name).alias("rule_name"),
            true_positives.alias("true_positives"),
            count_if(is_predicted_match & ~is_confirmed).alias("false_positives"),
            (count_if(is_confirmed) - true_positives).alias("false_negatives"),
            try_divide(true_positives, count_if(is_predicted_match)).alias(
                "match_precision"
            ),
            try_divide(true_positives, count_if(is_confirmed)).alias("match_recall"),
        )

    predictions = with_columns_no_inline(
        pairs, {name: matches_entry_year() & rule for name, rule in rules.items()}
    )
    return predictions.agg(array(*map(build_metrics, rules)).alias("rules")).select(
        inline("rules")
    )


def compute_confirmed_year_gaps(
    verdicts: DataFrame, entries: DataFrame, records: DataFrame
) -> DataFrame:
    """Count confirmed pairs by library and year gap, with the cumulative share each tolerance would retain."""
    confirmed = _join_entries_and_records(
        verdicts.filter(col("verdict") == CONFIRMED), entries, records
    )
    gaps = confirmed.select(
        "library", year_gap("entry_year").alias("year_gap")
    ).dropna()
    window = Window.partitionBy("library")
    cumulative_share = F.sum("pair_count").over(window.orderBy("year_gap")) / F.sum(
        "pair_count"
    ).over(window)
    gap_counts = gaps.groupBy("library", "year_gap").agg(count("*").alias("pair_count"))
    return gap_counts.withColumn("covered_share", cumulative_share)
