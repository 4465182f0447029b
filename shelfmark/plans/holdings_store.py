"""Resolve holdings against the current catalogue and publish the result."""

from pyspark.sql import DataFrame

from shelfmark.matching.review import outdated_verdicts
from shelfmark.matching.settled import resolve_holdings
from shelfmark.operators.changes import apply_latest_changes, get_latest_changes
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.entries import clean_entries
from shelfmark.operators.reviews import PAIR_KEY, decided_pairs
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.scratch import stage_table

_SCHEMA = "entry_id bigint, library string, status string, record_id bigint, record_count bigint, rejected_count bigint"


def publish_holdings(
    entries: DataFrame,
    records: DataFrame,
    changes: DataFrame,
    reviews: DataFrame,
    folder: str,
) -> DataFrame:
    """Write the result of `resolve_holdings` as a new version of the table in `folder`, and return it.

    All changes are applied to the records first. A verdict is ignored if its record's title or years
    have changed since the decision.
    """
    verdicts = stage_table(decided_pairs(reviews), "verdicts")
    valid_verdicts = verdicts.join(
        outdated_verdicts(verdicts, records, changes), PAIR_KEY, "left_anti"
    )
    current_records = clean_records(
        apply_latest_changes(records, get_latest_changes(changes))
    )
    table = KeyedTable(entries.sparkSession, folder, _SCHEMA, ["entry_id", "library"])
    table.replace(
        resolve_holdings(clean_entries(entries), current_records, valid_verdicts)
    )
    return table.read()
