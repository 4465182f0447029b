"""Parse the creator field into people and organisations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from shelfmark.functions.names import (
    split_creator_headings,
    parse_heading,
    short_name_key,
)


def explode_creators(records: DataFrame) -> DataFrame:
    """Return one row per person or organisation in `creator`, numbered from 1, with a `name_key` for author matching."""
    headings = records.select(
        "record_id",
        posexplode(split_creator_headings("creator")).alias("place", "heading"),
    )
    creators = headings.select(
        "record_id", (col("place") + 1).alias("person_no"), "heading"
    )
    return creators.withColumns(parse_heading("heading")).withColumn(
        "name_key", short_name_key("surname", "forenames")
    )
