"""Store the union catalogue of all libraries as a table partitioned by library."""

from pyspark.sql import DataFrame

from shelfmark.operators.union import combine_catalogues
from shelfmark.sources.parquet import save_parquet


def store_union_catalogue(
    lines: DataFrame, records: DataFrame, folder: str
) -> DataFrame:
    """Write the union catalogue to a new `folder` and return it. Filters on `source_library` prune partitions."""
    return save_parquet(combine_catalogues(lines, records), folder, ["source_library"])
