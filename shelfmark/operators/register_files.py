"""Parse transcribed register files into rows with standard columns, ids and normalised titles.

Each input row holds a `file_name` and the file's full `csv_text`. Columns are resolved from each file's
own header, so a single query plan handles any number of files with different column orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
)

from shelfmark.functions.cells import split_csv_rows, first_csv_row, split_cells
from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.ids import qualified_id
from shelfmark.functions.text import empty_as_null
from shelfmark.operators.cleaning import with_clean_title
from shelfmark.schema import REGISTER_EXPORT_COLUMNS, REGISTER_HEADERS, REQUIRED_HEADERS


def check_headers(files: DataFrame) -> DataFrame:
    """Add `headers`, `missing_headers`, `extra_headers` and `accepted`. Header names must match exactly."""
    with_header_row = files.withColumn("headers", first_csv_row(col("csv_text")))
    cells = split_cells(col("headers"), ",")
    required = list(REQUIRED_HEADERS)
    missing = array_except(lit(required), "headers")
    return with_columns_no_inline(
        with_header_row, {"headers": coalesce(cells, array())}
    ).withColumns(
        {
            "missing_headers": missing,
            "extra_headers": F.filter("headers", lambda header: ~header.isin(required)),
            "accepted": size(missing) == 0,
        }
    )


def register_rows(checked_files: DataFrame) -> DataFrame:
    """Parse the data rows of the files accepted by `check_headers`, numbered from 0 within each file.

    All values remain strings. Duplicate headers resolve to the first occurrence and unknown columns are
    dropped. Empty cells, missing cells and absent columns become null.
    """
    positions = array(
        *(
            array_position("headers", header).cast("int") - 1
            for header in REGISTER_HEADERS
        )
    )
    rows = (
        checked_files.filter("accepted")
        .select("file_name", "csv_text", positions.alias("positions"))
        .select(
            "file_name",
            "positions",
            posexplode(split_csv_rows(col("csv_text"))).alias("place", "row"),
        )
        .filter(col("place") > 0)
        # File sizes vary by orders of magnitude, so rebalance to remove skew before the expensive steps.
        .hint("rebalance")
        .withColumn("cells", split_cells(col("row"), ","))
    )
    columns = [
        empty_as_null(get("cells", get("positions", index))).alias(name)
        for index, name in enumerate(REGISTER_HEADERS.values())
    ]
    return rows.select(
        "file_name", (col("place") - 1).cast("bigint").alias("row_no"), *columns
    )


def register_export_rows(checked_files: DataFrame) -> DataFrame:
    """Return `register_rows` in the export schema. The id is `<register>:<row_no>`, unique within a file."""
    rows = with_clean_title(register_rows(checked_files)).withColumn(
        "id", qualified_id("register", "row_no")
    )
    return rows.select("file_name", "row_no", *REGISTER_EXPORT_COLUMNS)
