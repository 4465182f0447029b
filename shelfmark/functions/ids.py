"""Column expressions for record ids and the file names they are derived from."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    right,
    sha2,
    struct,
    to_json,
    unhex,
    url_decode,
    when,
)

DUMP_SUFFIX = ".txt"


def qualified_id(prefix: Column | str, local_id: Column | str) -> Column:
    """Return `prefix:local_id`, or null if either part is null."""
    return concat(prefix, lit(":"), local_id)


def is_dump_file(file_name: Column) -> Column:
    """Check whether the file name has the dump suffix that exports read."""
    return file_name.endswith(DUMP_SUFFIX)


def id_prefix(file_name: Column) -> Column:
    """Return a dump file's record id prefix: the two digits before `.txt`, falling back to the full stem."""
    stem = left(file_name, length(file_name) - len(DUMP_SUFFIX))
    file_number = right(stem, lit(2))
    return when(file_number.rlike("[0-9]{2}"), file_number).otherwise(stem)


def labelled_file_name(file_name: Column | str, label: str) -> Column:
    """Replace the file extension with `_` and the label, as in `x_export.csv`."""
    return concat(regexp_replace(file_name, r"(?<!\A)\.[^.]+\z", ""), lit(f"_{label}"))


def source_file_name() -> Column:
    """Return the percent-decoded name of the row's source file, from the file scan metadata."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def content_digest(*columns: str) -> Column:
    """Compute a SHA-256 digest of the column values, distinguishing null from the empty string."""
    return unhex(sha2(to_json(struct(*columns)), 256))
