"""Order-dependent calculations that scale to groups of any size.

A window partitioned by file would process the largest file in a single task. Instead, each group is split
into blocks of consecutive rows. Windows run within each block, and state from the preceding blocks
comes from an aggregate with one narrow row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    last,
    lit,
    max_by,
    percentile_approx,
    row_number,
    split,
    struct,
    when,
)

# Several blocks per partition even out the random skew from hash partitioning.
BLOCKS_PER_PARTITION = 4


def _constant_array(numbers: Sequence[float], element_type: str) -> Column:
    """Build an array from a single literal. Calling `lit` on a list would make one JVM call per element."""
    return split(lit(" ".join(map(str, numbers))), " ").cast(f"array<{element_type}>")


def balanced_blocks(df: DataFrame, order_col: str) -> Column:
    """Assign rows to roughly equal-sized blocks by the quantiles of an integer column, whether dense or sparse."""
    num_blocks = BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = _constant_array(
        [index / num_blocks for index in range(1, num_blocks)], "double"
    )
    quantiles = df.agg(
        percentile_approx(order_col, probabilities, 2 * num_blocks)
    ).first()[0] or [0]
    boundaries = _constant_array(sorted(set(quantiles)), "bigint")

    def binary_search_step(acc: Column, step: Column) -> Column:
        return when(
            get(boundaries, acc + step - 1) < col(order_col), acc + step
        ).otherwise(acc)

    return aggregate(
        lit([1 << bit for bit in reversed(range(num_blocks.bit_length()))]),
        lit(0),
        binary_search_step,
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add `output_col`, the 0-based row number within each group.

    Group and order columns must not be null. `block` must be non-decreasing in `order_cols` order;
    it defaults to `balanced_blocks` of the first order column.
    """
    keys = [*group_cols, "_block"]
    blocked = df.withColumn(
        "_block", balanced_blocks(df, order_cols[0]) if block is None else block
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_block")
    offsets = (
        blocked.groupBy(*keys)
        .count()
        .select(
            *keys, (F.sum("count").over(offset_window) - col("count")).alias("_offset")
        )
    )
    index_in_block = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) - 1
    )
    numbered = blocked.withColumn(output_col, index_in_block).join(offsets, keys)
    return numbered.select(
        *df.columns, (col("_offset") + col(output_col)).alias(output_col)
    )


def forward_fill(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add `output_col`, the last non-null `value` in the group before the current row.

    See `number_rows` for the requirements on `group_cols`, `order_cols` and `block`.
    """
    keys = [*group_cols, "_block"]
    blocked = df.withColumns(
        {
            "_block": balanced_blocks(df, order_cols[0]) if block is None else block,
            "_value": value,
        }
    )

    def previous_non_null(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("_value", ignorenulls=True).over(window)

    non_null_position = when(col("_value").isNotNull(), struct(*order_cols))
    block_fill_values = (
        blocked.groupBy(*keys)
        .agg(max_by("_value", non_null_position).alias("_value"))
        .select(*keys, previous_non_null(group_cols, ["_block"]).alias("_inherited"))
    )
    filled = blocked.withColumn(output_col, previous_non_null(keys, order_cols)).join(
        block_fill_values, keys
    )
    return filled.select(
        *df.columns, coalesce(output_col, "_inherited").alias(output_col)
    )


def arrival_batch(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return a 0-based batch index that splits rows into roughly equal batches by a numeric or time column."""
    probabilities = [index / num_batches for index in range(1, num_batches + 1)]
    boundaries = (
        df.agg(percentile_approx(arrival_col, probabilities, 100)).first()[0] or []
    )
    return sum(
        (
            when(col(arrival_col) > boundary, 1).otherwise(0)
            for boundary in boundaries[:-1]
        ),
        lit(0),
    )
