"""64-bit sketches for cheaply pruning pairs of dissimilar collections."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, call_function, col, lit


def parity_sketch(
    items: Column | str, hash_fn: Callable[[Column], Column] = F.hash
) -> Column:
    """Build a 64-bit sketch of an array, where each item flips the bit at `hash_fn(item)` modulo 64."""
    zero, one = (lit(value).cast("bigint") for value in (0, 1))
    return aggregate(
        items,
        zero,
        lambda acc, item: acc.bitwiseXOR(
            call_function("shiftleft", one, hash_fn(item))
        ),
    )


def min_symmetric_difference(left_col: str, right_col: str) -> Column:
    """Return a lower bound on the symmetric difference size, given two `parity_sketch` columns."""
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))
