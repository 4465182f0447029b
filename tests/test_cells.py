"""Round-trip tests for parsing delimited text produced by the standard CSV writer."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import array, coalesce, col, lit, transform

from shelfmark.functions.cells import (
    cell_at,
    split_csv_rows,
    first_csv_row,
    split_cells,
)
from tests.comparison import evaluate


def random_rows(rng: random.Random, alphabet: str, num_rows: int) -> list[list[str]]:
    widths = rng.choices(range(2, 6), k=num_rows)
    return [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(width)]
        for width in widths
    ]


def format_delimited(rows: list[list[str]], separator: str, line_end: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip(spark, line_end):
    rng = random.Random(0)
    files = [random_rows(rng, 'a ,"\n\r\\é', rng.randint(1, 5)) for _ in range(500)]
    files.append([['"a,\n' * 100_000, "b" * 500_000]])
    texts = [format_delimited(rows, ",", line_end) for rows in files]
    text = col("text")
    assert (
        evaluate(
            spark,
            transform(split_csv_rows(text), lambda row: split_cells(row, ",")),
            texts,
        )
        == files
    )
    assert evaluate(spark, split_cells(first_csv_row(text), ","), texts) == [
        rows[0] for rows in files
    ]


def test_cell_at_matches_split_cells(spark):
    rows = random_rows(random.Random(1), 'aaa :\t"', 1_000)
    lines = [format_delimited([row], "\t", "") for row in rows]
    indexed_cells = array(
        *(
            coalesce(cell_at(col("text"), "\t", position), lit(""))
            for position in range(6)
        )
    )
    assert evaluate(spark, split_cells(col("text"), "\t"), lines) == rows
    assert evaluate(spark, indexed_cells, lines) == [
        row + [""] * (6 - len(row)) for row in rows
    ]
