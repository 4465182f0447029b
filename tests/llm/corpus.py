"""Synthetic documents for testing the corpus operators."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "size",
    "node",
    "component",
    "lines",
    "slot",
    "score",
    "length",
    "words",
    "a.b",
)

VOCABULARY = [
    f"{stem}{number}"
    for stem in ("ka", "Lo", "mé", "ru", "stone", "overlengthy-")
    for number in range(60)
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' tokenisation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing only ASCII letters."""
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(
    rng: random.Random, num_words: int, vocabulary: list[str] = VOCABULARY
) -> str:
    """Generate `num_words` random words, weighted towards the start of the vocabulary."""
    return " ".join(
        rng.choices(
            vocabulary, [1 / (rank + 3) for rank in range(len(vocabulary))], k=num_words
        )
    )


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate with up to `num_edits` word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding `CONFLICTING_COLUMNS`."""
    full_rows = [
        (doc_id, text, None, (*source, None)[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def run_corpus_sql(corpus_folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement over the tables in a corpus folder and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "pages", "embeddings"):
            if re.search(rf"\b{table}\b", statement):
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{corpus_folder}/{table}.parquet'"
                )
        return connection.execute(statement).fetchall()
