"""Build packed training sequences from raw documents: `spark-submit corpus_pipeline.py CORPUS OUTPUT`.

Each stage is checkpointed as Parquet on the cluster's shared storage and read back by the next, so completed
stages survive executor loss. The stages and their parameters are defined in `shelfmark.llm.recipe`.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import recipe
from shelfmark.llm.staging import stage
from shelfmark.session import build_session
from shelfmark.sources.scratch import temporary_scratch

STAGES = [
    ("quality_classifier", recipe.keep_good_documents),
    ("line_dedup", recipe.remove_repeated_lines),
    ("simhash_dedup", recipe.keep_one_of_each_group),
    ("source_mix", recipe.mix_to_weights),
    ("sequence_packing", recipe.pack_sequences),
]


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Callable]]
) -> DataFrame:
    docs = recipe.read_corpus(spark, sf_dir, "documents")
    for name, apply_stage in stages:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a corpus folder and return the packing manifest."""
    return _apply_stages(spark, sf_dir, STAGES)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline, write the packed sequences as Parquet, and clean up the staging tables."""
    with temporary_scratch(spark):
        recipe.build_training_sequences(
            _apply_stages(spark, sf_dir, STAGES[:-1])
        ).write.parquet(output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.corpus, arguments.output)
