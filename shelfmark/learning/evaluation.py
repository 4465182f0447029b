"""Train/test splitting and model evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, zeroifnull

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

# Scores are binned to bound the number of rows in the ranking window.
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class Predictions:
    """A model's predictions (`rows`) and its evaluation metrics on the holdout set (`quality`)."""

    rows: DataFrame
    quality: DataFrame

    def save_quality(self, folder: str) -> None:
        """Write the quality report as a Parquet table in a new folder."""
        self.quality.write.parquet(folder)
        log.info("the model's quality on held-out rows is in %s", folder)


def is_held_out(id_col: str) -> Column:
    """Check whether the row belongs to the deterministic 20% holdout set."""
    return col(id_col) % HOLDOUT_MODULUS == 0


def class_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the row count and accuracy per class, plus an overall row with a null class."""
    is_correct = (col(label_col) == col(prediction_col)).cast("int").alias("is_right")
    evaluated = predictions.dropna(subset=label_col).select(label_col, is_correct)
    return evaluated.rollup(label_col).agg(
        count("*").alias("rows"), avg("is_right").alias("accuracy")
    )


def ranking_metrics(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the row count, ROC AUC, mean predicted probability and observed positive rate."""
    bins = predictions.groupBy(
        F.round(col(probability_col) * _SCORE_BINS).alias("step")
    ).agg(
        count_if(label_col).alias("positive"),
        count_if(~col(label_col)).alias("negative"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("negative").over(Window.orderBy("step")) - col("negative") / 2
    )
    positives = F.sum("positive")
    negatives = F.sum("negative")
    return bins.withColumn("outscored", negatives_below).agg(
        zeroifnull(positives + negatives).alias("rows"),
        try_divide(
            try_divide(F.sum(col("positive") * col("outscored")), positives), negatives
        ).alias("auc"),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
        (positives / (positives + negatives)).alias("positive_share"),
    )
