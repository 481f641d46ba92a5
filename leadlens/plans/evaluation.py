"""Jobs that evaluate how well scores predict registration, ordering and payment.

By default these jobs evaluate the third-party partner scores. Set ``table`` and ``scores`` to evaluate any other
table that contains the three labels, such as a model's saved predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadlens.columns import LABELS, PARTNER_SCORES
from leadlens.operators import metrics
from leadlens.operators.cleaning import with_label
from leadlens.sources.tables import read_table

# The first three partner scores are probabilities of the three conversion steps.
TASK_SCORES = PARTNER_SCORES[: len(LABELS)]


def log_loss_and_accuracy(
    spark: SparkSession,
    data_dir: str,
    table: str = "user_features",
    scores: Sequence[str] = TASK_SCORES,
) -> DataFrame:
    """Compute log loss and accuracy per task and overall, given one probability column per label."""
    return metrics.compute_binary_metrics(
        read_table(spark, data_dir, table), _map_labels_to_scores(scores)
    )


def focal_loss(
    spark: SparkSession,
    data_dir: str,
    table: str = "user_features",
    scores: Sequence[str] = TASK_SCORES,
) -> DataFrame:
    """Compute focal loss, which emphasizes hard examples, given one probability column per label."""
    return metrics.compute_focal_losses(
        read_table(spark, data_dir, table), _map_labels_to_scores(scores)
    )


def thresholded_auc(
    spark: SparkSession,
    data_dir: str,
    table: str = "user_features",
    scores: Sequence[str] = TASK_SCORES,
) -> DataFrame:
    """Compute the 200-threshold AUC reported during training, given one probability column per label."""
    return metrics.compute_binned_auc(
        read_table(spark, data_dir, table), _map_labels_to_scores(scores)
    )


def partner_score_auc(
    spark: SparkSession,
    data_dir: str,
    table: str = "user_features",
    scores: Sequence[str] = PARTNER_SCORES,
) -> DataFrame:
    """Compute the exact AUC of every score for each conversion step. Scores may be on any scale."""
    return metrics.compute_exact_auc(read_table(spark, data_dir, table), scores, LABELS)


def dual_output_errors(
    spark: SparkSession,
    data_dir: str,
    table: str = "user_features",
    main: str = "score_1",
    aux: str = "score_4",
) -> DataFrame:
    """Compute the RMSE of the main and auxiliary registration predictions, and their weighted MSE."""
    outputs = with_label(read_table(spark, data_dir, table)).withColumns(
        {"main": col(main), "aux": col(aux)}
    )
    return metrics.compute_regression_metrics(
        outputs, "label", {"main": 0.9, "aux": 0.1}
    )


def multiclass_metrics(
    spark: SparkSession,
    predictions: DataFrame,
    label: str = "label",
    probabilities: str = "probabilities",
) -> DataFrame:
    """Compute accuracy and cross-entropy from an array of class probabilities, per true class and overall."""
    return metrics.compute_class_metrics(predictions, label, probabilities)


def _map_labels_to_scores(scores: Sequence[str]) -> dict[str, str]:
    return dict(zip(LABELS, scores, strict=True))
