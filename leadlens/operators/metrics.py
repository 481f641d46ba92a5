"""Model evaluation metrics. All except the exact AUC use map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from leadlens.functions.numbers import binary_label, is_finite, threshold_class
from leadlens.operators.ranking import add_running_total
from leadlens.operators.reshape import melt, pad_missing_groups

POOLED_TASK = "all"
EPSILON = 1e-7
AUC_THRESHOLDS = 200


def _unpivot_predictions(
    df: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Unpivot rows whose predictions are all in [0, 1] to ``(task, y, p)``, repeating each sample under ``all``."""
    valid_df = df.filter(
        reduce(and_, (col(name).between(0, 1) for name in prediction_cols.values()))
    )
    task_structs = [
        struct(
            lit(task).alias("task"),
            binary_label(col(task)).alias("y"),
            col(prediction).alias("p"),
        )
        for task, prediction in prediction_cols.items()
    ]
    per_task_df = pad_missing_groups(
        valid_df.select(inline(array(*task_structs))), "task", prediction_cols
    )
    return per_task_df.withColumn("task", explode(array("task", lit(POOLED_TASK))))


def _true_class_probability(probability: Column) -> Column:
    return when(col("y") == 1, probability).otherwise(1 - probability)


def _clip_probability(probability: Column) -> Column:
    return (
        when(probability < EPSILON, EPSILON)
        .when(probability > 1 - EPSILON, 1 - EPSILON)
        .otherwise(probability)
    )


def compute_binary_metrics(
    df: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute per-task and pooled log loss and accuracy.

    ``prediction_cols`` maps label columns to probability columns.
    """
    return (
        _unpivot_predictions(df, prediction_cols)
        .groupBy("task")
        .agg(
            count("p").alias("cases"),
            avg(-log(_true_class_probability(_clip_probability(col("p"))))).alias(
                "log_loss"
            ),
            avg((threshold_class(col("p")) == col("y")).cast("int")).alias("accuracy"),
        )
    )


def compute_focal_losses(
    df: DataFrame,
    prediction_cols: Mapping[str, str],
    alpha: float = 0.5,
    gamma: float = 3,
) -> DataFrame:
    """Compute the mean focal loss per task and their sum under ``all``. ``alpha`` is the positive class weight."""
    p_true = _true_class_probability(col("p"))
    loss = (
        _true_class_probability(lit(alpha))
        * (1 - p_true) ** gamma
        * -log(_clip_probability(p_true))
    )
    num_tasks = when(col("task") == POOLED_TASK, len(prediction_cols)).otherwise(1)
    return (
        _unpivot_predictions(df, prediction_cols)
        .groupBy("task")
        .agg(
            call_function("div", count("p"), num_tasks).alias("users"),
            (avg(loss) * num_tasks).alias("focal_loss"),
        )
    )


def compute_binned_auc(
    df: DataFrame,
    prediction_cols: Mapping[str, str],
    num_thresholds: int = AUC_THRESHOLDS,
) -> DataFrame:
    """Approximate per-task and pooled ROC AUC using the trapezoidal rule over evenly spaced thresholds."""
    num_bins, p = num_thresholds - 1, col("p")
    nearest_index = rint(p * num_bins)
    bin_index = greatest(
        nearest_index - (nearest_index / num_bins >= p).cast("int"), lit(0)
    )
    bins_df = (
        _unpivot_predictions(df, prediction_cols)
        .groupBy("task", bin_index.alias("bin"))
        .agg(count_if(col("y") == 1).alias("positives"), count("y").alias("cases"))
    )
    ranked_df = bins_df.withColumn(
        "rank", F.sum("cases").over(Window.partitionBy("task").orderBy("bin"))
    )
    return _compute_auc_from_ranks(ranked_df, ["task"])


def compute_pooled_metrics(
    df: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Return a single row with ``log_loss``, ``accuracy`` and ``auc`` pooled across all tasks."""
    metrics_df = compute_binary_metrics(df, prediction_cols).join(
        compute_binned_auc(df, prediction_cols), "task"
    )
    return metrics_df.filter(col("task") == POOLED_TASK).select(
        "log_loss", "accuracy", "auc"
    )


def compute_exact_auc(
    df: DataFrame, score_cols: Sequence[str], tasks: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC per score and task: the fraction of correctly ordered positive-negative pairs.

    Pairs are counted from ranks and never materialized. Rows without a finite score are excluded; ties count as 0.5.
    """
    melted_df = melt(df, score_cols, "double", tasks).filter(is_finite(col("value")))
    score_counts_df = melted_df.groupBy(
        col("column_name").alias("score_name"), "value"
    ).agg(
        count("*").alias("cases"),
        *(count_if(col(task) == 1).alias(task) for task in tasks),
    )
    ranked_df = add_running_total(
        score_counts_df, ["score_name"], ["value"], col("cases"), "rank"
    )
    padded_df = pad_missing_groups(ranked_df, "score_name", score_cols)
    per_task_df = padded_df.unpivot(
        ["score_name", "cases", "rank"], list(tasks), "task", "positives"
    )
    return _compute_auc_from_ranks(per_task_df, ["score_name", "task"])


def _compute_auc_from_ranks(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Mann-Whitney AUC from each distinct score's ``cases``, ``positives`` and maximum ``rank``."""
    positives = zeroifnull(F.sum("positives"))
    negatives = zeroifnull(F.sum("cases")) - positives
    positive_rank_sum = F.sum(col("positives") * (col("rank") - col("cases") / 2))
    auc = try_divide(
        try_divide(positive_rank_sum, positives) - positives / 2, negatives
    )
    return ranked_df.groupBy(*keys).agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )


def predicted_class(probabilities: Column | str) -> Column:
    """Return the 0-based index of the most probable class, breaking ties by lowest index."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def compute_class_metrics(
    df: DataFrame, label_col: str, probabilities_col: str
) -> DataFrame:
    """Compute accuracy and cross-entropy from class probability arrays, per true class and pooled under ``all``."""
    samples_df = df.select(
        col(label_col).cast("string").alias("true_class"),
        (predicted_class(probabilities_col) == col(label_col)).cast("int").alias("hit"),
        (-log(greatest(col(probabilities_col)[col(label_col)], lit(EPSILON)))).alias(
            "loss"
        ),
    )
    return (
        samples_df.withColumn(
            "true_class", explode(array("true_class", lit(POOLED_TASK)))
        )
        .groupBy("true_class")
        .agg(
            count("*").alias("cases"),
            avg("hit").alias("accuracy"),
            avg("loss").alias("cross_entropy"),
        )
    )


def compute_regression_metrics(
    df: DataFrame, target_col: str, weights: Mapping[str, float]
) -> DataFrame:
    """Compute ``<output>_rmse`` per output column and the ``weighted_mse``, over rows where all outputs are finite."""
    valid_df = df.filter(
        reduce(and_, (is_finite(col(output_col)) for output_col in weights))
    )
    mse_by_output = {
        output_col: avg((col(output_col) - col(target_col)) ** 2)
        for output_col in weights
    }
    return valid_df.agg(
        count("*").alias("users"),
        *(
            sqrt(mse).alias(f"{output_col}_rmse")
            for output_col, mse in mse_by_output.items()
        ),
        sum(
            weights[output_col] * mse for output_col, mse in mse_by_output.items()
        ).alias("weighted_mse"),
    )
