"""Classification metrics, all derived from confusion counts computed in a single pass.

``group_cols`` are the columns, such as the model or the split, by which each metric is grouped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from swipebeat.functions.numbers import f1_score, ratio_or_zero
from swipebeat.operators.columns import create_literal_df

METRIC_NAMES = ("precision", "recall", "f1")


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``cases`` for each observed pair of ``label`` and ``prediction``."""
    return predictions.groupBy(*group_cols, "label", "prediction").agg(
        count("*").alias("cases")
    )


def confusion_matrix(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per actual label, with an ``as_<label>`` column per predicted label."""
    matrix = counts.groupBy("label").agg(
        *_prediction_count_columns(labels), F.sum("cases").alias("support")
    )
    all_labels = create_literal_df(
        counts.sparkSession, ["label"], [(label,) for label in labels]
    )
    return all_labels.join(matrix, "label", "left").fillna(0)


def class_metrics(
    counts: DataFrame, group_cols: Sequence[str] = (), labels: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 per actual label, plus its matrix row if given ``labels``."""
    cases = col("cases")
    zero = lit(0).cast("bigint")
    actual_and_predicted = array(
        struct(col("label"), cases, zero.alias("predicted")),
        struct(
            col("prediction").alias("label"),
            zero.alias("cases"),
            cases.alias("predicted"),
        ),
    )
    return (
        counts.select(*group_cols, "prediction", inline(actual_and_predicted))
        .groupBy(*group_cols, "label")
        .agg(
            F.sum(cases).alias("support"),
            F.sum("predicted").alias("predicted"),
            _count_cases_where(col("prediction") == col("label")).alias("correct"),
            *_prediction_count_columns(labels),
        )
        .filter(col("support") > 0)
        .withColumn("precision", ratio_or_zero(col("correct"), col("predicted")))
        .withColumn("recall", col("correct") / col("support"))
        .withColumn("f1", f1_score(col("precision"), col("recall")))
    )


def weighted_metrics(per_class: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, also as a rounded percentage, and the support-weighted class metrics."""
    cases = F.sum("support")
    correct = F.sum("correct")
    percent = call_function("div", 200 * correct + cases, 2 * cases).cast("int")
    accuracy, *weighted = (
        value.alias(name) for name, value in _overall_metrics().items()
    )
    return per_class.groupBy(*group_cols).agg(
        cases.alias("cases"), accuracy, percent.alias("accuracy_percent"), *weighted
    )


def build_quality_report(
    counts: DataFrame, group_cols: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Return the confusion matrix row, class metrics and group metrics per group and actual label."""
    per_class = class_metrics(counts, group_cols, labels)
    return per_class.withColumns(
        _overall_metrics(Window.partitionBy(*group_cols))
    ).drop("predicted", "correct")


def _overall_metrics(window: WindowSpec | None = None) -> dict[str, Column]:
    def total(value: Column) -> Column:
        return F.sum(value) if window is None else F.sum(value).over(window)

    support = col("support")
    weighted = {
        f"weighted_{m}": total(col(m) * support) / total(support) for m in METRIC_NAMES
    }
    return {"accuracy": total(col("correct")) / total(support), **weighted}


def _count_cases_where(condition: Column) -> Column:
    return F.sum(when(condition, col("cases")).otherwise(0))


def _prediction_count_columns(labels: Sequence[str]) -> list[Column]:
    return [
        _count_cases_where(col("prediction") == label).alias(f"as_{label}")
        for label in labels
    ]
