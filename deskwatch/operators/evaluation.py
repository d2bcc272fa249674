"""Model evaluation metrics. The input ``scored_df`` has ``score``, a 0/1 ``label`` and the ``group_cols`` columns.

Any number of models can be evaluated in one pass, and no model's rows have to fit in a single task.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.arrays import literal_array
from deskwatch.functions.labels import escalated
from deskwatch.functions.risk import (
    REQUIRED_RECALL,
    RISK_LEVELS,
    is_flagged,
    risk_level,
)
from deskwatch.functions.stats import ratio_or_zero, sum_where
from deskwatch.operators.joins import salted_join
from deskwatch.operators.ordering import SKETCH_ACCURACY, with_running_totals

METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")
CONFUSION_CELLS = ("tp", "fp", "tn", "fn")

# Names of class 0 and class 1 in reports.
CLASS_NAMES = ("Not Escalated", "Escalated")

# Log loss clips probabilities to this minimum to avoid log(0).
PROBABILITY_EPSILON = 1e-15

_LABEL_AND_PREDICTION = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
_SKETCH_POINTS = 1000


def label_logged_scores(scores: DataFrame, tickets: DataFrame) -> DataFrame:
    """Inner join logged scores in [0, 1] to ticket labels. The label is 1 if any row of the ticket escalated."""
    labels = tickets.groupBy("ticket_id").agg(F.max(escalated()).alias("label"))
    return salted_join(scores.where(F.col("score").between(0, 1)), labels, "ticket_id")


def confusion_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per group."""
    label = F.col("label")
    prediction = is_flagged(F.col("score")).cast("int")
    return scored_df.groupBy(*group_cols).agg(
        *(
            F.count_if((label == actual) & (prediction == predicted)).alias(cell)
            for cell, (actual, predicted) in _LABEL_AND_PREDICTION.items()
        )
    )


def unpivot_confusion_counts(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the confusion matrix to four rows per group, including cells with a zero count."""
    cells = (
        F.struct(
            F.lit(actual).alias("label"),
            F.lit(predicted).alias("prediction"),
            F.col(cell).alias("case_count"),
        )
        for cell, (actual, predicted) in _LABEL_AND_PREDICTION.items()
    )
    return confusion_df.select(*group_cols, F.inline(F.array(*cells)))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def per_class_report(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus their macro and support-weighted averages."""
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    negatives = tn + fp
    positives = tp + fn
    total = tp + fp + tn + fn
    entries = {
        CLASS_NAMES[0]: (neg_metrics, negatives),
        CLASS_NAMES[1]: (pos_metrics, positives),
        "macro avg": (
            {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics},
            total,
        ),
        "weighted avg": (
            {
                name: ratio_or_zero(
                    neg_metrics[name] * negatives + pos_metrics[name] * positives, total
                )
                for name in pos_metrics
            },
            total,
        ),
    }
    report_rows = (
        F.struct(
            F.lit(entry).alias("entry"),
            *(value.alias(name) for name, value in metrics.items()),
            support.alias("support"),
        )
        for entry, (metrics, support) in entries.items()
    )
    return confusion_df.select(*group_cols, F.inline(F.array(*report_rows)))


def _score_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def _cumulative_score_counts(
    scored_df: DataFrame, group_cols: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with running totals in descending score order."""
    return with_running_totals(
        _score_counts(scored_df, [*group_cols, *ties]),
        group_cols,
        [F.desc("score"), *ties],
        ["positives", "negatives"],
    )


def _roc_auc() -> Column:
    """Aggregate cumulative score counts into ROC AUC: P(positive score > negative score), counting ties as half."""
    concordant_pairs = F.col("negatives") * (
        F.col("running_positives") - F.col("positives") / 2
    )
    return F.try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def model_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and ``METRICS``, rounded to 4 decimals. ROC AUC is null if a class is absent."""
    flagged = is_flagged(F.col("score"))
    aggregated_df = (
        _cumulative_score_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            sum_where(F.col("positives"), flagged).alias("tp"),
            sum_where(F.col("negatives"), flagged).alias("fp"),
            sum_where(F.col("negatives"), ~flagged).alias("tn"),
            sum_where(F.col("positives"), ~flagged).alias("fn"),
            _roc_auc().alias("roc_auc"),
        )
    )
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    total = tp + fp + tn + fn
    metrics = {
        "accuracy": (tp + tn) / total,
        **_class_metrics(tp, fp, fn),
        "roc_auc": F.col("roc_auc"),
    }
    return aggregated_df.select(
        *group_cols,
        total.alias("case_count"),
        *CONFUSION_CELLS,
        *(F.round(value, 4).alias(name) for name, value in metrics.items()),
    )


def rank_models(metrics: DataFrame, group_col: str) -> DataFrame:
    """Add ``rank`` and ``model_count``. Rank by recall, then ROC AUC, because missed escalations cost the most."""
    group_window = Window.partitionBy(group_col)
    rank_window = group_window.orderBy(
        F.desc("recall"), F.desc_nulls_last("roc_auc"), "model"
    )
    return metrics.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "model_count": F.count("*").over(group_window).cast("int"),
        }
    )


def roc_points(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score, with the counts and rates of cases at or above that threshold."""
    return roc_points_with_position(scored_df, group_cols).drop("position")


def roc_points_with_position(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``roc_points`` with a 1-based ``position`` in descending score order."""
    counts = _score_counts(scored_df, group_cols).withColumn("points", F.lit(1))
    return with_running_totals(
        counts, group_cols, [F.desc("score")], ["points", "positives", "negatives"]
    ).select(
        *group_cols,
        F.col("running_points").alias("position"),
        F.col("score").alias("threshold"),
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
        F.try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def recall_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], min_recall: float = REQUIRED_RECALL
) -> DataFrame:
    """Find the highest threshold that reaches ``min_recall``, and the resulting review workload."""
    target = Fraction(str(min_recall))
    true_positives = F.col("running_positives")
    total_positives = F.col("total_positives")
    flagged_count = true_positives + F.col("running_negatives")

    def meets_target(count: Column) -> Column:
        return count * target.denominator >= total_positives * target.numerator

    return (
        _cumulative_score_counts(scored_df, group_cols)
        .where(
            meets_target(true_positives)
            & ~meets_target(true_positives - F.col("positives"))
        )
        .select(
            *group_cols,
            F.col("score").alias("threshold"),
            flagged_count.alias("flagged"),
            true_positives.alias("caught"),
            (true_positives / total_positives).alias("recall"),
            (true_positives / flagged_count).alias("precision"),
            (flagged_count / (total_positives + F.col("total_negatives"))).alias(
                "review_share"
            ),
        )
    )


def decile_capture(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative gains (escalations captured) by descending score decile, breaking ties by ``ticket_id``."""
    ranked_df = _cumulative_score_counts(
        scored_df, group_cols, ties=["ticket_id"]
    ).selectExpr(
        "*",
        "total_positives + total_negatives AS cases",
        "running_positives + running_negatives AS through",
        "running_positives + running_negatives - positives - negatives AS before",
    )
    # Each row covers the case positions (`before`, `through`] and emits the deciles that end in that interval.
    first_decile = F.expr("int(10 * before DIV cases) + 1")
    last_decile = F.expr("int(10 * through DIV cases)")
    reviewed_count = F.expr("(decile * cases + 9) DIV 10")
    true_positives = F.col("running_positives") - F.least(
        "positives", F.col("through") - reviewed_count
    )
    return (
        ranked_df.where(first_decile <= last_decile)
        .withColumn("decile", F.explode(F.sequence(first_decile, last_decile)))
        .select(
            *group_cols,
            "decile",
            reviewed_count.alias("reviewed"),
            true_positives.alias("caught"),
            F.try_divide(true_positives, "total_positives").alias("capture"),
            (true_positives / reviewed_count).alias("precision"),
            F.col("score").alias("lowest_score"),
        )
    )


def mean_log_loss(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute log loss per group, with the mean score and positive rate for comparison."""
    score = F.col("score")
    likelihood = F.greatest(
        F.when(F.col("label") == 1, score).otherwise(1 - score),
        F.lit(PROBABILITY_EPSILON),
    )
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("case_count"),
        F.avg(-F.log(likelihood)).alias("log_loss"),
        F.avg(score).alias("mean_score"),
        F.avg("label").alias("positive_rate"),
    )


def risk_level_rates(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the share of cases and the escalation rate for each of the four risk levels."""
    score = F.col("score")

    def aggregate_level(level: str) -> Column:
        in_level = F.col("level") == level
        return F.struct(
            F.lit(level).alias("risk_level"),
            F.count_if(in_level).alias("case_count"),
            sum_where(F.col("label"), in_level).alias("positives"),
            (F.count_if(in_level) / F.count("*")).alias("share"),
            F.avg(F.when(in_level, F.col("label"))).alias("escalation_rate"),
            F.avg(F.when(in_level, score)).alias("mean_score"),
        )

    grouped = scored_df.withColumn("level", risk_level(score)).groupBy(*group_cols)
    return grouped.agg(
        F.array(*map(aggregate_level, RISK_LEVELS)).alias("levels")
    ).select(*group_cols, F.inline("levels"))


def estimate_roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.002 from one quantile sketch per class, without sorting the input.

    Each class is approximated by 1,000 evenly spaced quantiles. The bound comes from rank error, so it does not
    depend on the score distribution or on ties.
    """
    percentiles = literal_array(
        ((i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)), "double"
    )
    sketches = scored_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("size"),
        F.percentile_approx("score", percentiles, SKETCH_ACCURACY).alias("scores"),
    )
    is_positive = F.col("label") == 1
    points = (
        sketches.withColumn("score", F.explode("scores"))
        .groupBy(*group_cols, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("size")).otherwise(0)).alias(
                "positive_cases"
            ),
            F.max(F.when(~is_positive, F.col("size")).otherwise(0)).alias(
                "negative_cases"
            ),
        )
    )
    # A plain window is safe here because each group has at most 2,000 points.
    score_window = Window.partitionBy(*group_cols).orderBy(F.desc("score"))
    ranked_df = points.withColumn(
        "running_positives", F.sum("positives").over(score_window)
    )
    return ranked_df.groupBy(*group_cols).agg(
        F.max("positive_cases").alias("positives"),
        F.max("negative_cases").alias("negatives"),
        _roc_auc().alias("roc_auc"),
    )
