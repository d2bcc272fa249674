"""Jobs that evaluate model scores against actual ticket outcomes.

They read the logged ``model_scores`` by default. If ``run`` is given, they read that training run's held-out
scores from the workspace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.risk import REQUIRED_RECALL
from deskwatch.operators import evaluation
from deskwatch.operators.frames import materialize
from deskwatch.sources.inputs import read_table
from deskwatch.sources.outputs import OutputTable
from deskwatch.sources.runs import FAILED, FINISHED, Run
from deskwatch.sources.workspace import open_workspace

__all__ = [
    "confusion_matrix",
    "model_comparison",
    "select_best_model",
    "classification_report",
    "roc_curve",
    "log_loss",
    "threshold_for_recall",
    "capture_by_decile",
    "risk_level_outcomes",
    "approx_roc_auc",
]

MODEL_KEY = ("trial", "model")


def _load_cases(
    spark: SparkSession, data_dir: str, workspace: str | None, run: str | None
) -> DataFrame:
    if run is None:
        scores_df = read_table(spark, data_dir, "model_scores")
    else:
        scores_df = Run(open_workspace(spark, workspace), run).held_out_scores.read()
    return evaluation.label_logged_scores(
        scores_df, read_table(spark, data_dir, "tickets")
    )


def _ranked_metrics(
    spark: SparkSession, data_dir: str, workspace: str | None, run: str | None
) -> DataFrame:
    metrics_df = evaluation.model_metrics(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )
    return materialize(evaluation.rank_models(metrics_df, "trial"))


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Count each model's cases by label and prediction."""
    counts_df = evaluation.confusion_counts(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )
    return evaluation.unpivot_confusion_counts(counts_df, MODEL_KEY)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Rank each trial's models by recall, and append their five metrics to the run log."""
    evaluation_run = Run.start(open_workspace(spark, workspace))
    ranked_df = _ranked_metrics(spark, data_dir, workspace, run)
    evaluation_run.log_entries(
        ranked_df.select(
            F.col("model").alias("subject"),
            F.create_map(F.lit("trial"), "trial").alias("parameters"),
            F.map_from_arrays(
                F.lit(list(evaluation.METRICS)), F.array(*evaluation.METRICS)
            ).alias("metrics"),
        )
    )
    evaluation_run.end(FINISHED, "Compared the logged models.")
    return ranked_df.select(*MODEL_KEY, "case_count", *evaluation.METRICS, "rank")


def select_best_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Return each trial's best model and whether it meets the required recall. Write failures to ``failed_trials``."""
    evaluation_run = Run.start(open_workspace(spark, workspace))
    best_df = (
        _ranked_metrics(spark, data_dir, workspace, run)
        .where(F.col("rank") == 1)
        .select(
            *MODEL_KEY,
            "recall",
            "roc_auc",
            (F.col("recall") >= REQUIRED_RECALL).alias("passed"),
            "model_count",
        )
    )
    failures_df = best_df.where("NOT passed").select(
        *MODEL_KEY, "recall", F.lit(REQUIRED_RECALL).alias("required_recall")
    )
    failed_trials = OutputTable(evaluation_run.folder / "failed_trials").replace(
        failures_df
    )
    message = f"{failed_trials.rows} trials have no model with a recall of {REQUIRED_RECALL:.2f}; see {failed_trials.folder.path}."
    evaluation_run.end(FAILED if failed_trials.rows else FINISHED, message)
    return best_df


def classification_report(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with macro and weighted averages."""
    counts_df = evaluation.confusion_counts(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )
    return evaluation.per_class_report(counts_df, MODEL_KEY)


def roc_curve(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Return every point on each model's ROC curve."""
    return evaluation.roc_points(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )


def log_loss(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Compute the mean log loss of each model's predicted probabilities."""
    return evaluation.mean_log_loss(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )


def threshold_for_recall(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Return the highest threshold at which each model achieves at least 80% recall."""
    return evaluation.recall_thresholds(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )


def capture_by_decile(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Compute each model's cumulative gains (escalations captured) by decile, highest scores first."""
    return evaluation.decile_capture(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )


def risk_level_outcomes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Compute the observed escalation rate for each of a model's four risk levels."""
    return evaluation.risk_level_rates(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 using sketches."""
    return evaluation.estimate_roc_auc(
        _load_cases(spark, data_dir, workspace, run), MODEL_KEY
    )
