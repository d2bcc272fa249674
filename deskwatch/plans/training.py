"""Jobs that train a single model or compare several. See ``lifecycle`` for runs that publish a model for scoring."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.features import CATEGORICAL_FEATURES, FEATURES
from deskwatch.functions.labels import LOW_SATISFACTION, RULE_COLUMNS, label_rules
from deskwatch.functions.risk import REQUIRED_RECALL, is_flagged
from deskwatch.operators import training
from deskwatch.operators.evaluation import (
    CONFUSION_CELLS,
    METRICS,
    per_class_report,
    roc_points_with_position,
)
from deskwatch.operators.features import (
    fit_category_codes,
    load_category_encoder,
    with_features,
)
from deskwatch.operators.frames import create_local_dataframe, materialize, union_all
from deskwatch.operators.scoring import staged_losses
from deskwatch.operators.splitting import with_stratified_split
from deskwatch.operators.training import Classifier, Dataset, ModelSpec, Result
from deskwatch.operators.vectors import (
    fused_inputs,
    misaligned_tickets,
    with_stored_vector,
)
from deskwatch.plans.features import (
    build_dated_features,
    select_training_columns,
    write_training_data,
)
from deskwatch.schema import STORED_VECTOR_WIDTH
from deskwatch.sources.inputs import read_table, ensure_parallelism
from deskwatch.sources.models import load_forest, save_boosted_model
from deskwatch.sources.outputs import (
    OutputTable,
    WriteResult,
    quarantine_rows,
    overwrite_and_read,
)
from deskwatch.sources.runs import FAILED, FINISHED, Run
from deskwatch.sources.workspace import Folder, open_workspace

__all__ = [
    "train_decision_tree",
    "train_random_forest",
    "train_boosted_trees",
    "train_fusion_model",
    "train_tabular_models",
    "boosting_learning_curve",
    "feature_importance",
    "trained_model_report",
    "fusion_gain",
    "label_leakage_study",
]


def create_metrics_dataframe(
    spark: SparkSession, metrics: Mapping[str, Mapping[str, float | None]]
) -> DataFrame:
    """Return one row per ``model`` with its confusion counts and metrics. An undefined ROC AUC is reported as 0."""
    schema = ", ".join(
        [
            "model string",
            *(f"{cell} bigint" for cell in CONFUSION_CELLS),
            *(f"{name} double" for name in METRICS),
        ]
    )
    rows = [
        (model, *(model_metrics[name] or 0 for name in (*CONFUSION_CELLS, *METRICS)))
        for model, model_metrics in metrics.items()
    ]
    return create_local_dataframe(spark, rows, schema)


def _union_cases(results: Sequence[Result]) -> DataFrame:
    return union_all(
        result.cases.withColumn("model", F.lit(result.spec.name)) for result in results
    )


def record_results(
    run: Run,
    folder: Folder,
    results: Sequence[Result],
    extra_params: Mapping[str, object] | None = None,
) -> dict[str, dict]:
    """Log each model's settings, any ``extra_params`` and its metrics, and return the metrics.

    Writes ``importances`` and, if rows were held out, the ``classification_report`` and the run's ``model_scores``.
    """
    run.log(
        {
            result.spec.name: (
                result.settings() | dict(extra_params or {}),
                result.metrics,
            )
            for result in results
        }
    )
    metrics = {result.spec.name: result.metrics for result in results}
    importance_rows = [
        (result.spec.name, *entry)
        for result in results
        for entry in result.importances()
    ]
    importances_df = create_local_dataframe(
        folder.spark,
        importance_rows,
        "model string, feature string, importance double, rank int",
    )
    OutputTable(folder / "importances").replace(importances_df.coalesce(1))
    if any(result.metrics[cell] for result in results for cell in CONFUSION_CELLS):
        report_df = per_class_report(
            create_metrics_dataframe(folder.spark, metrics), ["model"]
        )
        OutputTable(folder / "classification_report").replace(report_df.coalesce(1))
        scores_df = _union_cases(results).select(
            "ticket_id", F.lit(run.name).alias("trial"), "model", "score"
        )
        run.held_out_scores.replace_partitions(scores_df, "model", metrics)
    return metrics


def with_tabular_inputs(prepared_df: DataFrame) -> DataFrame:
    """Add an ``inputs`` array column containing only the twelve tabular features."""
    return prepared_df.withColumn("inputs", F.array(*FEATURES))


def select_tabular_model(
    run: Run,
    folder: Folder,
    prepared_df: DataFrame,
    specs: Sequence[ModelSpec],
    on_pass: Callable[[], None] = lambda: None,
) -> dict:
    """Train all specs on the same rows and save the best model if it passes the recall gate.

    ``on_pass`` is called as soon as any model passes. Returns the metrics, the selected model's name and a message.
    """
    dataset = Dataset.of(with_tabular_inputs(prepared_df))

    def train_candidate(spec: ModelSpec) -> Result:
        result = training.train(spec, dataset)
        if training.passes_recall_gate(result.metrics):
            on_pass()
        return result

    results = training.run_concurrently(folder.spark, train_candidate, specs)
    best = training.select_best_result(results)
    passed = training.passes_recall_gate(best.metrics)
    if passed:
        best.classifier.save((folder / "model").path)
    return {
        "metrics": record_results(run, folder, results),
        "selected": best.spec.name if passed else None,
        "message": f"Best was {best.spec.name} with recall {best.metrics['recall']}; {REQUIRED_RECALL:.2f} is needed.",
    }


def _prepare_tabular_data(run: Run, data_dir: str) -> WriteResult:
    features_df = build_dated_features(
        read_table(run.workspace.spark, data_dir, "tickets"), run.folder
    )
    return write_training_data(
        with_stratified_split(
            select_training_columns(features_df).drop("combined_text")
        ),
        run.folder,
    )


def _prepare_data_with_stored_vectors(run: Run, data_dir: str) -> WriteResult:
    tickets_df, vectors_df = (
        read_table(run.workspace.spark, data_dir, name)
        for name in ("tickets", "ticket_vectors")
    )
    quarantine_rows(
        misaligned_tickets(tickets_df, vectors_df), run.folder / "misaligned"
    )
    features_df = select_training_columns(
        build_dated_features(tickets_df, run.folder)
    ).drop("combined_text")
    joined_df = materialize(with_stored_vector(features_df, vectors_df))
    has_vector = F.col("embedding").isNotNull()
    quarantine_rows(
        joined_df.where(~has_vector).select("ticket_id"), run.folder / "without_vector"
    )
    return write_training_data(
        with_stratified_split(joined_df.where(has_vector)), run.folder
    )


def _train_and_score(run: Run, spec: ModelSpec, rows: DataFrame) -> DataFrame:
    """Train, log and save a model, then reload it to score the train and test splits."""
    result = training.train(spec, Dataset.of(rows))
    record_results(run, run.folder, [result])
    path = (run.folder / "model").path
    result.classifier.save(path)
    run.end(FINISHED, f"Saved {spec.name} to {path}.")
    scored_df = Classifier.load(rows.sparkSession, path).with_score(
        ensure_parallelism(rows)
    )
    return scored_df.select(
        "ticket_id",
        "escalated",
        "split",
        "score",
        is_flagged(F.col("score")).cast("int").alias("prediction"),
    )


def _train_tabular(
    spark: SparkSession, data_dir: str, workspace: str | None, spec: ModelSpec
) -> DataFrame:
    run = Run.start(open_workspace(spark, workspace))
    return _train_and_score(
        run, spec, with_tabular_inputs(_prepare_tabular_data(run, data_dir).read())
    )


def train_decision_tree(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    spec: ModelSpec = training.DECISION_TREE,
) -> DataFrame:
    """Train the interpretable baseline, a single tree, and score train and test rows."""
    return _train_tabular(spark, data_dir, workspace, spec)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    spec: ModelSpec = training.RANDOM_FOREST,
) -> DataFrame:
    """Train a random forest of 200 trees and score train and test rows."""
    return _train_tabular(spark, data_dir, workspace, spec)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    spec: ModelSpec = training.BOOSTED_TUNED,
) -> DataFrame:
    """Train 300 boosted trees with row and feature subsampling, and score train and test rows."""
    return _train_tabular(spark, data_dir, workspace, spec)


def train_fusion_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    spec: ModelSpec = training.LATE_FUSION,
) -> DataFrame:
    """Train boosted trees on the features and the stored text vectors, and score train and test rows."""
    run = Run.start(open_workspace(spark, workspace))
    prepared_df = _prepare_data_with_stored_vectors(run, data_dir).read()
    return _train_and_score(run, spec, prepared_df.withColumn("inputs", fused_inputs()))


def train_tabular_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    specs: Sequence[ModelSpec] = training.TABULAR_MODELS,
) -> DataFrame:
    """Compare five tree models on the same held-out tickets, and save the best if it passes the recall gate."""
    run = Run.start(open_workspace(spark, workspace))
    prepared = _prepare_tabular_data(run, data_dir)
    selection = select_tabular_model(run, run.folder, prepared.read(), specs)
    run.end(FINISHED if selection["selected"] else FAILED, selection["message"])
    return create_metrics_dataframe(spark, selection["metrics"]).select(
        "model",
        F.lit(prepared.rows).cast("long").alias("used_rows"),
        *CONFUSION_CELLS,
        *METRICS,
        F.col("model").eqNullSafe(selection["selected"]).alias("selected"),
    )


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    spec: ModelSpec = training.BOOSTED_BASELINE,
) -> DataFrame:
    """Return the baseline's weighted train loss and unweighted test loss after each boosting round."""
    run = Run.start(open_workspace(spark, workspace))
    prepared = _prepare_tabular_data(run, data_dir)
    dataset = Dataset.of(with_tabular_inputs(prepared.read()))
    result = training.train(spec, dataset)
    record_results(run, run.folder, [result])
    forest = load_forest(
        save_boosted_model(result.classifier.model, FEATURES, run.folder / "model"),
        FEATURES,
    )
    run.end(FINISHED, f"Traced {len(forest.trees)} trees.")
    train_loss_df = staged_losses(
        forest, dataset.train_inputs(), F.col("label"), F.col("weight")
    )
    test_loss_df = staged_losses(forest, dataset.test, F.col("label"), F.lit(1))
    return train_loss_df.select(
        "round_no",
        F.lit(prepared.rows).cast("long").alias("used_rows"),
        F.col("log_loss").alias("train_loss"),
    ).join(
        test_loss_df.select("round_no", F.col("log_loss").alias("test_loss")),
        "round_no",
        "left",
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    spec: ModelSpec = training.RANDOM_FOREST,
) -> DataFrame:
    """Rank the twelve features by their share of a random forest's impurity decrease."""
    run = Run.start(open_workspace(spark, workspace))
    result = training.train(
        spec,
        Dataset.of(with_tabular_inputs(_prepare_tabular_data(run, data_dir).read())),
    )
    record_results(run, run.folder, [result])
    importance_rows = result.importances()
    run.end(FINISHED, f"The most important feature is {importance_rows[0][0]}.")
    return create_local_dataframe(
        spark, importance_rows, "feature string, importance double, rank int"
    )


def trained_model_report(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    specs: Sequence[ModelSpec] = training.TABULAR_MODELS,
) -> DataFrame:
    """Train the five tabular models, and report each model's held-out ROC curve and feature importances.

    Rows are numbered by descending threshold in the ``roc`` section and by descending importance in ``importance``.
    Held-out scores are saved with the run; pass its name to any evaluation job for further analysis.
    """
    run = Run.start(open_workspace(spark, workspace))
    dataset = Dataset.of(
        with_tabular_inputs(_prepare_tabular_data(run, data_dir).read())
    )
    results = training.run_concurrently(
        spark, lambda spec: training.train(spec, dataset), specs
    )
    record_results(run, run.folder, results)
    roc_df = overwrite_and_read(
        roc_points_with_position(_union_cases(results), ["model"]),
        run.folder / "roc_curves",
    )
    run.end(FINISHED, f"Reported on {len(results)} models.")
    importances_df = (
        OutputTable(run.folder / "importances")
        .read()
        .withColumnRenamed("rank", "position")
    )
    return roc_df.select(
        "model", F.lit("roc").alias("section"), *roc_df.columns[1:]
    ).unionByName(
        importances_df.withColumn("section", F.lit("importance")),
        allowMissingColumns=True,
    )


def fusion_gain(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    spec: ModelSpec = training.LATE_FUSION,
) -> DataFrame:
    """Run a text ablation: train the same boosted model on the same rows, with and without the stored vectors."""
    run = Run.start(open_workspace(spark, workspace))
    prepared = _prepare_data_with_stored_vectors(run, data_dir)
    variants = {"tabular": F.array(*FEATURES), "fusion": fused_inputs()}

    def train_variant(variant: str) -> Result:
        inputs_df = prepared.read().withColumn("inputs", variants[variant])
        return training.train(replace(spec, name=variant), Dataset.of(inputs_df))

    metrics = record_results(
        run, run.folder, training.run_concurrently(spark, train_variant, variants)
    )
    run.end(FINISHED, "Compared the tabular and the fusion model.")
    return create_metrics_dataframe(spark, metrics).select(
        F.col("model").alias("variant"),
        (
            len(FEATURES)
            + F.when(F.col("model") == "fusion", STORED_VECTOR_WIDTH).otherwise(0)
        ).alias("input_count"),
        F.lit(prepared.rows).cast("long").alias("used_rows"),
        *CONFUSION_CELLS,
        "recall",
        "roc_auc",
    )


def label_leakage_study(
    spark: SparkSession, data_dir: str, spec: ModelSpec = training.DECISION_TREE
) -> DataFrame:
    """Compare a tree's held-out ROC AUC under three label rules, with and without each rule's columns as inputs."""
    rules = label_rules()
    # Fill nulls in the label's source columns with values that fail the label condition, just as null does.
    fill_values = {
        "status": "",
        "customer_sentiment": "",
        "csat_score": LOW_SATISFACTION + 1,
    }
    labelled_df = (
        with_features(read_table(spark, data_dir, "tickets"))
        .select(
            "ticket_id",
            *FEATURES,
            *fill_values,
            *(rules[rule].alias(f"label_{rule}") for rule in RULE_COLUMNS),
        )
        .fillna(fill_values)
    )
    categorical_columns = (*CATEGORICAL_FEATURES, "status", "customer_sentiment")
    encoded_df = materialize(
        load_category_encoder(
            fit_category_codes(labelled_df, categorical_columns), categorical_columns
        )
        .encode(labelled_df)
        .drop("unseen")
    )

    def evaluate_rule(rule: str) -> list[tuple]:
        label = f"label_{rule}"
        rule_columns = RULE_COLUMNS[rule]
        split_df = with_stratified_split(encoded_df, label)
        positive_count = encoded_df.where(F.col(label) == 1).count()
        non_leaking_features = [name for name in FEATURES if name not in rule_columns]
        rule_results = []
        for leaked, input_columns in (
            (False, non_leaking_features),
            (True, [*non_leaking_features, *rule_columns]),
        ):
            dataset = Dataset.of(
                split_df.withColumn(
                    "inputs", F.array(*input_columns).cast("array<double>")
                ),
                label,
            )
            rule_results.append(
                (
                    rule,
                    leaked,
                    positive_count,
                    training.train(spec, dataset).metrics["roc_auc"],
                )
            )
        return rule_results

    results = [
        result
        for rule_results in training.run_concurrently(
            spark, evaluate_rule, RULE_COLUMNS
        )
        for result in rule_results
    ]
    return create_local_dataframe(
        spark, results, "rule string, leaked boolean, positives bigint, roc_auc double"
    )
