"""Feature engineering jobs: raw features, text, category encoding, scaling, train/test splits and feature fusion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.features import FEATURES
from deskwatch.functions.labels import escalated
from deskwatch.functions.text import TOKEN_LIMIT, build_ticket_text, split_words
from deskwatch.operators import splitting
from deskwatch.operators.features import (
    Preprocessor,
    fit_category_codes,
    fit_scaler,
    load_category_encoder,
    undated_rows,
    with_features,
)
from deskwatch.operators.frames import cached, with_columns_no_inline
from deskwatch.operators.vectors import fused_inputs, with_stored_vector
from deskwatch.sources.inputs import read_with_parallelism, read_table
from deskwatch.sources.models import get_latest_run
from deskwatch.sources.outputs import (
    OutputTable,
    WriteResult,
    quarantine_rows,
    overwrite_and_read,
)
from deskwatch.sources.workspace import Folder, open_workspace

__all__ = [
    "ticket_features",
    "ticket_texts",
    "category_codes",
    "scaler_statistics",
    "stratified_split",
    "random_split",
    "prepare_training_data",
    "fuse_features",
]


def build_dated_features(tickets: DataFrame, folder: Folder) -> DataFrame:
    """Add raw features to tickets. Rows without a parseable timestamp are quarantined in ``undated`` and counted."""
    quarantine_rows(undated_rows(tickets), folder / "undated")
    return with_features(tickets)


def select_training_columns(features_df: DataFrame) -> DataFrame:
    """Select the key, label, raw features and text, excluding the label's source columns to avoid target leakage."""
    return features_df.select(
        "ticket_id",
        escalated().alias("escalated"),
        *FEATURES,
        build_ticket_text().alias("combined_text"),
    )


def write_training_data(split: DataFrame, folder: Folder) -> WriteResult:
    """Fit and save ``encoders`` on all rows and ``scaler`` on training rows, then transform and write both splits."""
    with cached(split.select(*FEATURES, "split")) as features_df:
        category_encoder = load_category_encoder(
            overwrite_and_read(fit_category_codes(features_df), folder / "encoders")
        )
        scaler_df = overwrite_and_read(
            fit_scaler(
                category_encoder.encode(features_df.where(splitting.is_train()))
            ),
            folder / "scaler",
        )
    preprocessed_df = (
        Preprocessor.with_scaler(category_encoder, scaler_df)
        .transform(split)
        .select(*split.columns)
    )
    return OutputTable(folder / "training_data").replace(
        preprocessed_df, partition_by="split"
    )


def load_fused_tickets(workspace: Folder, data_dir: str) -> DataFrame:
    """Load tickets that have a valid timestamp, with a ``has_vector`` flag.

    Where the flag is true, ``fused`` holds the features, transformed by the latest run's preprocessor, followed by
    the stored embedding.
    """
    preprocessor = get_latest_run(workspace, data_dir).preprocessor()
    tickets, vectors = (
        read_table(workspace.spark, data_dir, name)
        for name in ("tickets", "ticket_vectors")
    )
    joined_df = with_stored_vector(
        select_training_columns(with_features(tickets)).drop("combined_text"), vectors
    )
    return preprocessor.transform(joined_df).select(
        "ticket_id",
        fused_inputs().alias("fused"),
        "escalated",
        F.col("embedding").isNotNull().alias("has_vector"),
    )


def ticket_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the twelve raw features, creation date and month name for each ticket row with a valid timestamp."""
    features_df = build_dated_features(
        read_table(spark, data_dir, "tickets"), open_workspace(spark, workspace)
    )
    created_date = F.to_date("created")
    month_name = F.date_format(
        F.make_date(F.lit(2000), "created_month", F.lit(15)), "MMMM"
    )
    return features_df.select(
        "ticket_id",
        *FEATURES,
        created_date.alias("created_date"),
        month_name.alias("month_name"),
    )


def ticket_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket row's full text, word count and text truncated to the encoder's 128-word limit."""
    texts_df = read_with_parallelism(spark, data_dir, "tickets").select(
        "ticket_id", build_ticket_text().alias("combined_text")
    )
    return with_columns_no_inline(
        texts_df, words=split_words(F.col("combined_text"))
    ).select(
        *texts_df.columns,
        F.size("words").alias("word_count"),
        F.array_join(F.slice("words", 1, TOKEN_LIMIT), " ").alias("short_text"),
        (F.size("words") > TOKEN_LIMIT).alias("truncated"),
    )


def category_codes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit and save the ordinal encodings of the five categorical features."""
    codes_df = fit_category_codes(with_features(read_table(spark, data_dir, "tickets")))
    return overwrite_and_read(codes_df, open_workspace(spark, workspace) / "encoders")


def scaler_statistics(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit the scaler on all tickets with a valid timestamp, and save it with the category encodings it depends on."""
    folder = open_workspace(spark, workspace)
    features_df = with_features(read_table(spark, data_dir, "tickets"))
    category_encoder = load_category_encoder(
        overwrite_and_read(fit_category_codes(features_df), folder / "encoders")
    )
    return overwrite_and_read(
        fit_scaler(category_encoder.encode(features_df)), folder / "scaler"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write each ticket's assignment in an 80/20 train/test split stratified by the escalation label."""
    labelled_df = read_table(spark, data_dir, "tickets").withColumn(
        "escalated", escalated()
    )
    return overwrite_and_read(
        splitting.assign_stratified_splits(labelled_df),
        open_workspace(spark, workspace) / "split",
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tickets to a hash-based train/test split of about 80/20 that is stable as the table grows."""
    tickets = (
        read_table(spark, data_dir, "tickets")
        .groupBy("ticket_id")
        .agg(F.count("*").alias("row_count"))
    )
    return tickets.withColumn("split", splitting.hash_split())


def prepare_training_data(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write labelled, encoded and scaled train and test sets with their text, and save the encoders and scaler."""
    folder = open_workspace(spark, workspace)
    split = splitting.with_stratified_split(
        select_training_columns(
            build_dated_features(read_table(spark, data_dir, "tickets"), folder)
        )
    )
    preprocessed_df = write_training_data(split, folder).read()
    return preprocessed_df.select(
        "ticket_id", "split", "escalated", *FEATURES, "combined_text"
    )


def fuse_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the concatenated features and stored text embedding for each ticket row with a valid timestamp.

    Rows without an embedding are quarantined in ``without_vector`` and counted.
    """
    folder = open_workspace(spark, workspace)
    with cached(load_fused_tickets(folder, data_dir)) as fused_df:
        quarantine_rows(
            fused_df.where("NOT has_vector").select("ticket_id"),
            folder / "without_vector",
        )
        return overwrite_and_read(
            fused_df.where("has_vector").drop("has_vector"), folder / "fused"
        )
