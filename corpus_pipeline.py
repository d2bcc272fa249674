"""Clean and tokenize raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage consumes the previous stage's output. Results are materialized as Parquet and read back, which avoids
recomputation and lets each stage be inspected. All stages except the last preserve the ``documents`` schema.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.llm.decontamination import drop_contaminated
from deskwatch.llm.jaccard import drop_near_duplicates
from deskwatch.llm.line_dedup import remove_repeated_chunks
from deskwatch.llm.pieces import PieceModel, encode_texts
from deskwatch.llm.quality import drop_low_quality, learn_quality_rules
from deskwatch.llm.shingles import Similarity
from deskwatch.llm.tables import read_corpus_table
from deskwatch.sources.inputs import ensure_parallelism
from deskwatch.sources.workspace import open_workspace

log = logging.getLogger("deskwatch.llm")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by a rule learned from ``labels``.

    Null and empty texts count as too short. Without usable labels, only the fixed baseline thresholds apply.
    """
    docs = ensure_parallelism(docs)
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    log.info("Rejecting documents by these rules:\n%s", rules)
    return drop_low_quality(docs, rules)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop any documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. All other rows, including null and empty texts, are unchanged.
    """
    deduped_df = remove_repeated_chunks(
        ensure_parallelism(docs).select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_lines_removed") == 0
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    filtered_df = deduped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts without words never match and are retained.
    """
    return drop_near_duplicates(
        ensure_parallelism(docs), Similarity(width=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that match a ``benchmark`` item on 11 of 13 consecutive words. Null texts are retained."""
    return drop_contaminated(
        ensure_parallelism(docs), read_corpus_table(spark, data_dir, "benchmark")
    )


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each row's token ``ids`` and a ``lossless`` round-trip flag. Null text is encoded as empty."""
    encoded_df = encode_texts(
        ensure_parallelism(docs), PieceModel.load(model_path), decode=True
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Tables are written to ``output_dir``, which defaults to a new workspace directory. Nothing is overwritten.
    """
    output = open_workspace(spark, output_dir)
    if output_dir is None:
        output /= f"corpus-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = (output / f"{stage_number}_{name}").path
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        log.info("%s kept %d documents in %s", name, docs.count(), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the stages' tables")
    given = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(SparkSession.builder.getOrCreate(), given.data_dir, given.output_dir)
