"""Jobs that run each corpus operator with production settings over its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.llm.chat import render_perspectives, with_loss_mask
from deskwatch.llm.decontamination import flag_contamination
from deskwatch.llm.jaccard import similarity_groups
from deskwatch.llm.language import identify_language, train_language_profiles
from deskwatch.llm.language_model import score_texts, train_language_model
from deskwatch.llm.line_dedup import remove_repeated_chunks
from deskwatch.llm.pieces import PieceModel, encode_texts
from deskwatch.llm.quality import evaluate_quality, learn_quality_rules
from deskwatch.llm.shingles import Similarity
from deskwatch.llm.tables import read_corpus_table, read_documents
from deskwatch.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from deskwatch.operators.frames import create_local_dataframe

__all__ = [
    "url_verdicts",
    "document_languages",
    "quality_verdicts",
    "deduplicated_lines",
    "near_copy_groups",
    "benchmark_contamination",
    "document_likelihoods",
    "token_digests",
    "chat_examples",
]

# The crawl's allowlist and blocklist, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
NEAR_DUPLICATE_SIMILARITY = Similarity(width=3, threshold=0.9)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is held out from training for evaluation. Documents with a null id never are."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_held_out(3, 1))
    profiles = train_language_profiles(docs.where(~F.col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, with the number of matched items and the word span."""
    flagged = flag_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "first_word", "last_word"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids, decoded text and token byte spans."""
    encoded = encode_texts(
        read_documents(spark, data_dir),
        PieceModel.load(model_path),
        packed=True,
        decode=True,
    )
    digests = (
        F.sha2(name, 256).alias(f"{name}_sha256")
        for name in ("ids", "decoded", "byte_bounds")
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def chat_examples(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Render every conversation from each participant's perspective, with token ids and a loss mask."""
    dialogues = render_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return with_loss_mask(dialogues, PieceModel.load(model_path))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(7, 2).alias("held_out"), "text"
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    scored = score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates transitively, linking documents with Jaccard similarity >= 0.9 on three-word shingles."""
    groups = similarity_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_documents(spark, data_dir)
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")
