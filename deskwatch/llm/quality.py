"""Quality filtering: text statistics, fixed base checks, and interpretable rejection rules learned from labels."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.decision_lists import DecisionList, learn_decision_list
from deskwatch.llm.rows import bounded_sample, unique_column_name
from deskwatch.llm.tasks import Columns, add_arrow_columns
from deskwatch.llm.words import Words
from deskwatch.operators.frames import materialize
from deskwatch.operators.joins import broadcast_or_salted_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
RATIO_COLUMNS = (
    "symbol_share",
    "upper_share",
    "letter_share",
    "digit_share",
    "repeat_word_share",
    "dup_line_share",
    "distinct_word_share",
    "sentence_end_share",
    "mean_word_length",
    "words_per_line",
)

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 3


def _factorize_per_text(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return an id per occurrence, shared by equal tokens in the same text, and each text's distinct token count."""
    stride = len(tokens.vocabulary) + 1
    token_ids, unique_keys = pd.factorize(tokens.owners() * stride + tokens.codes)
    return token_ids, np.bincount(
        unique_keys // stride, minlength=len(tokens.offsets) - 1
    )


def _in_repeated_window(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in an n-gram that repeats within its text. N-gram ids are exact, not hashed."""
    text_indices = words.owners()
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_indices[:-last_offset] == text_indices[last_offset:])
    ngram_ids = word_ids[starts]
    for offset in range(1, _REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(text_indices), bool)
    mask[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask


def _compute_statistics(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.invert(pc.ascii_is_space(lines.vocabulary)))
    word_ids, n_distinct_words = _factorize_per_text(words)
    n_words = words.counts()
    n_lines = lines.counts()
    n_chars = words.totals(pc.utf8_length(words.vocabulary))
    n_repeat_words = words.sums(_in_repeated_window(words, word_ids))
    n_dup_lines = n_lines - _factorize_per_text(lines)[1]

    def count_chars(pattern: str) -> np.ndarray:
        return words.totals(pc.count_substring_regex(words.vocabulary, pattern))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    n_symbols = count_chars(_SYMBOLS)
    return {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "symbol_share": safe_divide(n_symbols, n_chars),
        "upper_share": safe_divide(
            words.totals(pc.utf8_is_upper(words.vocabulary)), n_words
        ),
        "letter_share": safe_divide(n_chars - count_chars(r"[^\pL\pM]"), n_chars),
        "digit_share": safe_divide(count_chars("[0-9]"), n_chars),
        "repeat_word_share": safe_divide(n_repeat_words, n_words),
        "dup_line_share": safe_divide(n_dup_lines, n_lines),
        "distinct_word_share": safe_divide(n_distinct_words, n_words),
        "sentence_end_share": safe_divide(
            words.totals(pc.match_substring_regex(words.vocabulary, "[.!?]$")), n_words
        ),
        "mean_word_length": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
    }


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for each full ``text``. All are 0 if it is null or has no words.

    Words are split on ASCII whitespace and compared exactly. ``word_chars`` counts their code points and
    ``n_symbols`` those among ``#*$%&|<>``. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an
    earlier line. ``n_repeat_words`` counts words in a trigram that repeats within the text. ``upper_share`` is
    the fraction of uppercase words.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in RATIO_COLUMNS),
        ]
    )
    return add_arrow_columns(docs, _compute_statistics, ["text"], schema)


def _fails_base_checks() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **settings
) -> DecisionList:
    """Learn rules that reject documents whose ``quality`` in ``labels`` is 0; see ``learn_decision_list``.

    At most ``max_examples`` labelled documents are sampled by hash, and only their statistics are collected.
    Null labels and ids are ignored, as are documents with conflicting labels and those that fail the base checks.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    consensus = labels_by_doc.agg(
        F.every(F.col("quality") == 0).alias("poor"),
        F.some(F.col("quality") == 0).alias("doubted"),
    )
    consensus = materialize(
        consensus.where(F.col("poor") == F.col("doubted")).drop("doubted")
    )
    sampled_labels = bounded_sample(consensus, max_examples, "doc_id")
    labelled_docs = broadcast_or_salted_join(
        docs.select("doc_id", "text"), sampled_labels, "doc_id"
    )
    features = materialize(
        add_text_statistics(labelled_docs)
        .where(~_fails_base_checks())
        .drop("text")
        .distinct()
    )
    sample = (
        bounded_sample(features, max_examples, "doc_id", *COUNT_COLUMNS)
        .toArrow()
        .to_pandas()
    )
    return learn_decision_list(
        sample[[*RATIO_COLUMNS, "n_words"]], sample["poor"].to_numpy(bool), **settings
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, ``base_failed``, the first learned ``rule`` that rejects the text, and ``kept``.

    A text fails the base checks if it has fewer than 50 words (including null and empty texts) or more than half of
    its words are in repeated trigrams. It is kept if it passes them and no rule rejects it. Requires no shuffle.
    """
    evaluated = add_text_statistics(docs).withColumns(
        {"base_failed": _fails_base_checks(), "rule": rules.first_rule()}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    row_col = unique_column_name(docs, "row")
    return (
        evaluate_quality(docs.select(F.struct("*").alias(row_col), "text"), rules)
        .where("kept")
        .select(f"{row_col}.*")
    )
