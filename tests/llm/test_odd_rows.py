"""Contract tests for all document operators: edge-case rows, conflicting column names and empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskwatch.llm.decision_lists import DecisionList
from deskwatch.llm.decontamination import flag_contamination
from deskwatch.llm.language import identify_language, train_language_profiles
from deskwatch.llm.language_model import score_texts, train_language_model
from deskwatch.llm.line_dedup import remove_repeated_chunks
from deskwatch.llm.pieces import PieceModel, encode_texts
from deskwatch.llm.pii import SpanModel, find_personal_data
from deskwatch.llm.quality import evaluate_quality
from tests.llm.builders import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_lines,
    with_conflicting_columns,
)

PASSAGE = "\n".join(make_random_lines(random.Random(0), 6))

# Each operator is keyed by the name of a column it adds.
OPERATORS = {
    "lang_pred": lambda docs: identify_language(
        docs, train_language_profiles(docs.withColumn("lang", F.lit("en")))
    ),
    "contaminated": lambda docs: flag_contamination(
        docs, make_documents(docs.sparkSession, [PASSAGE, None]).toDF("item_id", "text")
    ),
    "n_tokens": lambda docs: encode_texts(docs, PieceModel.load(), packed=True),
    "spans": lambda docs: find_personal_data(docs, SpanModel.untrained()),
    "score": lambda docs: score_texts(
        docs, train_language_model(docs, classes=4, hash_rows=64, steps=1)
    ),
    "n_lines_removed": remove_repeated_chunks,
    "kept": lambda docs: evaluate_quality(docs, DecisionList()),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_input_rows_and_passthrough_columns(spark, result):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, PASSAGE),
        (None, None),
        (50, PASSAGE),
        (50, PASSAGE),
        (50, "other text"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        result.upper(), F.lit("stale")
    )

    output_rows = [row.asDict() for row in OPERATORS[result](docs).collect()]

    assert Counter(row["doc_id"] for row in output_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        row[name] == "mine" for row in output_rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(
        row[result] not in (None, "stale") and result.upper() not in row
        for row in output_rows
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(spark, result):
    output_df = OPERATORS[result](make_documents(spark, []))
    assert result in output_df.columns and output_df.collect() == []
