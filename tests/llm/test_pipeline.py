import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from deskwatch.llm.pieces import PieceModel
from deskwatch.llm.tables import SCHEMAS
from deskwatch.operators.frames import create_local_dataframe
from tests.llm.builders import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_lines,
    make_random_words,
    with_conflicting_columns,
)


def with_metadata_columns(docs):
    return docs.withColumns(
        {
            "lang": F.lit("en"),
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("long"),
        }
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = ["\n".join(make_random_lines(rng, 12)) for _ in range(30)]
    single_line_text = " ".join(make_random_words(rng, 200))
    benchmark_words = make_random_words(rng, 30)
    # Synthetic low-quality documents: words separated by symbols.
    low_quality_texts = ["### ".join(make_random_words(rng, 80)) for _ in range(10)]
    texts = [*clean_texts, single_line_text, *low_quality_texts, None, "too short"]
    texts += [
        clean_texts[0],
        "\n".join([*make_random_lines(rng, 30), clean_texts[1]]),
        f"{single_line_text} and more",
    ]
    texts += [
        " ".join(
            [
                *make_random_words(rng, 60),
                *benchmark_words[:10],
                "changed",
                *benchmark_words[11:],
            ]
        )
    ]
    labels = [(doc_id, int(doc_id <= 30), 0) for doc_id in range(38)]
    with_metadata_columns(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name, rows in (
        ("labels", labels),
        ("benchmark", [(0, " ".join(benchmark_words))]),
    ):
        create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    token_rows = run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("out/*"))
    ]
    rows_by_stage = [{row.doc_id: row for row in df.collect()} for df in stage_dfs]
    removed_ids = [
        before - after.keys()
        for before, after in zip(
            [set(range(len(texts))), *map(set, rows_by_stage)], rows_by_stage
        )
    ]
    assert removed_ids == [set(range(31, 43)), {43}, {45}, {46}, set()]
    assert [rows_by_stage[3][doc_id].text for doc_id in range(31)] == texts[:31]
    assert (
        rows_by_stage[3][44].n_chars == len(rows_by_stage[3][44].text) < len(texts[44])
    )
    model = PieceModel.load()
    assert all(
        row.lossless
        and model.decode(np.array(row.ids)) == rows_by_stage[3][row.doc_id].text
        for row in token_rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, tiny_dir, stage
):
    text = "\n".join(make_random_lines(random.Random(1), 12))
    docs = with_conflicting_columns(
        with_metadata_columns(
            make_documents(
                spark, [*enumerate(EDGE_CASE_TEXTS), (None, text), (None, text)]
            )
        )
    )
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    output_df = stage(spark, docs, tiny_dir)
    rows = output_df.collect()
    assert None in {row.doc_id for row in rows}
    if stage is not STAGES[-1][1]:
        assert output_df.dtypes == docs.dtypes
        assert all(
            row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
    assert stage(spark, docs.limit(0), tiny_dir).collect() == []
