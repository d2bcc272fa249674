import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from deskwatch.llm import line_dedup
from deskwatch.llm.jobs import deduplicated_lines
from deskwatch.llm.line_dedup import Chunking, remove_repeated_chunks
from deskwatch.operators import joins
from tests.llm import plain
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_lines,
    make_random_words,
    read_sample_rows,
)


def collect_chunks(spark, texts, chunking=Chunking()):
    return [
        chunks
        for _, chunks in sorted(
            make_documents(spark, texts)
            .select("doc_id", chunking.chunks("text"))
            .collect()
        )
    ]


def deduplicate_lines_reference(spark, texts, chunking=Chunking()):
    seen = set()
    for doc_id, (text, chunks) in enumerate(
        zip(texts, collect_chunks(spark, texts, chunking))
    ):
        lines = [line for chunk in chunks or () for line in chunk]
        word_to_line = [
            i for i, line in enumerate(lines) for _ in plain.split_words(line)
        ]
        chunk_bounds = pairwise([0, *accumulate(map(len, chunks or ()))])
        nonblank_indices = (
            [i for i in range(*bounds) if plain.split_words(lines[i])]
            for bounds in chunk_bounds
        )
        spans = [("chunk", indices) for indices in nonblank_indices if len(indices) > 1]
        passage_bounds = sorted(
            set(zip(word_to_line, word_to_line[chunking.passage_words - 1 :]))
        )
        spans += [("passage", range(first, last + 1)) for first, last in passage_bounds]
        removed_indices = set()
        for span_type, indices in spans:
            dedup_key = span_type, *(lines[i].partition("\n")[0] for i in indices)
            if dedup_key in seen:
                removed_indices.update(indices)
            seen.add(dedup_key)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, deduped_text, len(removed_indices), len(text or "") - len(
            deduped_text or ""
        )


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(window=3, horizon=2, max_lines=8)]
)
def test_chunks_reconstruct_text_and_have_bounded_sizes(spark, chunking):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "same\n" * 100,
        "\n\n".join(make_random_lines(random.Random(0), 30_000)),
    ]
    chunked = collect_chunks(spark, texts, chunking)
    assert [
        "\n".join(line for chunk in chunks for line in chunk) for chunks in chunked
    ] == texts
    sizes = [len(chunk) for chunks in chunked[-2:] for chunk in chunks]
    assert (
        chunking.horizon < min(sizes)
        and max(sizes) <= chunking.max_lines + chunking.horizon
    )
    assert sum(sizes) / len(sizes) == pytest.approx(2 * chunking.horizon + 1, rel=0.05)


def test_passage_is_chunked_consistently_at_any_offset(spark):
    rng = random.Random(1)
    passage = make_random_lines(rng, 60)
    texts = [
        "\n".join(
            [*make_random_lines(rng, offset), *passage, *make_random_lines(rng, 3)]
        )
        for offset in range(8)
    ]
    chunk_only_config = Chunking(passage_words=10_000)
    first_row, *later_rows = sorted(
        remove_repeated_chunks(
            make_documents(spark, texts), chunk_only_config
        ).collect()
    )
    assert first_row.text == texts[0]
    for row in later_rows:
        remaining_lines = row.text.split("\n")
        assert (
            len(set(remaining_lines) & set(passage)) <= 10
            and len(set(remaining_lines) - set(passage)) == row.doc_id + 3
        )


def test_removes_duplicate_passages_of_at_least_50_words_regardless_of_line_count(
    spark,
):
    rng, texts, expected = random.Random(3), [], []
    for lengths in (
        [50],
        [49],
        [200],
        [49, 1],
        [1, 70, 1],
        [20, 20, 20],
        [1] * 50,
        [9] * 40,
    ):
        passage = [" ".join(make_random_words(rng, length)) for length in lengths]
        for copy_index, (num_before, num_after, separator) in enumerate(
            [(2, 2, "\n"), (0, 3, "\n\n"), (5, 0, "\n"), (1, 1, "\n")]
        ):
            before = make_random_lines(rng, num_before)
            after = make_random_lines(rng, num_after)
            texts.append(separator.join([*before, *passage, *after]))
            expected.append(
                separator.join([*before, *after])
                if copy_index and sum(lengths) >= 50
                else texts[-1]
            )
    assert [
        row.text
        for row in sorted(
            remove_repeated_chunks(make_documents(spark, texts)).collect()
        )
    ] == expected


def test_removes_overlapping_passages_without_losing_distinct_lines(sliced_spark):
    rng = random.Random(4)
    chunking = Chunking(passage_words=6)
    line_pool = [
        "",
        " ",
        *(
            " ".join(make_random_words(rng, length))
            for length in (1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 9)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(200)),
    ]
    results = sorted(
        remove_repeated_chunks(make_documents(sliced_spark, texts), chunking).collect()
    )
    assert results == list(deduplicate_lines_reference(sliced_spark, texts, chunking))
    assert set(line_pool) <= {
        line for row in results for line in (row.text or "").split("\n")
    }


def test_long_duplicate_of_short_lines_is_compared_only_once(spark):
    text = "\n".join(f"word{i}" for i in range(5000))
    candidates_df = line_dedup._find_candidate_spans(
        line_dedup._span_table(make_documents(spark, [text, text]), Chunking())
    )
    assert sum(row.end - row.start for row in candidates_df.collect()) == 2 * 5000


@pytest.mark.parametrize("strain", ["none", "no broadcasts", "colliding fingerprints"])
def test_removes_only_exact_duplicates_after_first_occurrence(
    sliced_spark, monkeypatch, strain
):
    original_span_table = line_dedup._span_table
    if strain == "no broadcasts":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    if strain == "colliding fingerprints":
        monkeypatch.setattr(
            line_dedup,
            "_span_table",
            lambda *args: original_span_table(*args).withColumn(
                "fingerprint", F.lit(1)
            ),
        )
    rng = random.Random(2)
    line_pool = ["a", "A", "a ", "b\r", "é", "", " ", "c"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(300)),
    ]
    expected = list(deduplicate_lines_reference(sliced_spark, texts))
    assert sum(row[2] for row in expected) > 100
    assert (
        sorted(remove_repeated_chunks(make_documents(sliced_spark, texts)).collect())
        == expected
    )


def test_lowest_doc_id_keeps_text_and_duplicate_rows_count_as_one_document(spark):
    text = "first line\nsecond line"
    docs = make_documents(
        spark,
        [
            (None, text),
            (9, text),
            (4, text),
            (4, text),
            (1, "first line"),
            (2, "first line"),
        ],
    )
    results = sorted(
        remove_repeated_chunks(docs).select("doc_id", "text").collect(), key=str
    )
    assert results == [
        (1, "first line"),
        (2, "first line"),
        (4, text),
        (4, text),
        (9, ""),
        (None, ""),
    ]


def test_deduplicates_sample_without_python_udfs(
    spark, sample_dir, capsys, monkeypatch
):
    texts = [
        row["text"]
        for row in sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    ]
    assert sorted(deduplicated_lines(spark, sample_dir).collect()) == list(
        deduplicate_lines_reference(spark, texts)
    )
    for module in (line_dedup, joins):
        monkeypatch.setattr(module, "materialize", lambda df: df)
    deduplicated_lines(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
