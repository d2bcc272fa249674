import random

import pytest

from deskwatch.errors import ConfigurationError
from deskwatch.llm import decontamination
from deskwatch.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from deskwatch.llm.jobs import benchmark_contamination
from deskwatch.operators import joins
from tests.llm import plain
from tests.llm.builders import make_documents, make_random_words, read_sample_rows


def make_benchmark(spark, texts):
    return make_documents(spark, texts).toDF("item_id", "text")


@pytest.mark.parametrize("is_large", [False, True])
def test_overlaps_match_brute_force_search(sliced_spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(4)
    items = [
        make_random_words(rng, length) for length in (3, 7, 9, 11, 12, 13, 14, 30, 60)
    ]

    def make_perturbed_text():
        words = rng.choice(items)[rng.randrange(3) :]
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.3])
        reformatted = (rng.choice([word, f"{word.title()}, -"]) for word in words)
        perturbed = [
            "swapped" if rng.random() < substitution_rate else word
            for word in reformatted
        ]
        return " ".join(
            [
                *make_random_words(rng, rng.randrange(9)),
                *perturbed,
                *make_random_words(rng, rng.randrange(9)),
            ]
        )

    texts, items = [make_perturbed_text() for _ in range(300)], [
        " ".join(words) for words in items
    ]
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (span := plain.find_overlap_span(text, item))
    ]
    assert 60 < len(expected) < 240
    assert (
        sorted(
            find_overlaps(
                make_documents(sliced_spark, texts), make_benchmark(sliced_spark, items)
            ).collect()
        )
        == expected
    )


def test_contamination_is_detected_per_row_not_across_documents(spark):
    words = make_random_words(random.Random(5), 20)
    item = " ".join(words)
    head = " ".join(words[:10])
    tail = " ".join(words[10:])
    docs_df = make_documents(
        spark, [(1, head), (2, tail), (3, item), (3, "clean"), (None, f"so {item}")]
    ).coalesce(1)
    benchmark_df = make_benchmark(
        spark, [(None, item), (None, item), (2, ""), (3, None)]
    )
    assert set(
        flag_contamination(docs_df, benchmark_df).where("contaminated").collect()
    ) == {(3, item, 1, 0, 19, True), (None, f"so {item}", 1, 1, 20, True)}
    assert sorted(drop_contaminated(docs_df, benchmark_df).collect()) == [
        (1, head),
        (2, tail),
        (3, "clean"),
    ]
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == 5


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ConfigurationError, match="miss a window"):
        SeedConfig(masks=("1111111", "1110010111"))
    assert SeedConfig(window=8, substitutions=0, masks=("11111111",)).context == range(
        8
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [item["text"] for item in read_sample_rows(sample_dir, "benchmark")]
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert flagged_ids
    for row in read_sample_rows(sample_dir):
        if row["doc_id"] in flagged_ids:
            assert any(plain.find_overlap_span(row["text"], item) for item in items)
        else:
            assert not any(item in row["text"] for item in items)
