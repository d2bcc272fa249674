import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from deskwatch.llm.jobs import document_likelihoods
from deskwatch.llm.language_model import score_texts, train_language_model
from deskwatch.llm.maxent import MaxentModel
from tests.comparison import assert_same_rows, collect_by_key
from tests.llm import plain
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_words,
    read_sample_rows,
)

SMALL_MODEL_PARAMS = {"classes": 6, "hash_rows": 512, "steps": 2}


@pytest.fixture
def maxent():
    rng = np.random.default_rng(0)
    model = MaxentModel.of_unigrams(
        rng.integers(1, 50, 16).astype(float), classes=4, hash_rows=32
    )
    return replace(model, weights=rng.normal(0, 0.3, (32, 4)).astype(np.float32))


def test_conditional_slot_probabilities_sum_to_one(maxent):
    sequences = np.array([[3, 9, 14, slot] for slot in range(16)])
    last_log_probs = maxent.log10_probabilities(sequences.ravel(), np.full(16, 4))[3::4]
    assert (10**last_log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_observed_minus_expected_counts_match_numerical_gradient(maxent):
    rng = np.random.default_rng(1)
    slots = rng.integers(0, 16, 60)
    lengths = np.array([25, 1, 34])
    statistics = np.zeros(256, np.float32)
    maxent.add_statistics(statistics, slots, lengths)
    direction = rng.normal(0, 0.01, (32, 4)).astype(np.float32)
    loglik_plus, loglik_minus = (
        replace(maxent, weights=maxent.weights + sign * direction)
        .log10_probabilities(slots, lengths)
        .sum()
        for sign in (1, -1)
    )
    gradient = statistics[:128] - statistics[128:]
    assert (loglik_plus - loglik_minus) / 2 * np.log(10) == pytest.approx(
        gradient @ direction.ravel(), rel=0.01
    )


def test_sample_scores_beat_exact_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    results = collect_by_key(document_likelihoods(spark, sample_dir), "doc_id")
    rows = read_sample_rows(sample_dir)
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in results.items()
    )
    train_texts = [
        row["text"] for row in rows if not results[row["doc_id"]]["held_out"]
    ]
    for row, expected in zip(
        rows, plain.compute_unigram_scores(train_texts, [row["text"] for row in rows])
    ):
        assert {
            name: results[row["doc_id"]][name] for name in expected
        } == pytest.approx(expected)
    assert results[0]["train_tokens"] == sum(
        len(plain.split_words(text)) + 1 for text in train_texts
    )
    assert (
        np.mean(
            [
                row["score"] > row["base_score"]
                for row in results.values()
                if row["held_out"]
            ]
        )
        > 0.9
    )


def test_scores_are_independent_of_partitioning_and_broadcast_vocabulary_size(
    spark, sliced_spark
):
    rng = random.Random(9)
    common_words = make_random_words(rng, 40)
    texts = [
        " ".join(rng.choices(common_words, k=30) + make_random_words(rng, 5, "abc"))
        for _ in range(100)
    ] + EDGE_CASE_TEXTS[:-1]

    def train_and_score(session, num_partitions, head_words):
        docs = make_documents(session, texts).repartition(num_partitions)
        model = train_language_model(
            docs.where("doc_id >= 20"), **SMALL_MODEL_PARAMS, head_words=head_words
        )
        assert len(model.lexicon.head) <= head_words
        return sorted(score_texts(docs, model).collect())

    join_scores = train_and_score(sliced_spark, 5, head_words=200)
    assert_same_rows(
        join_scores, train_and_score(spark, 1, head_words=10_000), tolerance=1e-5
    )
    expected = [
        (doc_id, *row.values())
        for doc_id, row in enumerate(plain.compute_unigram_scores(texts[20:], texts))
    ]
    assert_same_rows([row[:4] for row in join_scores], expected)


def test_skip_gram_features_learn_dependencies_two_words_apart(spark):
    rng = random.Random(10)
    fillers = make_random_words(rng, 15)
    pairs = [rng.choice([("either", "or"), ("neither", "nor")]) for _ in range(900)]
    train_df = make_documents(
        spark, [f"{first} {rng.choice(fillers)} {last}" for first, last in pairs]
    )
    model = train_language_model(train_df, **SMALL_MODEL_PARAMS)
    correct, incorrect = sorted(
        score_texts(
            make_documents(spark, ["either new or", "either new nor"]), model
        ).collect()
    )
    assert correct.score > incorrect.score + 0.3


def test_words_sharing_a_slot_are_distinct_contexts(spark):
    frequent_text = " ".join(make_random_words(random.Random(12), 30))
    texts = (
        [frequent_text] * 400
        + ["preheat oven", "prepay bill"] * 300
        + ["oven", "bill"] * 200
    )
    model = train_language_model(make_documents(spark, texts), **SMALL_MODEL_PARAMS)
    assert len(set(model.lexicon.look_up(pa.array(["preheat", "prepay"]))[0])) == 1
    test_df = make_documents(
        spark, ["preheat oven", "prepay oven", "prepay bill", "preheat bill"]
    )
    scores = [row.score for row in sorted(score_texts(test_df, model).collect())]
    assert scores[0] > scores[1] + 0.3 and scores[2] > scores[3] + 0.3


def test_shared_slot_mass_sums_smoothed_counts_and_reserves_one_for_unseen_words(spark):
    words = make_random_words(random.Random(11), 300, "abc")
    lexicon = train_language_model(
        make_documents(spark, [" ".join(words)]), classes=4, steps=0, head_words=150
    ).lexicon
    vocabulary = sorted({*words, ""})
    slots, _ = lexicon.look_up(pa.array(vocabulary))
    mass = np.bincount(slots, [[*words, ""].count(word) + 1 for word in vocabulary], 16)
    assert (lexicon.slot_mass - mass).tolist() == [0] * 12 + [1] * 4
