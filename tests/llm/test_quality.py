import random

import numpy as np
import pandas as pd

from deskwatch.llm.decision_lists import DecisionList, learn_decision_list
from deskwatch.llm.jobs import quality_verdicts
from deskwatch.llm.quality import (
    evaluate_quality,
    learn_quality_rules,
    add_text_statistics,
)
from deskwatch.llm.tables import read_corpus_table
from deskwatch.operators.frames import create_local_dataframe
from tests.comparison import collect_by_key
from tests.llm import plain
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_words,
    read_sample_rows,
)


def test_text_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "A ",
        "b ",
        "\n",
        "\n",
        "é#",
        "<|>",
        "\r",
        "\N{NO-BREAK SPACE}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)),
    ]
    for row in add_text_statistics(make_documents(spark, texts)).collect():
        expected = plain.compute_text_counts(row.text)
        assert {name: row[name] for name in expected} == expected, row.text


def test_base_filter_requires_50_words_and_limits_repetition_to_half(spark):
    words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words,
            words[1:],
            words[:25] + ["x"] * 25,
            words[:24] + ["x"] * 26,
        )
    ]
    results = sorted(
        evaluate_quality(
            make_documents(spark, [*texts, None]), DecisionList()
        ).collect()
    )
    assert (
        [row.kept for row in results]
        == [not row.base_failed for row in results]
        == [True, False, True, False, False]
    )


def test_conjunctions_are_recovered_from_noisy_labels_and_applied_in_order(spark):
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=["a", "b", "c", "noise"])
    true_labels = (
        (examples.a > 0.8) | ((examples.b <= 0.3) & (examples.c > 0.6))
    ).to_numpy()
    model = learn_decision_list(
        examples[:4000], (true_labels ^ (rng.random(6000) < 0.03))[:4000]
    )

    fired_rules = [
        row[0]
        for row in spark.createDataFrame(examples[4000:])
        .select(model.first_rule())
        .collect()
    ]

    assert (
        np.mean([rule is not None for rule in fired_rules] == true_labels[4000:]) > 0.98
        and len(model.rules) <= 6
    )
    for rule, row in zip(fired_rules, examples[4000:].to_dict("records")):
        matching_rules = (
            candidate
            for candidate in model.rules
            if all(
                condition.test(row[condition.statistic])
                for condition in candidate.conditions
            )
        )
        assert rule == next(map(str, matching_rules), None)


def test_uninformative_or_single_class_labels_produce_no_rules():
    examples = pd.DataFrame({"a": [1.0, 1.0, 2.0, 2.0] * 30})
    for labels in ([True, False] * 60, [True] * 120, [False] * 120):
        assert learn_decision_list(examples, np.array(labels)) == DecisionList()
    assert learn_decision_list(examples[:0], np.array([], bool)) == DecisionList()


def test_null_and_conflicting_labels_are_ignored(spark):
    rng = random.Random(2)
    texts = [" ".join(make_random_words(rng, 60)) for _ in range(60)]
    docs = make_documents(
        spark,
        [text.upper() if doc_id < 20 else text for doc_id, text in enumerate(texts)],
    )
    labels = [(doc_id, int(doc_id >= 20)) for doc_id in range(60)] * 2 + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
    ]
    (rule,) = learn_quality_rules(
        docs, create_local_dataframe(spark, labels, "doc_id long, quality int")
    ).rules
    assert (str(rule), rule.positives, rule.negatives) == ("upper_share > 0.5", 19, 0)
    assert (
        learn_quality_rules(
            docs, create_local_dataframe(spark, [], "doc_id long, quality int")
        )
        == DecisionList()
    )


def test_sample_rules_generalise_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out = (
        evaluated_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in held_out]) > 0.98 and not all(
        row.kept for row in held_out
    )


def test_sample_verdicts(spark, sample_dir):
    results = collect_by_key(quality_verdicts(spark, sample_dir), "doc_id")
    for row in read_sample_rows(sample_dir):
        assert (
            plain.compute_text_counts(row["text"]).items()
            <= results[row["doc_id"]].items()
        )
    assert all(
        row["kept"] == (not row["base_failed"] and row["rule"] is None)
        for row in results.values()
    )
