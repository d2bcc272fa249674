import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from deskwatch.llm.jobs import document_languages
from deskwatch.llm.language import train_language_profiles
from deskwatch.operators.frames import create_local_dataframe
from tests.comparison import collect_by_key
from tests.llm.builders import make_random_words, read_sample_rows


def train_language_identifier(spark, examples, **kwargs):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return train_language_profiles(
        create_local_dataframe(spark, rows, "doc_id long, lang string, text string"),
        **kwargs,
    )


def predictions(profiles, texts):
    return list(zip(*profiles.predict(pa.array(texts, pa.string())).values()))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    results = collect_by_key(document_languages(spark, sample_dir), "doc_id")
    held_out = [
        row
        for row in read_sample_rows(sample_dir)
        if results[row["doc_id"]]["held_out"]
    ]
    assert 0.25 < len(held_out) / len(results) < 0.42
    assert sum(
        results[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.99 * len(held_out)


def test_scores_back_off_from_words_to_shorter_ngrams(spark):
    rng = random.Random(1)
    max_ngram_size = 3
    prob_floor = 2 * 4 / 1_000_000 / 10
    train_words = {
        "aa": make_random_words(rng, 60, "abcdé"),
        "bb": make_random_words(rng, 80, "cdéfg"),
    }

    def extract_features(word, size):
        padded = f" {word} "
        ngrams = (padded[i : i + size] for i in range(len(padded) - size + 1))
        return [ngram for ngram in ngrams if ngram != " "] if size else [word]

    def score_word(word, lang):
        for size in (0, *range(max_ngram_size, 0, -1)):
            counts = {
                name: Counter(f for w in words for f in extract_features(w, size))
                for name, words in train_words.items()
            }
            if known := [
                feature
                for feature in extract_features(word, size)
                if any(feature in seen for seen in counts.values())
            ]:
                return sum(
                    math.log10(
                        counts[lang][feature] / counts[lang].total() or prob_floor
                    )
                    for feature in known
                ) / len(known)
        return 0

    profiles = train_language_identifier(
        spark,
        [(lang, " ".join(words)) for lang, words in train_words.items()],
        longest_gram=max_ngram_size,
    )
    texts = [
        [rng.choice(train_words["aa"]), *make_random_words(rng, 3, "abcdéfgxyz"), "zzz"]
        for _ in range(30)
    ]
    for words, (lang, score) in zip(
        texts, predictions(profiles, [", ".join(words).upper() for words in texts])
    ):
        likelihoods = {
            name: 10 ** (sum(score_word(word, name) for word in words) / len(words))
            for name in train_words
        }
        assert (lang, score) == (
            max(likelihoods, key=likelihoods.get),
            pytest.approx(max(likelihoods.values()) / sum(likelihoods.values())),
        )


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    profiles = train_language_identifier(
        spark, [("fr", "le chat"), ("de", "der hund"), (None, "请求"), ("es", None)]
    )
    assert profiles.languages == ("de", "fr")
    assert predictions(
        profiles, [None, "", "12 ... \N{COMBINING ACUTE ACCENT}", "请求"]
    ) == [("und", 0), ("und", 0), ("und", 0), ("de", 0.5)]
    assert predictions(train_language_identifier(spark, []), ["le chat"]) == [
        ("und", 0)
    ]


def test_profiles_respect_max_features_and_retain_rare_language(spark):
    rng = random.Random(2)
    examples = [
        ("big", " ".join(make_random_words(rng, 50, "abcdefg"))) for _ in range(300)
    ] + [("rare", "xyz zyx")]
    profiles = train_language_identifier(
        spark, examples, documents_per_language=20, max_features=600
    )
    assert sum(len(profile.gains) for profile in profiles.by_size.values()) <= 600
    assert [lang for lang, _ in predictions(profiles, ["fade bag", "yxz"])] == [
        "big",
        "rare",
    ]
