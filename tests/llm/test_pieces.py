import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from deskwatch.errors import ConfigurationError, ModelError
from deskwatch.llm.jobs import token_digests
from deskwatch.llm.pieces import (
    TOKENIZER_DIR_VARIABLE,
    PieceModel,
    decode_ids,
    encode_texts,
)
from deskwatch.operators.frames import create_local_dataframe
from tests.comparison import collect_by_key
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents, read_sample_rows
from tests.test_encoders import message

# Ligatures, full-width and composed letters, stripped control characters, whitespace variants, and out-of-vocabulary characters.
EDGE_CASE_FRAGMENTS = [
    *"ab é▁\t\n\x00\x01ﬁ①Ａ㍿¨🫠ｶﾞ",
    "  ",
    "é",
    "각",
    " ",
    "​",
    "<ﬁ>",
    "<s>",
]


def make_model_variant(
    rule_name: str | None,
    remove_extra_whitespaces: int,
    add_dummy_prefix: int = 1,
    whitespace_as_suffix: int = 0,
    user_symbol: str | None = None,
) -> bytes:
    """Return the serialized default model with normalisation overrides and an optional user-defined symbol, without retraining."""
    normalizer_spec = (
        SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        if rule_name
        else b""
    )
    settings = message(
        (
            3,
            normalizer_spec
            + message((3, add_dummy_prefix), (4, remove_extra_whitespaces), (5, 1)),
        ),
        (2, message((24, whitespace_as_suffix))),
    )
    return (
        PieceModel.load().serialized
        + settings
        + (message((1, message((1, user_symbol), (3, 4)))) if user_symbol else b"")
    )


@pytest.mark.parametrize(
    "settings",
    [
        (None, 0),
        (None, 1),
        ("nmt_nfkc", 1),
        ("nfkc_cf", 0, 0),
        ("nmt_nfkc", 1, 1, 1),
        ("nmt_nfkc", 1, 1, 0, "<ﬁ>"),
    ],
)
def test_ids_and_byte_offsets_match_sentencepiece(settings):
    serialized = make_model_variant(*settings)
    rng = random.Random(6)
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    for _ in range(1500):
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9))).encode()
        ids, offsets = model.encode(text)
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == [1, *expected["ids"], 2], text
        assert list(pairwise(offsets.tolist()))[1:-1] == expected["offsets"], text
        assert (offsets[0], offsets[-1]) == (0, len(text))


@pytest.mark.parametrize(
    "change, by_word",
    [
        pytest.param(b"", True, id="stock"),
        pytest.param(message((3, message((3, 0)))), True, id="no added blank"),
        pytest.param(
            message((1, message((1, "a▁b"), (3, 4)))), False, id="a piece of two words"
        ),
        pytest.param(message((2, message((3, 1)))), False, id="unigram"),
    ],
)
def test_encode_batch_splits_by_word_only_when_output_is_unchanged(change, by_word):
    serialized = PieceModel.load().serialized + change
    rng = random.Random(7)
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    fragments = [*EDGE_CASE_FRAGMENTS, "a b", " the", "ing ", " " * 19]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
    ]
    assert model.divides_by_word == by_word
    for text, (ids, offsets) in zip(
        texts, model.encode_batch(pa.array(texts)), strict=True
    ):
        expected = reference.encode_as_offset_mapping((text or "").encode())
        assert ids.tolist() == [1, *expected["ids"], 2], text
        assert list(pairwise(offsets.tolist()))[1:-1] == expected["offsets"], text
    assert model.encode_batch(pa.array([], pa.string())) == []


def test_offsets_map_normalised_tokens_to_original_text():
    text = "  ﬁne   ｄay ".encode()
    _, offsets = PieceModel(make_model_variant("nmt_nfkc", 1)).encode(text)
    assert [text[start:end].decode() for start, end in pairwise(offsets)] == [
        "  ",
        "ﬁne",
        "   ｄay",
        " ",
    ]


def test_sample_digests(spark, sample_dir):
    reference = SentencePieceProcessor(model_proto=PieceModel.load().serialized)
    results = collect_by_key(token_digests(spark, sample_dir), "doc_id")
    for row in read_sample_rows(sample_dir):
        ids = reference.encode(row["text"], add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids).encode()
        expected = [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]
        assert list(results[row["doc_id"]].values())[1:4] == expected


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, packed):
    model = PieceModel.load()
    rows = decode_ids(
        encode_texts(make_documents(spark, EDGE_CASE_TEXTS), model, packed), model
    ).collect()
    assert [row.decoded for row in sorted(rows)] == [
        (text or "").replace("▁", " ") for text in EDGE_CASE_TEXTS
    ]
    assert [row.n_tokens for row in sorted(rows)[:2]] == [2, 2]


def test_invalid_ids_decode_to_null(spark):
    ids_df = create_local_dataframe(
        spark, [(None,), ([5, None],), ([-1],), ([32_000],), ([],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, PieceModel.load()).collect()] == [
        None,
        None,
        None,
        None,
        "",
    ]


def test_missing_or_corrupt_model_raises_clear_error(monkeypatch):
    with pytest.raises(ModelError):
        PieceModel(b"not a model")
    monkeypatch.delenv(TOKENIZER_DIR_VARIABLE)
    with pytest.raises(ConfigurationError, match=TOKENIZER_DIR_VARIABLE):
        PieceModel.load()
