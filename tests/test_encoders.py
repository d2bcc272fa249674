import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from deskwatch.errors import ConfigurationError, ModelError
from deskwatch.operators.encoders import (
    BatchEncoder,
    HashingEncoder,
    transformer_encoder,
)
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.operators.training import LATE_FUSION
from deskwatch.plans import embedding
from deskwatch.schema import ACCEPTED_VALUES
from deskwatch.sources.encoders import restore_encoder, save_encoder
from deskwatch.sources.inputs import read_table
from deskwatch.sources.runs import run_log
from tests import plain
from tests.builders import read_rows, write_tables


def vectors(spark, encoder, texts: list[str]) -> list[list[float]]:
    df = create_local_dataframe(spark, enumerate(texts), "number int, text string")
    return [
        row.embedding for row in sorted(encoder.encode(df, F.col("text")).collect())
    ]


def test_hashing_encoder_ignores_case_whitespace_and_tokens_beyond_limit(spark):
    filler = "word " * 127
    texts = [
        "Invoice is late",
        "INVOICE   is\tLate",
        "Login fails",
        filler + "last one",
        filler + "last two",
        filler + "other",
        "?",
    ]
    embeddings = vectors(spark, HashingEncoder(), texts)
    assert embeddings[0] == embeddings[1] != embeddings[2]
    assert embeddings[3] == embeddings[4] != embeddings[5]
    assert embeddings[6] == [0.0] * 768


def test_hashed_embeddings_cover_every_row_and_separate_issue_types(
    spark, sample_dir, workspace
):
    tickets = read_rows(sample_dir, "tickets")
    table = embedding.embed_ticket_text(spark, sample_dir, workspace.path).toArrow()
    texts = table["combined_text"].to_pylist()
    assert sorted(zip(table["ticket_id"].to_pylist(), texts)) == sorted(
        (row["ticket_id"], plain.text(row)) for row in tickets
    )

    vectors_by_text = dict(
        zip(
            texts,
            table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, 768),
        )
    )
    issue_types = ACCEPTED_VALUES["issue_type"]
    groups = [
        np.array(
            [
                vectors_by_text[plain.text(row)]
                for row in tickets
                if row["issue_type"] == name
            ]
        )
        for name in issue_types
    ]
    centroids = np.array(
        [group.mean(axis=0) / np.linalg.norm(group.mean(axis=0)) for group in groups]
    )
    is_correct = np.concatenate(
        [(group @ centroids.T).argmax(axis=1) == i for i, group in enumerate(groups)]
    )
    assert is_correct.mean() >= 0.4
    (entry,) = run_log(workspace).read().collect()
    assert (entry.parameters, entry.metrics) == (
        {"name": "hashed_words", "width": "768", "token_limit": "128"},
        {"rows": len(texts)},
    )


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def make_sum_pooling_model(embedding_table: np.ndarray) -> bytes:
    """Build a stub ONNX model whose first hidden state is the sum of the unmasked token embeddings."""

    def make_initializer(name: str, values: np.ndarray) -> tuple:
        data_type = 1 if values.dtype == np.float32 else 7
        return 5, message(
            *((1, size) for size in values.shape),
            (2, data_type),
            (8, name),
            (9, values.tobytes())
        )

    def make_node(
        op_type: str, inputs: list[str], output: str, *attributes: bytes
    ) -> tuple:
        return 1, message(
            *((1, name) for name in inputs),
            (2, output),
            (4, op_type),
            *((5, attr) for attr in attributes)
        )

    def make_value_info(name: str, elem_type: int) -> bytes:
        return message((1, name), (2, message((1, message((1, elem_type))))))

    graph = message(
        make_node("Gather", ["table", "input_ids"], "pieces"),
        make_node("Gather", ["switch", "attention_mask"], "mask"),
        make_node("Mul", ["pieces", "mask"], "masked"),
        make_node(
            "CumSum",
            ["masked", "axis"],
            "hidden",
            message((1, "reverse"), (3, 1), (20, 2)),
        ),
        (2, "summing"),
        make_initializer("table", embedding_table),
        make_initializer("switch", np.array([[0], [1]], np.float32)),
        make_initializer("axis", np.array(1, np.int64)),
        (11, make_value_info("input_ids", 7)),
        (11, make_value_info("attention_mask", 7)),
        (12, make_value_info("hidden", 1)),
    )
    return message((1, 8), (7, graph), (8, message((2, 14))))


@pytest.fixture
def transformer(tmp_path):
    vocab = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "log", "##in", "late"]
    tokenizer = Tokenizer(
        models.WordPiece({token: i for i, token in enumerate(vocab)}, unk_token="[UNK]")
    )
    tokenizer.normalizer = normalizers.BertNormalizer(lowercase=True)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        make_sum_pooling_model(np.eye(len(vocab), dtype=np.float32))
    )
    return transformer_encoder(str(tmp_path), len(vocab))


def test_restore_encoder_raises_if_encoder_is_changed_broken_or_missing(
    workspace, tmp_path
):
    weight_path = tmp_path / "weight.txt"
    weight_path.write_text("1")

    def load_model():
        return lambda texts: np.full(
            (len(texts), 2), float(weight_path.read_text()), np.float32
        )

    save_encoder(BatchEncoder("weighted", load_model, width=2), workspace)
    assert restore_encoder(workspace).name == "weighted"
    weight_path.write_text("2")
    with pytest.raises(
        ModelError, match="weighted cannot be restored.*no longer gives"
    ):
        restore_encoder(workspace)
    weight_path.write_text("unreadable")
    with pytest.raises(ModelError, match="weighted cannot be restored"):
        restore_encoder(workspace)
    with pytest.raises(ModelError, match="none was saved"):
        restore_encoder(workspace / "elsewhere")


def test_transformer_returns_cls_embedding_and_truncates_to_128_tokens(
    spark, transformer
):
    embeddings = vectors(spark, transformer, ["LOGIN late?", "late " * 500] * 40)
    assert embeddings == [[0, 1, 1, 1, 1, 1, 1], [0, 0, 1, 1, 0, 0, 126]] * 40


def test_transformer_job_requires_model_setting(spark, tiny_dir):
    with pytest.raises(ConfigurationError, match=embedding.MODEL_SETTING):
        embedding.transformer_text_vectors(spark, tiny_dir)
