"""Pluggable text encoders. Each adds an ``embedding`` column that depends only on the row's text."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from deskwatch.functions.arrays import from_matrix, to_matrix
from deskwatch.functions.text import TOKEN_LIMIT, split_words
from deskwatch.operators.joins import salted_join

# Embedding dimension and inference batch size for a base-size language model.
LANGUAGE_MODEL_WIDTH = 768
MODEL_BATCH_SIZE = 32
_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")

TOKEN_VECTOR_WIDTH = 16
# Token embedding tables with up to this many elements are shipped to the tasks; larger ones are joined.
MAX_BROADCAST_ELEMENTS = 8_000_000

# Lowercases ASCII letters, keeps digits and replaces all other UTF-8 bytes with spaces.
_TOKEN_TRANSLATION_TABLE = b"".join(
    byte.lower() if byte.isalnum() else b" "
    for byte in (bytes([code]) for code in range(256))
)


class TextEncoder(Protocol):
    """Encoder interface used by training, scoring and the embedding job."""

    name: str
    width: int
    token_limit: int

    def encode(self, df: DataFrame, text: Column) -> DataFrame:
        """Add an ``embedding`` array column of length ``width``, computed from the non-null ``text``."""


def describe_encoder(encoder: TextEncoder) -> dict[str, object]:
    """Return the encoder metadata recorded with each run and in the run log."""
    return {
        "name": encoder.name,
        "width": encoder.width,
        "token_limit": encoder.token_limit,
    }


@dataclass(frozen=True)
class HashingEncoder:
    """Encode text as L2-normalised hashed term vectors. Requires no fitting, so embeddings are stable across runs."""

    width: int = LANGUAGE_MODEL_WIDTH
    token_limit: int = TOKEN_LIMIT
    name: str = "hashed_words"

    def encode(self, df: DataFrame, text: Column) -> DataFrame:
        truncated = F.lower(
            F.array_join(F.slice(split_words(text), 1, self.token_limit), " ")
        )
        terms_df = df.withColumn(
            "_terms",
            F.regexp_extract_all(truncated, F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0),
        )
        hashed_df = HashingTF(
            inputCol="_terms", outputCol="_hashed", numFeatures=self.width, binary=True
        ).transform(terms_df)
        normalised_df = Normalizer(inputCol="_hashed", outputCol="_unit").transform(
            hashed_df
        )
        return normalised_df.select(
            *df.columns, vector_to_array(F.col("_unit"), "float32").alias("embedding")
        )


def _tokenize(texts: pa.Array, token_limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the first ``token_limit`` tokens of each text as a flat array, with each token's source row index."""
    _, offsets, data_buffer = texts.buffers()
    buffers = [
        None,
        offsets,
        pa.py_buffer(data_buffer.to_pybytes().translate(_TOKEN_TRANSLATION_TABLE)),
    ]
    normalised_texts = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(normalised_texts), max_splits=token_limit
    )
    tokens = token_lists.flatten()
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    positions = np.arange(len(tokens)) - token_lists.offsets.to_numpy()[row_indices]
    is_valid = (positions < token_limit) & (pc.binary_length(tokens).to_numpy() > 0)
    return tokens.filter(is_valid), row_indices[is_valid]


def _mean_pool_tokens(
    texts: pa.Array, vocabulary: pa.Array, vectors: np.ndarray, token_limit: int
) -> pa.Array:
    """Return the token count, in-vocabulary token count and mean token vector for each text in a batch."""
    tokens, row_indices = _tokenize(texts, token_limit)
    token_count = np.bincount(row_indices, minlength=len(texts)).astype(np.int32)
    token_ids = (
        pc.index_in(tokens, vocabulary.cast(tokens.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.intp)
    )
    row_indices, token_ids = row_indices[token_ids >= 0], token_ids[token_ids >= 0]
    known_count = np.bincount(row_indices, minlength=len(texts)).astype(np.int32)
    sums = np.column_stack(
        [
            np.bincount(row_indices, component[token_ids], len(texts))
            for component in vectors.T
        ]
    )
    means = from_matrix(sums / np.maximum(known_count, 1)[:, None])
    return pa.StructArray.from_arrays(
        [token_count, known_count, means], ["token_count", "known_count", "embedding"]
    )


@dataclass(frozen=True)
class TokenMeanEncoder:
    """Mean-pool pretrained vectors from a ``(token, embedding)`` table. Text with no known tokens gets a zero vector.

    Tokens are lowercased runs of ASCII letters and digits. Also adds ``token_count`` and ``known_count``.
    """

    token_vectors: DataFrame
    width: int = TOKEN_VECTOR_WIDTH
    token_limit: int = TOKEN_LIMIT
    shipped_numbers: int = MAX_BROADCAST_ELEMENTS
    name: str = "token_mean"

    def encode(self, df: DataFrame, text: Column) -> DataFrame:
        max_broadcast_rows = self.shipped_numbers // self.width
        embedding_table = self.token_vectors.limit(max_broadcast_rows + 1).toArrow()
        if len(embedding_table) > max_broadcast_rows:
            return self._encode_by_join(df, text)
        vocabulary = embedding_table["token"].combine_chunks()
        token_limit = self.token_limit
        vectors = np.asfortranarray(
            to_matrix(embedding_table["embedding"].combine_chunks(), self.width),
            np.float64,
        )

        @F.arrow_udf("token_count int, known_count int, embedding array<double>")
        def mean_pool(texts: pa.Array) -> pa.Array:
            return _mean_pool_tokens(texts, vocabulary, vectors, token_limit)

        return df.withColumn("_encoded", mean_pool(text)).select(
            *df.columns, "_encoded.*"
        )

    def _encode_by_join(self, df: DataFrame, text: Column) -> DataFrame:
        tokens = F.slice(
            F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0), 1, self.token_limit
        )
        keyed_df = df.withColumn("_tokens", tokens).withColumn(
            "_text", F.sha2(F.array_join("_tokens", " "), 256)
        )
        tokens_df = (
            keyed_df.dropDuplicates(["_text"])
            .select("_text", F.explode("_tokens").alias("token"))
            .withColumn("token", F.lower("token"))
        )
        embeddings_df = (
            salted_join(tokens_df, self.token_vectors, "token")
            .groupBy("_text")
            .agg(
                F.count("*").cast("int").alias("known_count"),
                F.array(
                    *(F.avg(F.col("embedding")[dim]) for dim in range(self.width))
                ).alias("embedding"),
            )
        )
        return salted_join(keyed_df, embeddings_df, "_text", "left").select(
            *df.columns,
            F.size("_tokens").alias("token_count"),
            F.coalesce("known_count", F.lit(0)).alias("known_count"),
            F.coalesce("embedding", F.array_repeat(F.lit(0.0), self.width)).alias(
                "embedding"
            ),
        )


def are_encoders_equivalent(first: TextEncoder, second: TextEncoder) -> bool:
    """Return whether two encoders are known to produce identical embeddings."""
    if type(first) is type(second) is TokenMeanEncoder:
        same_settings = describe_encoder(first) == describe_encoder(second)
        return same_settings and first.token_vectors.sameSemantics(second.token_vectors)
    return first == second


@dataclass(frozen=True)
class BatchEncoder:
    """Wrap any model that maps a batch of texts to an embedding matrix. ``load`` runs once per Python worker."""

    name: str
    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    width: int = LANGUAGE_MODEL_WIDTH
    token_limit: int = TOKEN_LIMIT
    batch_size: int = MODEL_BATCH_SIZE

    def encode(self, df: DataFrame, text: Column) -> DataFrame:
        embed_udf = predict_batch_udf(
            self.load, return_type=ArrayType(FloatType()), batch_size=self.batch_size
        )
        return df.withColumn("embedding", embed_udf(text))


def _load_transformer(
    model_dir: str, token_limit: int
) -> Callable[[np.ndarray], np.ndarray]:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
    tokenizer.enable_truncation(token_limit)
    tokenizer.enable_padding()
    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one worker per core.
    options.intra_op_num_threads = 1
    providers = [
        name for name in _PROVIDERS if name in onnxruntime.get_available_providers()
    ]
    model = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options, providers)

    def embed_batch(texts: np.ndarray) -> np.ndarray:
        encodings = tokenizer.encode_batch(texts.tolist())
        available_inputs = {
            "input_ids": [encoding.ids for encoding in encodings],
            "attention_mask": [encoding.attention_mask for encoding in encodings],
            "token_type_ids": [encoding.type_ids for encoding in encodings],
        }
        inputs = {
            spec.name: np.array(available_inputs[spec.name], np.int64)
            for spec in model.get_inputs()
        }
        return model.run(None, inputs)[0][:, 0, :]

    return embed_batch


def transformer_encoder(
    model_dir: str, width: int = LANGUAGE_MODEL_WIDTH
) -> BatchEncoder:
    """Create an encoder using a pretrained transformer's first-token (CLS) embedding, truncating input to 128 tokens.

    ``model_dir`` must be readable on every executor and contain ``tokenizer.json`` and ``model.onnx``, whose first
    output must be the last hidden state. Executors also need the ``onnxruntime`` and ``tokenizers`` packages.
    """
    return BatchEncoder(
        "transformer_first_token",
        partial(_load_transformer, model_dir, TOKEN_LIMIT),
        width,
    )
