"""SentencePiece encoding and decoding. Encoding also returns each piece's byte span in the original text.

Texts are normalised here to track their source offsets. The ``sentencepiece`` package only segments the normalised
text; piece lengths and source offsets are then used to map each piece back to the original bytes.
"""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor

from deskwatch.errors import ConfigurationError, ModelError
from deskwatch.llm.normalizer import SPACE_MARKER, CharacterMap, Normalizer
from deskwatch.llm.tasks import Columns, add_arrow_columns, broadcast_model
from deskwatch.llm.words import Words

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE = 3
_BLANK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_BLANK = 3
_COLLAPSE_BLANKS = 4
_MARK_BLANKS = 5
# Enum values for the piece type and model type.
_UNKNOWN = 2
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_BPE_MODEL_TYPE = 2

# Appending this to a serialised model disables its character map, dummy prefix and whitespace collapsing.
_DISABLED_NORMALIZER_SPEC = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _ADD_BLANK << 3, 0, _COLLAPSE_BLANKS << 3, 0]
)
_NO_NORMALIZATION = (
    bytes([_NORMALIZER << 3 | 2, len(_DISABLED_NORMALIZER_SPEC)])
    + _DISABLED_NORMALIZER_SPEC
)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )


class PieceModel:
    """A SentencePiece model. Its size depends only on the vocabulary, not on the data it processes."""

    def __init__(self, serialized: bytes):
        try:
            SentencePieceProcessor(model_proto=serialized)
        except RuntimeError as error:
            raise ModelError(f"Not a SentencePiece model: {error}") from error
        pieces = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field, value in _fields(serialized):
            if field == _PIECES:
                piece = dict(_fields(value))
                pieces.append((piece[_PIECE_TEXT], piece.get(_PIECE_TYPE)))
            elif field in settings:
                settings[field].update(_fields(value))
        symbols = sorted(
            (text for text, kind in pieces if kind == _USER_DEFINED),
            key=len,
            reverse=True,
        )
        self.serialized = serialized
        # Byte length of each piece in the normalised text, or 0 if the length is variable.
        self.piece_bytes = np.array(
            [{_BYTE: 1, _UNKNOWN: 0}.get(kind, len(text)) for text, kind in pieces]
        )
        self.normalizer = Normalizer(
            rules=CharacterMap.of(settings[_NORMALIZER].get(_CHARACTER_MAP, b"")),
            protected=(
                re.compile(b"(?=(%b))" % b"|".join(map(re.escape, symbols)))
                if symbols
                else None
            ),
            add_blank=bool(settings[_NORMALIZER].get(_ADD_BLANK, True)),
            blank_as_suffix=bool(settings[_TRAINER].get(_BLANK_AS_SUFFIX, False)),
            collapse_blanks=bool(settings[_NORMALIZER].get(_COLLAPSE_BLANKS, True)),
            mark_blanks=bool(settings[_NORMALIZER].get(_MARK_BLANKS, True)),
        )
        # Whether each word can be segmented independently. Unknown and unused pieces are context-dependent.
        self.divides_by_word = (
            settings[_TRAINER].get(_MODEL_TYPE) == _BPE_MODEL_TYPE
            and bool(settings[_TRAINER].get(_BYTE_FALLBACK))
            and self.normalizer.mark_blanks
            and not any(
                kind == _UNUSED or "▁" in text.decode().lstrip("▁")
                for text, kind in pieces
            )
        )

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and TOKENIZER_DIR_VARIABLE not in os.environ:
            raise ConfigurationError(
                f"Give the path of a SentencePiece model, or set {TOKENIZER_DIR_VARIABLE}."
            )
        return cls(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_VARIABLE], DEFAULT_MODEL)
            ).read_bytes()
        )

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized + _NO_NORMALIZATION)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    def _segment(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return token ids for normalised texts, segmenting each distinct word only once if the model allows it."""
        if not self.divides_by_word:
            return [np.array(self._segmenter.encode(text), np.int32) for text in texts]
        # Normalised text has no literal spaces, so insert one before each run of space markers as a word delimiter.
        delimited = [
            text.replace(SPACE_MARKER, b" " + SPACE_MARKER).replace(
                SPACE_MARKER + b" ", SPACE_MARKER
            )
            for text in texts
        ]
        words = Words.of_lists(
            pc.split_pattern(pa.array(delimited, pa.large_binary()), " ")
        )
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            self._segmenter.encode(unique_words, num_threads=1), pa.list_(pa.int32())
        )
        ids = encoded.take(words.codes).flatten().to_numpy()
        ends = np.cumsum(words.totals(encoded.value_lengths()))
        return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _aligned(
        self, ids: np.ndarray, normalized: bytes, offsets: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.piece_bytes[ids]
        if not sizes.all():
            sizes = np.array(
                [
                    len(piece.encode())
                    for piece in self._segmenter.encode(
                        normalized.decode(), out_type=str
                    )
                ]
            )
        bounds = offsets[np.append(0, np.cumsum(sizes))]
        if self._segmenter.bos_id() >= 0:
            ids = np.append(self._segmenter.bos_id(), ids)
            bounds = np.append(0, bounds)
        if self._segmenter.eos_id() >= 0:
            ids = np.append(ids, self._segmenter.eos_id())
            bounds = np.append(bounds, size)
        return ids.astype("<i4"), bounds.astype("<i4")

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 text into token ids and byte bounds: piece ``i`` maps to ``text[bounds[i]:bounds[i + 1]]``.

        The BOS and EOS tokens, if the model has them, span any leading and trailing bytes trimmed by normalisation.
        If one character or rule produces several pieces, the last gets the full span and the others get empty spans.
        """
        return self.encode_batch(pa.array([text], pa.large_binary()))[0]

    def encode_batch(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode a batch more efficiently than calling ``encode`` on each text. Null texts are treated as empty."""
        sources = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        normalized = [*map(self.normalizer.normalize, sources)]
        segmented = self._segment([text for text, _ in normalized])
        return [
            self._aligned(ids, *result, len(text))
            for ids, result, text in zip(segmented, normalized, sources)
        ]

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids to text, or return None if any id is out of vocabulary."""
        if not ((ids >= 0) & (ids < len(self.piece_bytes))).all():
            return None
        return self._decoder.decode(ids.astype(np.int32)) if len(ids) else ""


def encode_texts(
    docs: DataFrame, model: PieceModel, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Encode each ``text`` in full and add ``n_tokens``, ``ids`` and ``byte_bounds``; see ``PieceModel.encode``.

    Null or empty texts produce only the BOS and EOS ids. With ``packed``, ids and bounds are stored as binary
    little-endian int32 values instead of arrays, ready for a training data loader. With ``decode``, the ``decoded``
    column is added in the same pass. No shuffle is required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    convert = np.ndarray.tobytes if packed else np.asarray

    def encode_batch(texts: pa.Array) -> Columns:
        ids, bounds = zip(*model_broadcast.value.encode_batch(texts))
        encoded = {
            "n_tokens": [*map(len, ids)],
            "ids": [*map(convert, ids)],
            "byte_bounds": [*map(convert, bounds)],
        }
        return encoded | (
            {"decoded": [*map(model_broadcast.value.decode, ids)]} if decode else {}
        )

    sql_type = "binary" if packed else "array<int>"
    schema = f"n_tokens long, ids {sql_type}, byte_bounds {sql_type}" + (
        ", decoded string" if decode else ""
    )
    return add_arrow_columns(docs, encode_batch, ["text"], schema)


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode packed or array ``ids`` into ``decoded``. Null input, null ids and out-of-vocabulary ids give null."""
    model_broadcast = broadcast_model(df.sparkSession, model)
    packed = isinstance(df.schema["ids"].dataType, BinaryType)

    def decode_row(ids: bytes | np.ndarray | None) -> str | None:
        if ids is None or (packed and len(ids) % 4):
            return None
        return model_broadcast.value.decode(
            np.frombuffer(ids, "<i4") if packed else ids
        )

    def decode_batch(column: pa.Array) -> Columns:
        return {"decoded": [*map(decode_row, column.to_numpy(zero_copy_only=False))]}

    return add_arrow_columns(df, decode_batch, ["ids"], "decoded string")
