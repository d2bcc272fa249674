"""Persist a text encoder with its run so that scoring uses the same encoder as training.

Built-in encoders are saved as configuration and tables. Custom encoders are pickled, and unpickling can execute
arbitrary code, so only score from trusted workspaces.
"""

import base64
import pickle

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from deskwatch.errors import ModelError
from deskwatch.operators.encoders import (
    HashingEncoder,
    TextEncoder,
    TokenMeanEncoder,
    describe_encoder,
)
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.sources.outputs import OutputTable
from deskwatch.sources.workspace import Folder

_METADATA_NAME = "encoder"

# A pickled encoder may depend on external files. Its embedding of this text is used to detect changes to them.
_PROBE_TEXT = "The invoice is late and the login fails again. Please help!"
_PROBE_TOLERANCE = 1e-3


def _encode_probe_text(spark: SparkSession, encoder: TextEncoder) -> list[float]:
    return (
        encoder.encode(
            create_local_dataframe(spark, [(_PROBE_TEXT,)], "text string"),
            F.col("text"),
        )
        .first()
        .embedding
    )


def save_encoder(encoder: TextEncoder, folder: Folder) -> dict[str, object]:
    """Save the encoder to ``folder`` and return its description."""
    metadata = {
        "description": describe_encoder(encoder),
        "kind": type(encoder).__name__,
    }
    if type(encoder) is TokenMeanEncoder:
        OutputTable(folder / "token_vectors").replace(encoder.token_vectors)
    elif type(encoder) is not HashingEncoder:
        try:
            metadata["pickled"] = base64.b64encode(cloudpickle.dumps(encoder)).decode()
        except Exception as error:
            raise ModelError(
                f"The encoder {encoder.name} cannot be saved with its run: {error}"
            ) from error
        metadata["probe"] = _encode_probe_text(folder.spark, encoder)
    folder.write_note(_METADATA_NAME, metadata)
    return metadata["description"]


def restore_encoder(folder: Folder) -> TextEncoder:
    """Load the encoder saved in ``folder``. Raise ``ModelError`` if it is missing or its embeddings have changed."""
    metadata = folder.read_note(_METADATA_NAME)
    if metadata is None:
        raise ModelError(
            f"The text encoder cannot be restored: none was saved in {folder.path}."
        )
    description = metadata["description"]
    error_prefix = (
        f"The text encoder {description['name']} cannot be restored from {folder.path}"
    )
    try:
        if "pickled" not in metadata:
            if metadata["kind"] == HashingEncoder.__name__:
                return HashingEncoder(**description)
            return TokenMeanEncoder(
                OutputTable(folder / "token_vectors").read(), **description
            )
        encoder = pickle.loads(base64.b64decode(metadata["pickled"]))
        probe_matches = np.allclose(
            _encode_probe_text(folder.spark, encoder),
            metadata["probe"],
            _PROBE_TOLERANCE,
            _PROBE_TOLERANCE,
        )
    except Exception as error:
        raise ModelError(f"{error_prefix}: {error}") from error
    if not probe_matches:
        raise ModelError(
            f"{error_prefix}: it no longer gives the vectors that it gave in training."
        )
    return encoder
