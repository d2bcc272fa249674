"""Jobs that generate text embeddings for tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.errors import ConfigurationError, ValidationError
from deskwatch.functions.arrays import is_valid_vector
from deskwatch.functions.text import build_ticket_text
from deskwatch.operators.encoders import (
    HashingEncoder,
    TextEncoder,
    describe_encoder,
    transformer_encoder,
)
from deskwatch.sources.inputs import read_with_parallelism
from deskwatch.sources.models import load_token_encoder
from deskwatch.sources.outputs import OutputTable, WriteResult, overwrite_and_read
from deskwatch.sources.runs import FINISHED, Run
from deskwatch.sources.workspace import Folder, open_workspace

__all__ = ["embed_ticket_text", "transformer_text_vectors", "text_vectors"]

MODEL_SETTING = "spark.deskwatch.languageModel.dir"


def write_vectors(
    rows: DataFrame,
    encoder: TextEncoder,
    run: Run,
    folder: Folder,
    keep_text: bool = True,
) -> WriteResult:
    """Write rows with the ``embedding`` of their ``combined_text``, validate the output, and log the encoder.

    Each embedding stays on its source row, so duplicate ticket ids cannot cause misaligned vectors.
    """
    encoded_df = encoder.encode(rows, F.col("combined_text")).select(
        *rows.columns, "embedding"
    )
    write_result = OutputTable(folder).replace(
        encoded_df if keep_text else encoded_df.drop("combined_text")
    )
    id_checksum = F.sum(F.xxhash64("ticket_id").cast("decimal(28)"))
    expected = rows.agg(F.count("*"), id_checksum).first()
    actual = (
        write_result.read()
        .where(is_valid_vector(F.col("embedding"), encoder.width))
        .agg(F.count("*"), id_checksum)
        .first()
    )
    if actual != expected or write_result.rows != expected[0]:
        raise ValidationError(
            f"Encoder {encoder.name} gave {write_result.rows} vectors, {actual[0]} of them sound, "
            f"which don't line up with the {expected[0]} texts."
        )
    run.log({"text_vectors": (describe_encoder(encoder), {"rows": write_result.rows})})
    return write_result


def embed_ticket_text(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    encoder: TextEncoder = HashingEncoder(),
) -> DataFrame:
    """Write a text embedding for every ticket row. Defaults to feature hashing with 768 dimensions."""
    run = Run.start(open_workspace(spark, workspace))
    texts_df = read_with_parallelism(spark, data_dir, "tickets").select(
        "ticket_id", build_ticket_text().alias("combined_text")
    )
    write_result = write_vectors(texts_df, encoder, run, run.folder / "vectors")
    run.end(FINISHED, f"Wrote {write_result.rows} vectors of {encoder.width} numbers.")
    return write_result.read()


def transformer_text_vectors(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run ``embed_ticket_text`` with the pretrained model in ``model_dir`` or ``spark.deskwatch.languageModel.dir``."""
    model_dir = model_dir or spark.conf.get(MODEL_SETTING, None)
    if not model_dir:
        raise ConfigurationError(
            f"No language model: set {MODEL_SETTING} to a folder with model.onnx and tokenizer.json."
        )
    return embed_ticket_text(spark, data_dir, workspace, transformer_encoder(model_dir))


def text_vectors(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write each ticket row's 16-dimensional text embedding, as used by the stored models."""
    encoded_df = load_token_encoder(spark, data_dir).encode(
        read_with_parallelism(spark, data_dir, "tickets"), build_ticket_text()
    )
    vectors_df = encoded_df.select(
        "ticket_id", "token_count", "known_count", "embedding"
    )
    return overwrite_and_read(
        vectors_df, open_workspace(spark, workspace) / "text_vectors"
    )
