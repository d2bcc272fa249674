"""Array columns, and their counterparts within one Arrow batch."""

import json
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """A constant array, handed to the JVM in one call rather than one per element. Catalyst folds it."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_valid_vector(vector: Column, width: int) -> Column:
    """Whether a vector has exactly ``width`` elements, all of them finite numbers. Never null."""
    # array_contains is null rather than false when it passes over a null element.
    all_numbers = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce((F.size(vector) == width) & all_numbers & bounded, F.lit(False))


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """An Arrow array of equally long lists as a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
