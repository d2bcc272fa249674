"""Feature extraction, category encoding and scaling that turn tickets and requests into model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.arrays import literal_array
from deskwatch.functions.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    SCALED_FEATURES,
    derived_features,
)
from deskwatch.functions.parsing import parse_created_at
from deskwatch.operators.frames import (
    cast_to_strings,
    collect_if_small,
    materialize,
    unpivot_columns,
    unpivot_non_null,
    with_columns_no_inline,
)
from deskwatch.operators.joins import broadcast_or_salted_join
from deskwatch.operators.ordering import with_rank

# Code tables up to this many rows are inlined as literal arrays; larger ones are joined.
MAX_INLINE_CODES = 500


def with_features(df: DataFrame) -> DataFrame:
    """Parse ``created_at`` into ``created`` and add the twelve raw features, dropping rows that fail to parse."""
    parsed_df = with_columns_no_inline(df, created=parse_created_at()).where(
        F.col("created").isNotNull()
    )
    return parsed_df.withColumns(derived_features(F.col("created")))


def undated_rows(tickets: DataFrame) -> DataFrame:
    """Return the ``ticket_id`` and raw ``created_at`` of the rows that ``with_features`` drops."""
    return tickets.where(parse_created_at().isNull()).select("ticket_id", "created_at")


def fit_category_codes(
    df: DataFrame, feature_cols: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign 0-based codes to each column's sorted distinct values. Return ``(feature, value, code, row_count)``."""
    numeric_cols = [
        name for name, dtype in df.dtypes if name in feature_cols and dtype != "string"
    ]
    numeric_sort_key = F.when(
        F.col("feature").isin(numeric_cols), F.col("value").try_cast("double")
    )
    counts = (
        unpivot_non_null(df, cast_to_strings(feature_cols))
        .groupBy(F.col("column_name").alias("feature"), "value")
        .agg(F.count("*").alias("row_count"))
    )
    ranked_df = with_rank(counts, ["feature"], [numeric_sort_key, "value"])
    return ranked_df.select(
        "feature", "value", (F.col("rank") - 1).alias("code"), "row_count"
    )


@dataclass(frozen=True)
class InlineCategoryEncoder:
    """Encoder backed by an in-memory list of classes per feature. Needs no join, so it also works on streams."""

    classes: Mapping[str, Sequence[str]]

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categories with their codes. Null and unseen values are encoded as 0 and listed in ``unseen``."""
        positions = {
            name: F.array_position(literal_array(classes), F.col(name).cast("string"))
            for name, classes in self.classes.items()
        }
        return _with_codes(
            df,
            {
                name: F.nullif(position, F.lit(0)) - 1
                for name, position in positions.items()
            },
        )


@dataclass(frozen=True)
class JoinCategoryEncoder:
    """Encoder backed by a ``fit_category_codes`` table that is too large to inline."""

    table: DataFrame
    names: Sequence[str]

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode categories like ``InlineCategoryEncoder.encode``, using one join per feature."""
        for name in self.names:
            codes_df = self.table.where(F.col("feature") == name).selectExpr(
                f"value AS {name}", f"code AS _{name}"
            )
            df = broadcast_or_salted_join(
                df.withColumn(name, F.col(name).cast("string")), codes_df, name, "left"
            )
        nullable_codes = {name: F.col(f"_{name}") for name in self.names}
        return _with_codes(df, nullable_codes).drop(
            *(f"_{name}" for name in self.names)
        )


def _with_codes(df: DataFrame, nullable_codes: Mapping[str, Column]) -> DataFrame:
    """Apply looked-up codes. Where a code is null, use 0 and record the original value in ``unseen``."""
    unseen = (
        F.when(
            code.isNull(),
            F.expr(f"struct('{name}' AS feature, string({name}) AS value)"),
        )
        for name, code in nullable_codes.items()
    )
    codes = {name: F.coalesce(code, F.lit(0)) for name, code in nullable_codes.items()}
    return df.withColumns({**codes, "unseen": F.array_compact(F.array(*unseen))})


def load_category_encoder(
    codes_df: DataFrame, feature_cols: Sequence[str] = CATEGORICAL_FEATURES
) -> InlineCategoryEncoder | JoinCategoryEncoder:
    """Build an inline or join-based encoder from a stored code table, depending on its size."""
    rows = collect_if_small(
        codes_df.select("code", "feature", "value"), MAX_INLINE_CODES
    )
    if rows is None:
        return JoinCategoryEncoder(codes_df, feature_cols)
    return InlineCategoryEncoder(
        {
            name: [row.value for row in sorted(rows) if row.feature == name]
            for name in feature_cols
        }
    )


def fit_scaler(encoded_df: DataFrame) -> DataFrame:
    """Return ``(feature, row_count, mean, std, scale)`` using the population std. Constant features get scale 1."""

    def compute_mean_and_std(name: str) -> Column:
        # Detect constant features by min = max, since floating-point error can make their computed std nonzero.
        return F.expr(
            f"IF(min({name}) = max({name}), array(min({name}), 0D), array(avg({name}), stddev_pop({name})))"
        )

    stats_df = encoded_df.agg(
        F.count("*").alias("row_count"),
        *(compute_mean_and_std(name).alias(name) for name in SCALED_FEATURES),
    )
    mean, std = F.col("value")[0], F.col("value")[1]
    return unpivot_columns(
        stats_df, {name: F.col(name) for name in SCALED_FEATURES}, keep=["row_count"]
    ).select(
        F.col("column_name").alias("feature"),
        "row_count",
        mean.alias("mean"),
        std.alias("std"),
        F.when(std == 0, 1.0).otherwise(std).alias("scale"),
    )


@dataclass(frozen=True)
class Preprocessor:
    """A fitted category encoder, plus the mean and standard deviation of each scaled feature."""

    codes: InlineCategoryEncoder | JoinCategoryEncoder
    scaling: Mapping[str, tuple[float, float]]

    @classmethod
    def load(cls, codes_df: DataFrame, scaler_df: DataFrame) -> Preprocessor:
        """Build a preprocessor from the outputs of ``fit_category_codes`` and ``fit_scaler``."""
        return cls.with_scaler(load_category_encoder(codes_df), scaler_df)

    @classmethod
    def with_scaler(
        cls, encoder: InlineCategoryEncoder | JoinCategoryEncoder, scaler_df: DataFrame
    ) -> Preprocessor:
        """Build a preprocessor from a loaded encoder and the scaler table, which has one row per feature."""
        return cls(
            encoder,
            {
                row.feature: (row.mean, row.std)
                for row in scaler_df.collect()
                if row.mean is not None
            },
        )

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Encode the twelve raw features as doubles, then standardise the scaled ones."""
        inputs = {name: F.col(name).cast("double") for name in FEATURES}
        inputs |= {
            name: (inputs[name] - mean) / (std or 1.0)
            for name, (mean, std) in self.scaling.items()
        }
        return self.codes.encode(features_df).withColumns(inputs)


def unseen_category_report(encoded_df: DataFrame) -> DataFrame:
    """Report the request count, share of requests, and first and last date of each unseen category."""
    # Append a null entry to every request so the same aggregation also yields the total request count.
    entries = F.array_append(
        "unseen", F.lit(None).cast("struct<feature:string,value:string>")
    )
    day = F.to_date("received_at")
    counts = materialize(
        encoded_df.select("received_at", F.inline(entries))
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("request_count"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    total_row = counts.where(F.col("feature").isNull()).first()
    share = F.col("request_count") / (total_row.request_count if total_row else 1)
    return counts.where(F.col("feature").isNotNull()).select(
        "feature",
        "value",
        "request_count",
        share.alias("share"),
        "first_day",
        "last_day",
    )
