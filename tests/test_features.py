import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskwatch.functions.features import CATEGORICAL_FEATURES, FEATURES
from deskwatch.operators import splitting
from deskwatch.operators.features import (
    MAX_INLINE_CODES,
    InlineCategoryEncoder,
    JoinCategoryEncoder,
    fit_category_codes,
    load_category_encoder,
    with_features,
)
from deskwatch.plans import features
from deskwatch.sources.inputs import read_table
from tests.builders import make_dataframe, read_rows, make_ticket, write_tables


def test_rows_of_same_ticket_share_a_split_despite_conflicting_labels(spark):
    df = spark.range(1200).select(
        (F.col("id") % 400).cast("string").alias("ticket_id"),
        (F.col("id") % 7 == 0).cast("int").alias("escalated"),
    )
    expected = {
        row.ticket_id: row.split
        for row in splitting.assign_stratified_splits(df).collect()
    }
    actual = splitting.with_stratified_split(df).collect()
    assert len(actual) == 1200
    assert all(row.split == expected[row.ticket_id] for row in actual)


def test_random_split_is_uniform_and_stable_as_table_grows(spark, tmp_path, sample_dir):
    split_by_ticket = {
        row.ticket_id: row.split
        for row in features.random_split(spark, sample_dir).collect()
    }
    ordered_splits = [
        split_by_ticket[ticket_id] for ticket_id in sorted(split_by_ticket)
    ]
    for group in [
        ordered_splits,
        *(
            ordered_splits[start : start + 500]
            for start in range(0, len(ordered_splits) - 500, 500)
        ),
    ]:
        assert abs(group.count("test") - 0.2 * len(group)) <= 2 * math.sqrt(len(group))
    subset_dir = write_tables(
        tmp_path, tickets=read_rows(sample_dir, "tickets")[::7] * 2
    )
    assert all(
        row.split == split_by_ticket[row.ticket_id]
        for row in features.random_split(spark, subset_dir).collect()
    )


def test_empty_input_returns_no_training_data(spark, empty_dir):
    assert features.prepare_training_data(spark, empty_dir).collect() == []


def test_join_encoder_is_used_for_high_cardinality_and_matches_inline_encoder(spark):
    train_df = with_features(
        make_dataframe(
            spark,
            "tickets",
            [
                make_ticket(n * 9, product_area=f"area {n}")
                for n in range(MAX_INLINE_CODES + 50)
            ],
        )
    )
    codes_df = fit_category_codes(train_df)
    inline_encoder = InlineCategoryEncoder(
        {
            name: [
                row.value
                for row in codes_df.orderBy("code").collect()
                if row.feature == name
            ]
            for name in CATEGORICAL_FEATURES
        }
    )
    df = train_df.unionByName(
        with_features(
            make_dataframe(
                spark, "tickets", [make_ticket(8000, product_area="new", sla_plan=None)]
            )
        )
    )

    join_encoder = load_category_encoder(codes_df)

    assert isinstance(join_encoder, JoinCategoryEncoder)
    join_rows, inline_rows = (
        encoder.encode(df).select("ticket_id", *FEATURES, "unseen").collect()
        for encoder in (join_encoder, inline_encoder)
    )
    assert sorted(join_rows) == sorted(inline_rows)
    assert max(join_rows).unseen == [
        ("product_area", "new"),
        ("sla_plan", None),
        ("created_month", "11"),
    ]
