"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from deskwatch.operators.ordering import with_running_totals
from deskwatch.operators.profiling import ROWS_PER_COUNTING_TASK, profile_columns
from deskwatch.operators.splitting import with_stratified_split
from deskwatch.sources.inputs import read_table


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_profiling_repartitions_to_bounded_size_before_aggregating(spark, plan):
    df = spark.range(50 * ROWS_PER_COUNTING_TASK).selectExpr("string(id) AS message")
    plan_text = plan(profile_columns(df))
    operators = re.findall(r"^\(\d+\) (Exchange|\w*Aggregate)", plan_text, re.MULTILINE)
    assert operators[0] == "Exchange" and re.search(
        r"hashpartitioning\(column_name#\d+, value#\d+, 50\)", plan_text
    )


@pytest.mark.parametrize("session", ["spark", "sliced_spark"])
def test_running_totals_do_not_reshuffle_sorted_range_partitions(
    request, session, plan
):
    df = (
        request.getfixturevalue(session)
        .range(1000)
        .selectExpr("id", "id % 3 AS name", "1 AS amount")
    )
    assert (
        count_shuffles(plan(with_running_totals(df, ["name"], ["id"], ["amount"]))) == 0
    )
