"""Retrying tasks that fail after emitting rows must not lose or duplicate data."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from deskwatch.operators.ordering import with_running_totals, with_position
from deskwatch.sources.database import Database
from deskwatch.sources.outputs import OutputTable
from tests.builders import EMBEDDED_JDBC_URL

ROWS = 30_000


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_table_contents_and_row_count_are_correct_after_task_retry(spark, workspace):
    write_result = OutputTable(workspace / "table").replace(
        inject_task_failure(spark.range(ROWS, numPartitions=2))
    )
    assert write_result.rows == ROWS
    assert sorted(row.id for row in write_result.read().collect()) == list(range(ROWS))


def test_jdbc_write_is_correct_after_task_retry(spark):
    database = Database.configured(spark, EMBEDDED_JDBC_URL)
    assert (
        database.replace_table(
            inject_task_failure(spark.range(ROWS, numPartitions=2)), "repeated"
        )
        == ROWS
    )
    assert sorted(row.id for row in database.read_table("repeated").collect()) == list(
        range(ROWS)
    )


def test_positions_and_running_totals_are_correct_after_task_retry(sliced_spark):
    df = inject_task_failure(
        sliced_spark.range(ROWS, numPartitions=2).withColumn("one", F.lit(1))
    )
    assert all(
        row.position == row.id + 1
        for row in inject_task_failure(with_position(df, ["id"])).collect()
    )
    totals = inject_task_failure(
        with_running_totals(
            df.withColumn("name", F.lit("only")), ["name"], ["id"], ["one"]
        )
    ).collect()
    assert sorted((row.id + 1, row.running_one) for row in totals) == [
        (i, i) for i in range(1, ROWS + 1)
    ]
