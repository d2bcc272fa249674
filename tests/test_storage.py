import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deskwatch.errors import ConfigurationError, StorageError
from deskwatch.operators.frames import (
    create_local_dataframe,
    materialize,
    temporary_checkpoints,
)
from deskwatch.operators.training import run_concurrently
from deskwatch.schema import HOURS_COLUMN, TICKET_COLUMNS
from deskwatch.session import ensure_shared_folder
from deskwatch.sources import outputs
from deskwatch.sources.csv_files import write_snapshot
from deskwatch.sources.database import Database
from deskwatch.sources.outputs import COMPACT_AFTER, OutputTable
from deskwatch.sources.runs import PUBLISHED, Run, run_log, start_time
from deskwatch.sources.workspace import (
    WORKSPACE_SETTING,
    Folder,
    open_workspace,
    scratch_folder,
)
from tests.builders import EMBEDDED_JDBC_URL, make_dataframe, make_ticket
from tests.comparison import assert_same_rows, collect_records


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "name string, amount int").coalesce(1)


def test_workspace_precedence_is_argument_then_config_then_shared_folder(spark):
    session = spark.newSession()
    assert open_workspace(session).path.startswith(ensure_shared_folder(session))
    assert open_workspace(session).path != open_workspace(session).path
    session.conf.set(WORKSPACE_SETTING, "/configured/")
    assert open_workspace(session).path == "/configured"
    assert open_workspace(session, "/given").path == "/given"


def test_cluster_does_not_fall_back_to_local_storage():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        ensure_shared_folder(cluster_session)


def test_failed_overwrite_preserves_existing_table(spark, workspace):
    table = OutputTable(workspace / "table")
    with pytest.raises(StorageError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(10, 20, numPartitions=2).where(
                F.assert_true(F.col("id") < 19).isNull()
            )
        )
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]
    assert table.replace(spark.range(5, 6)).rows == 1
    assert [row.id for row in table.read().collect()] == [5]


def test_append_is_idempotent_for_replayed_batch(spark, workspace):
    table = OutputTable(workspace / "table")
    for batch_id in (0, 1, 1):
        table.append(pairs(spark, ("a", batch_id)), batch_id)
    assert sorted(table.read().collect()) == [("a", 0), ("a", 1)]
    with pytest.raises(StorageError, match="another checkpoint"):
        table.append(pairs(spark), 0)


def test_upserts_keep_latest_row_per_key_across_compaction(spark, workspace):
    table = OutputTable(workspace / "table", key=("name",))
    expected = {}
    for batch_id in range(COMPACT_AFTER + 2):
        changes = {"always": batch_id, f"key{batch_id % 11}": -batch_id}
        table.upsert(pairs(spark, *changes.items()), batch_id)
        expected |= changes
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2


def test_partition_overwrite_preserves_other_partitions(spark, workspace):
    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    table = OutputTable(workspace / "table")
    table.replace(
        create_local_dataframe(
            spark, [(1, day1), (2, day1), (3, day2)], "n int, day date"
        ),
        partition_by="day",
    )
    table.replace_partitions(
        create_local_dataframe(spark, [(9, day1)], "n int, day date"), "day", [day1]
    )
    assert table.read_partition("day", day1).collect() == [(9, day1)]
    assert table.read_partition("day", day2).collect() == [(3, day2)]
    assert sorted(table.read().collect()) == [(3, day2), (9, day1)]
    table.replace_partitions(
        create_local_dataframe(spark, [(7, day1)], "n int, day date"), "day", [day1]
    )
    assert sorted(table.read().collect()) == [(3, day2), (7, day1)]
    table.replace_partitions(
        create_local_dataframe(spark, [], "n int, day date"), "day", [day2]
    )
    assert table.read_partition("day", day2).collect() == []
    assert table.read().collect() == [(7, day1)]


def test_append_does_not_list_or_read_version_history(spark, workspace, monkeypatch):
    table = OutputTable(workspace / "table")
    monkeypatch.setattr(Folder, "children", None)
    for batch_id in range(COMPACT_AFTER + 2):
        table.append(pairs(spark, ("same", batch_id % 3)), batch_id)
        assert table.version() == batch_id + 1
    assert sorted(row.amount for row in table.read().collect()) == sorted(
        i % 3 for i in range(COMPACT_AFTER + 2)
    )
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2


def test_manifest_size_stays_bounded_under_concurrent_large_writes(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(outputs, "SMALL_WRITE_ROWS", 0)
    monkeypatch.setattr(outputs, "WRITES_PER_NOTE", 2)
    table = OutputTable(workspace / "table")
    run_concurrently(
        spark, lambda amount: table.append(pairs(spark, ("a", amount))), range(5)
    )
    assert sorted(row.amount for row in table.read().collect()) == list(range(5))
    assert len((table.folder / "_versions").read_note("5")["writes"]) == 1


def test_cleanup_removes_only_temporary_checkpoints_and_scratch_folders(spark):
    def get_checkpoint_folder(df):
        return Folder(spark, df._jdf.logicalPlan().rdd().getCheckpointFile().get())

    persistent_df = materialize(spark.range(3))
    with temporary_checkpoints(), scratch_folder(spark) as scratch:
        temp_df = materialize(persistent_df.where("id > 0"))
        assert (
            temp_df.count() == 2
            and get_checkpoint_folder(temp_df).exists()
            and scratch.exists()
        )
    assert not get_checkpoint_folder(temp_df).exists() and not scratch.exists()
    assert persistent_df.count() == 3


def test_runs_have_unique_chronological_names_and_share_a_log(workspace):
    runs = [Run.start(workspace) for _ in range(3)]
    assert (
        start_time(runs[0].name) < start_time(runs[1].name) < start_time(runs[2].name)
    )
    for run in runs[:2]:
        run.log({"tree": ({"depth": 3}, {"recall": 0.5, "tp": 4, "roc_auc": None})})
    runs[1].end(PUBLISHED, "ready")

    assert [run.name for run in Run.published(workspace)] == [runs[1].name]
    entries = run_log(workspace).read().collect()
    assert {entry.run_name for entry in entries} == {runs[0].name, runs[1].name}
    assert (entries[0].parameters, entries[0].metrics) == (
        {"depth": "3"},
        {"recall": 0.5, "tp": 4.0, "roc_auc": None},
    )
    with pytest.raises(ConfigurationError):
        Run.start(workspace, resume="01_01_2020_00_00_00")


def test_csv_snapshot_round_trips_special_characters(spark, tmp_path):
    rng, characters = random.Random(6), "a,\"'\\\r\n\t #\x00\x1aé\N{BYTE ORDER MARK}"

    def make_random_text() -> str:
        return "".join(rng.choices(characters, k=rng.randint(1, 5)))

    rows = [
        make_ticket(
            number,
            ticket_id=make_random_text(),
            initial_message=make_random_text(),
            region=make_random_text(),
        )
        for number in range(10_000)
    ]
    snapshot = write_snapshot(
        make_dataframe(spark, "tickets", rows), str(tmp_path / "snapshot")
    )
    assert_same_rows(collect_records(snapshot.read(spark)), rows)


@pytest.mark.parametrize(
    "kind, values",
    [
        (
            "string",
            [
                None,
                "",
                "it's",
                "é",
                "2024",
                *(f"2024-01-{day:02d} 10:00:00" for day in range(1, 30)),
            ],
        ),
        ("date", [None, *(date(2024, 1, day) for day in range(1, 30))]),
        ("double", [None, -2.5, *(float(number) for number in range(30))]),
    ],
)
def test_externally_written_jdbc_table_is_fully_read_in_parallel(spark, kind, values):
    rows = [(True, value) for value in values] * 2
    create_local_dataframe(spark, rows, f"flag boolean, created_at {kind}").write.jdbc(
        EMBEDDED_JDBC_URL, "others", mode="overwrite"
    )
    df = Database.configured(spark, EMBEDDED_JDBC_URL).read_table("others")
    assert_same_rows(df.collect(), rows)
    assert df.select(F.spark_partition_id()).distinct().count() >= 6


def test_jdbc_table_is_overwritten_and_read_in_parallel(spark):
    database = Database.configured(spark, EMBEDDED_JDBC_URL)
    database.replace_table(
        make_dataframe(spark, "tickets", [make_ticket(number) for number in range(5)]),
        "replaced",
    )
    assert (
        database.replace_table(
            make_dataframe(
                spark, "tickets", [make_ticket(9, **{HOURS_COLUMN: math.inf})] * 2
            ),
            "replaced",
        )
        == 2
    )
    df = database.read_table("replaced")
    assert df.rdd.getNumPartitions() > 1
    assert spark.read.jdbc(EMBEDDED_JDBC_URL, "replaced").columns == list(
        TICKET_COLUMNS
    )
    assert_same_rows(collect_records(df), [make_ticket(9, **{HOURS_COLUMN: None})] * 2)
