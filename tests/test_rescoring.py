import numpy as np
from deskwatch.plans.rescoring import rescore_changed_tickets
from deskwatch.schema import HOURS_COLUMN
from deskwatch.sources.outputs import OutputTable
from tests.builders import (
    make_upload_records,
    make_model_tables,
    make_ticket,
    write_tables,
)
from tests.comparison import assert_same_rows


def test_incremental_rescoring_matches_single_batch_margins(spark, tmp_path, workspace):
    first_upload = make_upload_records(
        "a.csv",
        [
            make_ticket(1, initial_message="slow login"),
            make_ticket(5, priority="urgent"),
        ],
    )
    second_upload = make_upload_records(
        "b.csv",
        [
            make_ticket(1, **{HOURS_COLUMN: 70.0}),
            make_ticket(6, agent_first_reply="no refund"),
        ],
    )

    def compute_margins(dir_name, upload_records, workspace_path=None):
        tables = {
            "tickets": [make_ticket(1), make_ticket(2), make_ticket(2)],
            "upload_records": upload_records,
            **make_model_tables(),
        }
        rescored_df = rescore_changed_tickets(
            spark, write_tables(tmp_path / dir_name, **tables), workspace_path
        )
        return rescored_df.select("ticket_id", "margin").collect()

    compute_margins("first", first_upload, workspace.path)
    assert_same_rows(
        compute_margins("second", second_upload, workspace.path),
        compute_margins("both", first_upload + second_upload),
    )
    assert OutputTable(workspace / "current_predictions").version() == 3


def test_empty_input_returns_no_predictions(spark, empty_dir):
    assert rescore_changed_tickets(spark, empty_dir).collect() == []
