"""Streaming queries over tickets and uploaded files. Each writes its tables and checkpoint to its own folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskwatch.functions.labels import escalated
from deskwatch.functions.parsing import parse_created_at
from deskwatch.operators import uploads
from deskwatch.operators.frames import cached, with_columns_no_inline
from deskwatch.operators.joins import broadcast_or_salted_join
from deskwatch.operators.outcomes import escalation_rates
from deskwatch.sources.outputs import OutputTable
from deskwatch.sources.workspace import Folder
from deskwatch.streaming.runner import start_stream

UNKNOWN_AREA = "Unknown"


class EscalationRates:
    """Maintains ticket counts and escalation rates per day and product area.

    No watermark is used, because a single future-dated ticket would advance it past all other tickets.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.rates = OutputTable(folder / "rates", key=("day", "product_area"))

    def start(self, tickets: DataFrame) -> StreamingQuery:
        dated_df = with_columns_no_inline(
            tickets, day=F.to_date(parse_created_at())
        ).where(F.col("day").isNotNull())
        product_area = F.coalesce("product_area", F.lit(UNKNOWN_AREA))
        labelled_df = dated_df.withColumns(
            {"product_area": product_area, "escalated": escalated()}
        )
        return start_stream(
            escalation_rates(labelled_df, self.rates.key),
            self.folder,
            "update",
            self.rates.upsert,
        )

    def result(self) -> DataFrame:
        return self.rates.read()


class FileLoading:
    """Ingests each uploaded file once into ``tickets`` and ``quarantine``. A file must not span micro-batches."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.tickets = OutputTable(folder / "tickets")
        self.quarantine = OutputTable(folder / "quarantine")
        self.ledger = OutputTable(folder / "ledger")

    def start(self, records: DataFrame) -> StreamingQuery:
        return start_stream(records, self.folder, "append", self._write)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.exists():
            batch_files = batch_df.select("file_name").distinct()
            loaded_files = broadcast_or_salted_join(
                self.ledger.read().select("file_name"),
                batch_files,
                "file_name",
                "left_semi",
            )
            batch_df = broadcast_or_salted_join(
                batch_df, loaded_files, "file_name", "left_anti"
            )
        with cached(uploads.judge_records(batch_df)) as validated_df:
            self.tickets.append(uploads.good_records(validated_df), batch_id)
            self.quarantine.append(uploads.bad_records(validated_df), batch_id)
            # Write the ledger last so that it only lists fully loaded files.
            self.ledger.append(uploads.file_ledger(validated_df), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()
