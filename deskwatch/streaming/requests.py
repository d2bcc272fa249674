"""Streaming queries over the request log. Each writes its tables and checkpoint to its own folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskwatch.functions.features import TEXT_FEATURES
from deskwatch.functions.labels import to_indicator
from deskwatch.functions.parsing import to_finite_doubles
from deskwatch.functions.risk import verdict
from deskwatch.operators.drift import count_by_period
from deskwatch.operators.features import Preprocessor, with_features
from deskwatch.operators.frames import materialize, unpivot_non_null
from deskwatch.operators.joins import broadcast_or_salted_join
from deskwatch.operators.period_drift import distances_from_reference
from deskwatch.operators.requests import (
    FIELD_NAMES,
    is_valid,
    judge_requests,
    rejected_requests,
    valid_requests,
)
from deskwatch.operators.scoring import Model
from deskwatch.schema import NUMERIC_COLUMNS
from deskwatch.sources.outputs import OutputTable
from deskwatch.sources.workspace import Folder
from deskwatch.streaming.runner import deduplicate_requests, start_stream

log = logging.getLogger(__name__)


class RequestScoring:
    """Processes each request exactly once, writing scores to ``predictions`` and invalid requests to ``rejects``."""

    def __init__(self, folder: Folder, model: Model):
        self.folder, self.model = folder, model
        self.predictions = OutputTable(folder / "predictions")
        self.rejects = OutputTable(folder / "rejects")

    def start(self, requests: DataFrame) -> StreamingQuery:
        return start_stream(
            judge_requests(deduplicate_requests(requests)),
            self.folder,
            "append",
            self._write,
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        prediction_columns = {
            **verdict(F.col("score")),
            "model_used": F.lit(self.model.model_name),
        }
        scored_df = self.model.with_score(
            with_features(valid_requests(batch_df))
        ).withColumns(prediction_columns)
        self.predictions.append(
            scored_df.select("request_id", "ticket_id", *prediction_columns), batch_id
        )
        self.rejects.append(rejected_requests(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return the union of predictions and rejects, with one row per request."""
        accepted_df = self.predictions.read().drop("ticket_id")
        rejected_df = self.rejects.read().select(
            "request_id", F.lit(False).alias("accepted")
        )
        return rejected_df.unionByName(
            accepted_df.withColumn("accepted", F.lit(True)), allowMissingColumns=True
        )


class LatestRisk:
    """Upserts each ticket's risk based on its latest valid request, regardless of arrival order."""

    def __init__(self, folder: Folder, model: Model):
        self.folder, self.model = folder, model
        self.risks = OutputTable(folder / "risks", key=("ticket_id",))

    def start(self, requests: DataFrame) -> StreamingQuery:
        valid_df = valid_requests(
            judge_requests(requests.where(F.col("ticket_id").isNotNull()))
        )
        latest = F.max(F.struct("received_at", "request_id", *FIELD_NAMES)).alias(
            "latest"
        )
        latest_df = (
            deduplicate_requests(valid_df)
            .groupBy("ticket_id")
            .agg(latest, F.count("*").alias("request_count"))
        )
        return start_stream(latest_df, self.folder, "update", self._write)

    def _write(self, updates_df: DataFrame, batch_id: int) -> None:
        # The state stores each ticket's latest request, so only that request is scored and any encoder can be used.
        scored_df = self.model.with_score(
            with_features(updates_df.select("ticket_id", "request_count", "latest.*"))
        )
        columns = "ticket_id", "request_id", "risk_score", "risk_level", "request_count"
        self.risks.upsert(
            scored_df.withColumns(verdict(F.col("score"))).select(*columns), batch_id
        )

    def result(self) -> DataFrame:
        return self.risks.read()


class RequestHealth:
    """Counts deliveries, distinct requests, rejects and requests with unseen categories by gateway arrival hour."""

    def __init__(self, folder: Folder, preprocessor: Preprocessor):
        self.folder = folder
        self.preprocessor = preprocessor
        self.hours = OutputTable(folder / "hours", key=("day", "hour"))

    def start(self, requests: DataFrame) -> StreamingQuery:
        # The month is not a caller-supplied category, so it never counts as unseen here.
        encoded_df = self.preprocessor.codes.encode(
            judge_requests(requests).withColumn("created_month", F.lit(1))
        )
        has_unseen = F.arrays_overlap("unseen.feature", F.lit(list(TEXT_FEATURES)))
        flagged_df = encoded_df.select(
            "request_id",
            "received_at",
            to_indicator(~is_valid()).alias("rejected"),
            to_indicator(is_valid() & has_unseen).alias("unseen"),
        )
        # Add a row with a null request id per delivery, so one aggregation counts both deliveries and requests.
        events_df = deduplicate_requests(flagged_df).unionByName(
            requests.select("received_at"), allowMissingColumns=True
        )
        counts_df = (
            events_df.groupBy(
                F.to_date("received_at").alias("day"),
                F.hour("received_at").alias("hour"),
            )
            .agg(
                F.count_if(F.col("request_id").isNull()).alias("deliveries"),
                F.count("request_id").alias("requests"),
                F.sum("rejected").alias("rejected"),
                F.sum("unseen").alias("unseen"),
            )
            .withColumn("reject_share", F.try_divide("rejected", "requests"))
        )
        return start_stream(counts_df, self.folder, "update", self.hours.upsert)

    def result(self) -> DataFrame:
        return self.hours.read()


class RequestDrift:
    """Measures daily drift of valid requests against fixed training tickets, recomputing days that get late data."""

    def __init__(self, folder: Folder, tickets: DataFrame):
        self.folder, self.tickets = folder, tickets
        self.reference = OutputTable(folder / "reference")
        self.counts = OutputTable(
            folder / "counts", key=("day", "column_name", "value")
        )
        self.report = OutputTable(folder / "report", key=("day", "column_name"))

    def start(self, requests: DataFrame) -> StreamingQuery:
        numeric_exprs = to_finite_doubles(NUMERIC_COLUMNS)
        if not self.reference.exists():
            self.reference.replace(
                unpivot_non_null(self.tickets, numeric_exprs)
                .groupBy("column_name", "value")
                .count()
            )
        valid_df = valid_requests(judge_requests(requests)).select(
            "request_id", "received_at", *NUMERIC_COLUMNS
        )
        counts_df = count_by_period(
            deduplicate_requests(valid_df),
            "day",
            F.to_date("received_at"),
            numeric_exprs,
        )
        return start_stream(counts_df, self.folder, "update", self._write)

    def _write(self, updates_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(updates_df, batch_id)
        current_df = broadcast_or_salted_join(
            self.counts.read(), updates_df.select("day").distinct(), "day", "left_semi"
        )
        report_df = materialize(
            distances_from_reference(current_df, "day", self.reference.read()).drop(
                "reference_rows"
            )
        )
        self.report.upsert(report_df, batch_id)
        if drifted_count := report_df.where("drifted").count():
            log.warning(
                "Requests have drifted in %d daily figures; see %s.",
                drifted_count,
                self.report.folder.path,
            )

    def result(self) -> DataFrame:
        return self.report.read()
