"""Resumable runs with checkpointed stages, and the parameter and metric log shared by all runs."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.errors import ConfigurationError
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.sources.outputs import OutputTable
from deskwatch.sources.workspace import Folder

# Runs are named by start time. The format is day-first, so names do not sort chronologically.
RUN_NAME_FORMAT = "%d_%m_%Y_%H_%M_%S"
RUN_NAME_PATTERN = "dd_MM_yyyy_HH_mm_ss"

# Terminal run statuses. Only published runs are available for scoring.
PUBLISHED = "published"
FINISHED = "finished"
FAILED = "failed"

_OUTCOME_METADATA_NAME = "outcome"
_RUN_NAME = re.compile(r"\d+(_\d+){5}")

log = logging.getLogger(__name__)


def start_time(run_name: str) -> datetime:
    """Parse the start time from a run name."""
    return datetime.strptime(run_name, RUN_NAME_FORMAT)


@dataclass(frozen=True)
class Stage:
    """A completed stage: its output folder, the attempt that completed it and its report."""

    folder: Folder
    attempt: int
    report: dict


@dataclass(frozen=True)
class Run:
    """A run in a workspace. ``attempt`` is the 1-based attempt number, or 0 if the run is only being read."""

    workspace: Folder
    name: str
    attempt: int = 0

    @classmethod
    def start(cls, workspace: Folder, resume: str | None = None) -> Run:
        """Start a new run named after the current time, or a new attempt of the run named ``resume``."""
        runs_folder, attempt = workspace / "runs", 1
        if resume is None:
            timestamp = datetime.now(UTC)
            while (runs_folder / timestamp.strftime(RUN_NAME_FORMAT)).exists():
                timestamp += timedelta(seconds=1)
            name = timestamp.strftime(RUN_NAME_FORMAT)
        elif (runs_folder / resume).exists():
            name = resume
            while (runs_folder / name).has_note(f"attempt-{attempt}"):
                attempt += 1
        else:
            raise ConfigurationError(f"There is no run {resume} in {workspace.path}.")
        (runs_folder / name).write_note(
            f"attempt-{attempt}", {"started_at": datetime.now(UTC).isoformat()}
        )
        log.info("Run %s, attempt %d", (runs_folder / name).path, attempt)
        return cls(workspace, name, attempt)

    @classmethod
    def ended(cls, workspace: Folder, status: str) -> Iterator[Run]:
        """Iterate over the workspace's runs that ended with ``status``, newest first. Outcomes are read lazily."""
        names = [
            folder.name
            for folder in (workspace / "runs").children()
            if _RUN_NAME.fullmatch(folder.name)
        ]
        runs = (
            cls(workspace, name) for name in sorted(names, key=start_time, reverse=True)
        )
        return (run for run in runs if run.outcome().get("status") == status)

    @classmethod
    def published(cls, workspace: Folder) -> list[Run]:
        """List the workspace's runs that are complete and available for scoring."""
        return list(cls.ended(workspace, PUBLISHED))

    @property
    def folder(self) -> Folder:
        return self.workspace / "runs" / self.name

    @property
    def held_out_scores(self) -> OutputTable:
        """The holdout scores of the run's models, in the ``model_scores`` format."""
        return OutputTable(self.folder / "model_scores")

    def finished(self, stage_name: str) -> Stage | None:
        """Return the completed stage, or None if no attempt has completed it."""
        marker = (self.folder / stage_name).read_note("finished")
        return marker and Stage(
            self.folder / stage_name / f"attempt-{marker['attempt']}",
            marker["attempt"],
            marker["report"],
        )

    def stage(self, name: str, stage_fn: Callable[[Folder], dict]) -> Stage:
        """Run a stage unless it has already completed.

        Each attempt writes to its own folder and the completion marker is written last, so partial output from an
        interrupted attempt is never read.
        """
        if self.finished(name) is None:
            folder = self.folder / name / f"attempt-{self.attempt}"
            report = stage_fn(folder)
            outputs = [child.name for child in folder.children()]
            (self.folder / name).write_note(
                "finished",
                {"attempt": self.attempt, "outputs": outputs, "report": report},
            )
        return self.finished(name)

    def outcome(self) -> dict:
        """Return the run's final ``status`` and ``message``, or an empty dict if it has not ended."""
        return self.folder.read_note(_OUTCOME_METADATA_NAME) or {}

    def end(self, status: str, message: str) -> None:
        """Record the run's outcome unless one has already been recorded."""
        log.log(
            logging.ERROR if status == FAILED else logging.INFO,
            "Run %s %s: %s",
            self.name,
            status,
            message,
        )
        if not self.outcome():
            self.folder.write_note(
                _OUTCOME_METADATA_NAME, {"status": status, "message": message}
            )

    def log_entries(self, entries_df: DataFrame) -> None:
        """Append ``(subject, parameters, metrics)`` rows to the workspace's run log."""
        log_df = entries_df.select(
            F.lit(self.name).alias("run_name"),
            F.current_timestamp().alias("logged_at"),
            "*",
        )
        run_log(self.workspace).append(log_df)

    def log(
        self,
        entries: Mapping[str, tuple[Mapping[str, object], Mapping[str, float | None]]],
    ) -> None:
        """Append each subject's parameters and metrics to the run log."""
        rows = [
            (
                subject,
                [(name, str(value)) for name, value in parameters.items()],
                list(metrics.items()),
            )
            for subject, (parameters, metrics) in entries.items()
        ]
        schema = (
            "subject string, parameters map<string,string>, metrics map<string,double>"
        )
        self.log_entries(
            create_local_dataframe(self.workspace.spark, rows, schema).coalesce(1)
        )


def run_log(workspace: Folder) -> OutputTable:
    """Return the workspace's run log table: ``(run_name, logged_at, subject, parameters, metrics)``."""
    return OutputTable(workspace / "run_log")
