"""Spark session configuration required by the jobs."""

import re
import tempfile

from pyspark.sql import SparkSession

from deskwatch.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_local_session(
    cores: int | str = "*", partitions: int = 8, memory: str = "8g", attempts: int = 1
) -> SparkSession:
    """Create a local session for tests and experiments. On a cluster, pass your own session to the jobs."""
    return (
        SparkSession.builder.master(f"local[{cores},{attempts}]")
        .appName("deskwatch")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it as the checkpoint directory if none is set.

    On a cluster, configure it with ``spark.checkpoint.dir``; only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_single_process(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="deskwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
