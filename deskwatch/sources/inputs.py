"""Readers for the input tables, each stored in the data directory as a Parquet file or folder ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with its inferred schema. The declared schema would fill missing columns with nulls."""
    return spark.read.parquet(table_path(data_dir, name))


def ensure_parallelism(df: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition a scan with too few input splits to one partition per core. Large tables are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = df.select().rdd.getNumPartitions() < num_cores * splits_per_core
    return df.repartition(num_cores) if needs_repartition else df


def read_with_parallelism(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough partitions for expensive per-row work such as parsing or scoring."""
    return ensure_parallelism(read_table(spark, data_dir, name))
