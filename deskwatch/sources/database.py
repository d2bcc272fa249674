"""Parallel JDBC reads and writes of relational database tables."""

from __future__ import annotations

import logging
from bisect import bisect
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

from deskwatch.errors import ConfigurationError, StorageError
from deskwatch.functions.parsing import finite_or_null

URL_SETTING = "spark.deskwatch.database.url"

# Reads are partitioned by this column. Strings are partitioned by prefix, which for a timestamp is its date.
PARTITION_COLUMN = "created_at"
_PREFIX_LENGTH = 10
_MAX_PREFIXES = 10_000
_ORDERED_TYPES = (StringType, NumericType, DateType, TimestampType)

_UPLOAD_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC URL and the maximum number of concurrent connections to it."""

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Return the database at ``url``, falling back to ``spark.deskwatch.database.url``. Raise if neither is set."""
        url = url or spark.conf.get(URL_SETTING, None)
        if not url:
            raise ConfigurationError(
                f"No database address: set {URL_SETTING} to a JDBC URL."
            )
        return cls(spark, url)

    def replace_table(self, df: DataFrame, table: str) -> int:
        """Overwrite a table and return its row count. NaN and infinities, which SQL does not support, become null.

        Each task commits independently, so retrying one that failed just after its commit would duplicate rows. The
        table's row count is therefore checked against the source count, and the write is retried on a mismatch.
        """
        finite_columns = {
            name: finite_or_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        writer = df.withColumns(finite_columns).write.options(
            numPartitions=self.connections, batchsize=5000
        )
        source_count = df.count()
        for _ in range(_UPLOAD_ATTEMPTS):
            writer.jdbc(self.url, table, mode="overwrite")
            (target_count,) = self._query(
                f"SELECT COUNT(*) AS row_total FROM {table}"
            ).first()
            log.info(
                "Sent %d rows; table %s holds %d rows of %d columns",
                source_count,
                table,
                target_count,
                len(df.columns),
            )
            if target_count == source_count:
                return source_count
        raise StorageError(
            f"Sent {source_count} rows, but table {table} holds {target_count}."
        )

    def read_table(
        self,
        table: str,
        predicates: list[str] | None = None,
        partition_column: str = PARTITION_COLUMN,
    ) -> DataFrame:
        """Read a full table over parallel connections. The table may have been written by another system.

        Rows are range-partitioned by ``partition_column``, falling back to the first string, numeric, date or timestamp
        column. To use your own index instead, pass SQL ``predicates`` such that each row matches exactly one.
        """
        table_df = self.spark.read.jdbc(self.url, table, predicates=predicates)
        orderable_columns = [
            column
            for column in table_df.schema
            if isinstance(column.dataType, _ORDERED_TYPES)
        ]
        if predicates or not orderable_columns:
            return table_df
        column = next(
            (column for column in orderable_columns if column.name == partition_column),
            orderable_columns[0],
        )
        quoted_name = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column.name)
        if isinstance(column.dataType, StringType):
            return self.spark.read.jdbc(
                self.url, table, predicates=self._text_ranges(table, quoted_name)
            )
        bounds_df = self._query(
            f"SELECT MIN({quoted_name}) AS lowest, MAX({quoted_name}) AS highest FROM {table}"
        )
        bound_type = "long" if isinstance(column.dataType, NumericType) else "string"
        lower_bound, upper_bound = bounds_df.select(
            *(F.col(name).try_cast(bound_type) for name in bounds_df.columns)
        ).first()
        if lower_bound is None or upper_bound is None:
            return table_df
        partition_options = {
            "partitionColumn": column.name,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return self.spark.read.options(
            **partition_options, numPartitions=self.connections
        ).jdbc(self.url, table)

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, f"({sql}) answer")

    def _text_ranges(self, table: str, column: str) -> list[str] | None:
        """Build balanced range predicates for a string column, using prefix counts computed in the database."""
        # LOBs must be cast before comparison. Use a wide type because truncation raises a warning per row.
        prefix_sql = f"SUBSTR(CAST({column} AS CHAR(250)), 1, {_PREFIX_LENGTH})"
        prefix_subquery = f"(SELECT {prefix_sql} AS opening FROM {table}) openings"
        counts_df = self._query(
            f"SELECT opening, COUNT(*) AS total FROM {prefix_subquery} GROUP BY opening"
        ).toDF("text", "rows")
        # Bounds are interpolated into SQL, so allow only safe characters to prevent injection.
        top_prefixes = (
            counts_df.where(F.col("text").rlike(r"\A[\w :.-]+\z"))
            .orderBy(F.desc("rows"))
            .take(_MAX_PREFIXES)
        )
        if not top_prefixes:
            return None
        prefixes, counts = zip(*sorted(top_prefixes))
        cumulative_counts = list(accumulate(counts))
        bounds = {
            prefixes[
                bisect(cumulative_counts, cumulative_counts[-1] * i // self.connections)
            ]
            for i in range(1, self.connections)
        }
        # CASE assigns every row, including nulls, to exactly one partition regardless of the database's collation.
        when_clauses = " ".join(
            f"WHEN {prefix_sql} < '{bound}' THEN {partition_id}"
            for partition_id, bound in enumerate(sorted(bounds), 1)
        )
        return [
            f"CASE {when_clauses} ELSE 0 END = {partition_id}"
            for partition_id in range(len(bounds) + 1)
        ]
