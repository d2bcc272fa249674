"""Read and write tickets as RFC 4180 CSV files, with options that preserve arbitrary text on a round trip."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from deskwatch.functions.parsing import nan_to_null
from deskwatch.schema import TICKET_SCHEMA

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An explicit line separator stops the parser from rewriting carriage returns inside fields.
_LINE_END = "\n"

# Multiline CSV files are not splittable and each is read by a single task, so limit their size.
RECORDS_PER_FILE = 500_000


@dataclass(frozen=True)
class Snapshot:
    """Metadata for a CSV snapshot: its path, row and column counts, and schema."""

    path: str
    row_count: int
    column_count: int
    schema: dict

    def read(self, spark: SparkSession) -> DataFrame:
        return read_csv(spark, self.path, StructType.fromJson(self.schema), _LINE_END)


def write_snapshot(df: DataFrame, path: str) -> Snapshot:
    """Write ``df`` to a new directory. CSV has one missing-value marker, so empty strings and NaN become null."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    observation = Observation()
    (
        df.withColumns({name: nan_to_null(F.col(name)) for name in double_columns})
        .observe(observation, F.count("*").alias("rows"))
        .write.options(
            **_CSV_OPTIONS,
            lineSep=_LINE_END,
            quoteAll=True,
            maxRecordsPerFile=RECORDS_PER_FILE,
        )
        .csv(path)
    )
    return Snapshot(
        path, observation.get["rows"], len(df.columns), df.schema.jsonValue()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = TICKET_SCHEMA,
    line_separator: str | None = None,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or a malformed record."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        lineSep=line_separator,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
