"""The CSV landing dialect: ';'-delimited UTF-8 text with a header.

A landed file must give back exactly what was exported. Spark's defaults lose
three things, and the dialect fixes each:

- NULL and empty text: NULL is written as an empty unquoted field and empty
  text as ``""``. On reading, a quoted empty field is first read as a marker
  and turned back into empty text, so the two stay apart.
- Leading and trailing spaces: the writer keeps them (no trimming).
- Line breaks, quotes and delimiters inside values: values are quoted with
  ``"`` and inner quotes doubled; files are read in multi-line mode. Multi-line
  files are not split inside, so the writer caps the rows per file to keep
  parallelism.
- Timestamps are written as ISO-8601 text with microseconds and offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Read marker for a quoted empty field; replaced by empty text after reading.
_EMPTY_MARK = "\u0000"


@dataclass(frozen=True)
class CsvDialect:
    """How landing files are written and read."""

    sep: str = ";"
    quote: str = '"'
    escape: str = '"'
    encoding: str = "UTF-8"
    header: bool = True
    multiline: bool = True
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    max_records_per_file: int = 1_000_000

    def _common(self) -> dict:
        return {
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "encoding": self.encoding,
            "header": str(self.header).lower(),
            "timestampFormat": self.timestamp_format,
            "nullValue": "",
        }

    def write_options(self) -> dict:
        return {
            **self._common(),
            "emptyValue": self.quote * 2,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "maxRecordsPerFile": str(self.max_records_per_file),
        }

    def read_options(self) -> dict:
        return {
            **self._common(),
            "emptyValue": _EMPTY_MARK,
            "multiLine": str(self.multiline).lower(),
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE",
        }


LANDING = CsvDialect()


def write_csv(df: DataFrame, path: str, dialect: CsvDialect = LANDING) -> None:
    """Write ``df`` as CSV with a header at ``path``, replacing the previous copy."""
    df.write.mode("overwrite").options(**dialect.write_options()).csv(path)


def _restore_empty_text(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = LANDING,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read landed CSV; column types come from ``schema`` or are inferred from the text.

    Inference gives INT for integers within 32 bits, BIGINT beyond, DOUBLE for
    decimal-point numbers, TIMESTAMP for timestamps in the dialect's format and
    STRING otherwise (also for a column that is always empty).
    """
    reader = spark.read.options(**dialect.read_options())
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return _restore_empty_text(reader.csv(path))


def header_columns(spark: SparkSession, path: str, dialect: CsvDialect = LANDING) -> list[str]:
    """Column names from a landed file's header, without reading its data."""
    opts = dict(dialect.read_options())
    return spark.read.options(**opts).option("inferSchema", "false").csv(path).columns


def type_name(data_type: T.DataType) -> str:
    """SQL name of an inferred column type."""
    names = {
        T.IntegerType: "INT",
        T.LongType: "BIGINT",
        T.DoubleType: "DOUBLE",
        T.TimestampType: "TIMESTAMP",
        T.TimestampNTZType: "TIMESTAMP",
        T.StringType: "STRING",
        T.BooleanType: "BOOLEAN",
        T.DateType: "DATE",
    }
    for cls, name in names.items():
        if isinstance(data_type, cls):
            return name
    return data_type.simpleString().upper()


def inferred_types(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: table_name, position, column_name, data_type."""
    rows = [
        (table_name, i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )
