"""CSV and Parquet file sources and sinks.

CSV is written so that it reads back losslessly under a declared schema: fields with commas, quotes or line
breaks are quoted with doubled quotes, outer blanks are kept, NULL is an empty field, doubles use their
shortest round-trip text and timestamps keep microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_FILE_ROWS = 500_000


def csv_reader_options(mode: str = "PERMISSIVE") -> dict:
    return {**CSV_OPTIONS, "multiLine": "true", "mode": mode}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True) -> None:
    """Export without a row index; NULL is an empty field.

    A file whose quoted fields may span lines is read by one task, so no file gets more than ``CSV_FILE_ROWS`` rows.
    """
    options = {**CSV_OPTIONS, "header": str(header).lower(), "maxRecordsPerFile": CSV_FILE_ROWS}
    df.write.mode(mode).options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV files with a header under a declared schema (no inference); quoted fields may span lines."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct).options(**csv_reader_options(mode)).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Exploratory read with inferred types (one extra pass over the data); production jobs declare schemas."""
    return spark.read.options(**csv_reader_options(), inferSchema="true").csv(path)


class MissingInputError(FileNotFoundError):
    """The input file or folder does not exist."""


class UnreadableInputError(OSError):
    """The input exists but cannot be read."""


class UnparsableInputError(ValueError):
    """The input was read but a line does not fit the declared schema."""


def read_csv_checked(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read under a declared schema and fail with a distinct error for a missing, unreadable or unparsable file.

    Parsing is checked by one ``FAILFAST`` pass that counts every column (a plain count would skip parsing),
    streaming the file without keeping it.
    """
    from pyspark.sql import functions as F

    from quarry.sources.tables import path_exists

    if not path_exists(spark, path):
        raise MissingInputError(path)
    df = read_csv(spark, path, schema, mode="FAILFAST")
    try:
        df.agg(*[F.count(c) for c in df.columns]).collect()
    except Exception as err:  # Spark surfaces both kinds as JVM errors; the message tells them apart
        text = str(err)
        if any(m in text for m in ("Malformed", "MALFORMED", "CANNOT_PARSE", "FAILFAST")):
            raise UnparsableInputError(path) from err
        raise UnreadableInputError(path) from err
    return df


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists") -> None:
    """Parquet files clustered by ``keys``.

    Range partitioning on the keys plus the data's own columns keeps each key's rows contiguous across files
    while splitting a dominant key over several files (a hash repartition on a five-value key would make five
    tasks, one of them holding the largest key).
    """
    extra = [c for c in df.columns if c not in keys][:2]
    df.repartitionByRange(*keys, *extra).sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def write_report(df: DataFrame, path: str, order: Sequence[Column] | None = None, mode: str = "errorifexists") -> None:
    """Save a small result as one Parquet file, sorted after the repartition so the file order holds."""
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, schema: str | StructType | DataFrame) -> DataFrame:
    """Read Parquet a job just wrote under the schema it wrote, so an empty result reads back as empty rows
    instead of failing schema inference."""
    if isinstance(schema, DataFrame):
        schema = schema.schema
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct).parquet(path)
