"""Read and write issue text as standard CSV: UTF-8, a header, and doubled quotes inside quoted fields.

All values survive a round trip, except that empty strings are read back as null. Strings such as
'NA' are not treated as null. Files from other tools may use CRLF record terminators, in which case
Spark reads a CRLF inside a field as LF.
"""

from __future__ import annotations

import logging

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_csv,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from issuemill.functions.text import empty_to_null
from issuemill.sources import folders
from issuemill.sources.csv_records import split_records

log = logging.getLogger(__name__)

# Cap the file size so that a single task can read each file without searching for record boundaries.
ROWS_PER_FILE = 200_000

FILE_ORDER = "file_order"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timeZone": "UTC",
}
# charToEscapeQuoteEscaping defaults to NUL, which makes the parser drop NULs from the text.
_READ_OPTIONS = {**_DIALECT, "charToEscapeQuoteEscaping": '"', "mode": "FAILFAST"}


def write_csv(df: DataFrame, folder: str) -> str:
    """Publish the DataFrame as a new CSV version of the folder and return that version's path."""
    with folders.new_version(df.sparkSession, folder) as version:
        _writer(df).csv(version)
    return version


def append_csv(df: DataFrame, folder: str) -> None:
    """Append files to the folder's CSV dataset, selecting the columns in its existing header."""
    csv_path = _resolve_csv_path(df.sparkSession, folder)
    _writer(df.select(csv_header(df.sparkSession, csv_path))).csv(csv_path)


def find_csv(spark: SparkSession, path: str) -> str | None:
    """Return the location of the CSV data at a path, or None if there is none.

    The path can be a folder written by ``write_csv``, or an external CSV file or folder of CSV files.
    """
    unversioned_files = folders.glob_paths(
        spark, path if path.endswith(".csv") else f"{path}/*.csv"
    )
    return folders.current_version(spark, path) or (
        path if any(unversioned_files) else None
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    with_file_order: bool = False,
    split_files: bool = True,
) -> DataFrame:
    """Read CSV with an explicit schema. Accepts integers formatted like ``3.0``, as DataFrame libraries write them.

    The optional ``FILE_ORDER`` column sorts rows in write order, oldest file first.
    Files from ``write_csv`` are small enough for one task each. External files are split across
    tasks unless their quoting is non-standard. Splitting costs several times the total work, so disable
    ``split_files`` if there are enough files to keep the cluster busy.
    """
    fields = StructType.fromDDL(schema).fields
    files = _resolve_csv_path(spark, path)
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in fields]
    )
    read = _read_split_files if split_files and files == path else _read_whole_files
    return read(spark, files, string_schema).select(
        *map(_cast_field, fields), *[FILE_ORDER] * with_file_order
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the CSV data at a path."""
    return _reader(spark).csv(_resolve_csv_path(spark, path)).columns


def simulate_csv_round_trip(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, as a CSV round trip would, without writing any files."""
    return df.withColumns(
        {name: empty_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def _resolve_csv_path(spark: SparkSession, path: str) -> str:
    files = find_csv(spark, path)
    if files is None:
        raise FileNotFoundError(f"There are no CSV files at {path}")
    return files


def _read_whole_files(spark: SparkSession, files: str, schema: StructType) -> DataFrame:
    sort_key = struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        monotonically_increasing_id(),
    )
    return (
        _reader(spark)
        .schema(schema)
        .option("enforceSchema", False)
        .csv(files)
        .withColumn(FILE_ORDER, sort_key)
    )


def _read_split_files(spark: SparkSession, files: str, schema: StructType) -> DataFrame:
    records = split_records(spark, files)
    if records is None:
        log.warning(
            "The files at %s are not all standard CSV, so each is read by a single task",
            files,
        )
        return _read_whole_files(spark, files, schema)
    # Exploding a single-element array stops Spark from re-parsing the record for the filter and for each column.
    parsed = records.withColumn(
        "row", explode(array(from_csv("record", schema.simpleString(), _READ_OPTIONS)))
    )
    expected = ",".join(schema.names)
    actual = concat_ws(",", *(col("row")[name] for name in schema.names))
    header_error = raise_error(
        concat(lit(f"The CSV header is not {expected} but "), "record")
    )
    is_data = (
        when(~col("is_header"), True)
        .when(lower(actual) == expected.lower(), False)
        .otherwise(header_error)
    )
    return parsed.filter(is_data).select("row.*", col("place").alias(FILE_ORDER))


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_READ_OPTIONS, multiLine=True)


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("append").options(
        **_DIALECT,
        lineSep="\n",
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def _cast_field(field: StructField) -> Column:
    value = empty_to_null(field.name)
    if field.dataType == LongType():
        value = value.try_cast("decimal(30, 6)")
    return value.try_cast(field.dataType).alias(field.name)
