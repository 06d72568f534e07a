"""Read and write CSV tables with a header row."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType, TimestampType

from tripcast.schemas import STRING, TIMESTAMP_NTZ, struct_of
from tripcast.sources import storage

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Non-finite values as written by Python tools. Spark also accepts "NaN" and "Infinity".
_NON_FINITE = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# Marks a directory whose quoted values may contain line breaks. Spark ignores the marker file
# because of its leading underscore.
_MULTI_LINE_MARKER = "_multi_line.json"


def _csv_reader(spark: SparkSession, path: str, multi_line: bool) -> DataFrameReader:
    multi_line = multi_line or storage.exists(
        spark, storage.join(path, _MULTI_LINE_MARKER)
    )
    return spark.read.options(
        header=True, escape='"', multiLine=multi_line, **_NON_FINITE
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, inferring the schema in an extra pass if none is given.

    Timestamps are timezone-naive in both cases. With an explicit schema, a mismatched header or
    an unparseable value is an error; use :mod:`tripcast.sources.deliveries` for files that may
    contain malformed records. With ``multi_line``, or for output of :func:`write_csv`, quoted
    values may contain line breaks, but each file is read by a single task.
    """
    if schema is not None:
        reader = _csv_reader(spark, path, multi_line)
        return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")
    inferred = _csv_reader(spark, path, multi_line).csv(path, inferSchema=True).schema
    types = {
        f.name: TIMESTAMP_NTZ if f.dataType == TimestampType() else f.dataType
        for f in inferred
    }
    return _csv_reader(spark, path, multi_line).csv(path, schema=struct_of(**types))


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as raw strings, taking column names from the header."""
    return _csv_reader(spark, path, multi_line=False).csv(path)


def write_csv(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite ``path`` with a directory of CSV part files, each with a header."""
    storage.safe_overwrite_writer(rows, path).options(
        header=True,
        escape='"',
        compression=compression,
        timestampNTZFormat=_TIME_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)
    if any(field.dataType == STRING for field in rows.schema):
        storage.write_json(
            rows.sparkSession, storage.join(path, _MULTI_LINE_MARKER), True
        )
