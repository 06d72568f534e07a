"""Read input tables from a data directory using their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripcast import schemas
from tripcast.functions.values import finite
from tripcast.sources import storage
from tripcast.sources.csv_files import read_csv

# Raw trips are also accepted under these file names.
_FILE_ALIASES = {"trips_train": ["train.csv"], "trips_test": ["test.csv"]}

_ROUTE_TABLES = {
    "routes_train_a": "train",
    "routes_train_b": "train",
    "routes_test": "test",
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's ``<name>.parquet`` or ``<name>.csv`` file or directory."""
    candidates = [f"{name}.parquet", f"{name}.csv", *_FILE_ALIASES.get(name, [])]
    for candidate in candidates:
        path = storage.join(data_dir, candidate)
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds none of {', '.join(candidates)}")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without cleaning its values, preserving predicate pushdown on all columns."""
    path = resolve_table_path(spark, data_dir, name)
    schema = schemas.TABLES[name]
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with nulls so that aggregations ignore them."""
    double_columns = [
        field.name for field in df.schema if field.dataType == schemas.DOUBLE
    ]
    return df.withColumns({name: finite(col(name)) for name in double_columns})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, replacing non-finite values with nulls."""
    return null_non_finite(read_raw(spark, data_dir, name))


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both splits by name, adding a ``split`` column and nulls for missing columns."""
    return train.select(lit("train").alias("split"), "*").unionByName(
        test.select(lit("test").alias("split"), "*"), allowMissingColumns=True
    )


def train_split(trips: DataFrame) -> DataFrame:
    """Filter to the labelled (train) split. Spark prunes the scan of the test table."""
    return trips.where(col("split") == "train")


def filter_test_split(trips: DataFrame) -> DataFrame:
    """Filter to the unlabelled (test) split."""
    return trips.where(col("split") == "test")


def _read_splits(
    spark: SparkSession,
    data_dir: str,
    table_splits: Mapping[str, str],
    split_filter: str | None,
) -> DataFrame:
    dfs = [
        read_raw(spark, data_dir, name).select(lit(split).alias("split"), "*")
        for name, split in table_splits.items()
        if split_filter in (None, split)
    ]
    return null_non_finite(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    )


def read_trips(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the labelled (``train``) or unlabelled (``test``) trips, or both by default."""
    return _read_splits(
        spark, data_dir, dict(zip(schemas.TRIP_TABLES, schemas.SPLITS)), split
    )


def read_routes(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the routes for one or both splits, tagged with the ``split`` of their trips."""
    return _read_splits(spark, data_dir, _ROUTE_TABLES, split)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
