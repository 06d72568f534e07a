"""Helpers for reading corpus tables, tokenizing text and joining results back to source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

from tripcast.operators.joins import (
    Lookup,
    broadcast_limit,
    find_skewed_keys,
    salted_left_join,
    unique_column_name,
)
from tripcast.sources import storage
from tripcast.sources.workspace import materialize

_SMALL_TABLE_BYTES = 64 * 2**20
_MIN_TASK_BYTES = 2**20

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ("row_id", "row_hash")


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table. A single small file is repartitioned to avoid running on one core."""
    path = storage.join(data_dir, f"{table_name}.parquet")
    df = spark.read.parquet(path)
    fs, fs_path = storage.get_fs_and_path(spark, path)
    status = fs.getFileStatus(fs_path)
    if not status.isFile() or status.getLen() > _SMALL_TABLE_BYTES:
        return df
    n_partitions = min(
        status.getLen() // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions) if n_partitions > 1 else df


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls as empty, as the Arrow steps expect."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def held_out() -> Column:
    """Return true for the 25% of documents held out from all training, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names with special characters resolve."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars``, if present, where the text changed."""
    temp_col = unique_column_name(docs, "text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(temp_col) != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside an array function's lambda for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, preserving string length and character positions."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    )


def row_key() -> list[Column]:
    """Return the two :data:`ROW_KEY` columns, which identify rows even with null or duplicate ids.

    Rows share a key if they have the same ``doc_id`` and the same text.
    """
    hash_inputs = [
        expr for name in ("doc_id", "text") for expr in (col(name), isnull(name))
    ]
    key_exprs = (coalesce(col("doc_id").cast("bigint"), lit(0)), xxhash64(*hash_inputs))
    return [expr.alias(name) for expr, name in zip(key_exprs, ROW_KEY)]


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join ``findings`` on :func:`row_key`, adding the ``finding`` column as ``output_col``.

    Findings grow with the corpus, so this is a shuffle join, salted for heavily duplicated rows.
    The texts are scanned for skewed row keys only if ``doc_id`` itself is skewed.
    """
    join_keys = [unique_column_name(docs, key) for key in ROW_KEY]
    keyed_df = docs.withColumns(dict(zip(join_keys, row_key())))
    findings = findings.select(*ROW_KEY, "finding").toDF(*join_keys, output_col)
    if find_skewed_keys(docs, ["doc_id"]):
        return salted_left_join(keyed_df, findings, join_keys).drop(*join_keys)
    return keyed_df.join(findings, join_keys, "left").drop(*join_keys)


def anti_join_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose :func:`row_key` is not in ``excluded_keys``, which must be unique.

    The keys are materialized and counted. If they fit in ``spark.tripcast.maxBroadcastBytes``, they
    are broadcast and no text is shuffled. Otherwise this falls back to :func:`join_findings`.
    """
    keys_df = materialize(excluded_keys.select(*ROW_KEY))
    if Lookup(keys_df, ROW_KEY, keys_df.count()).broadcast_bytes > broadcast_limit(
        docs.sparkSession
    ):
        flag_col = unique_column_name(docs, "unwanted")
        flagged_df = join_findings(
            docs, keys_df.withColumn("finding", lit(True)), flag_col
        )
        return flagged_df.filter(col(flag_col).isNull()).drop(flag_col)
    join_keys = [unique_column_name(docs, key) for key in ROW_KEY]
    keyed_df = docs.withColumns(dict(zip(join_keys, row_key())))
    return keyed_df.join(
        broadcast(keys_df.toDF(*join_keys)), join_keys, "left_anti"
    ).drop(*join_keys)
