"""File utilities for any Hadoop-compatible file system."""

import hashlib
import json
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def join(directory: str, *names: str) -> str:
    """Join path components onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` holds anything but Spark output.

    Without this check, a mistyped path could wipe an unrelated directory.
    """
    fs, hadoop_path = get_fs_and_path(df.sparkSession, path)

    def count_matches(pattern: str) -> int:
        return len(fs.globStatus(hadoop_path.suffix(f"/{pattern}")))

    if fs.exists(hadoop_path):
        if not fs.isDirectory(hadoop_path) or count_matches("*") > count_matches(
            "{part-,_,.}*"
        ):
            raise FileExistsError(
                f"{path} is not a table written by Spark and is left as it is"
            )
    return df.write.mode("overwrite")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(content, indent=2), "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Parse a JSON file, returning None if it is missing or invalid (e.g. partially written)."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def fingerprint_files(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Fingerprint the data files under ``path`` to detect additions, deletions and rewrites.

    Only file metadata is read. Returns None if the path does not exist.
    """
    if not exists(spark, path):
        return None
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    summary = files.selectExpr(
        "count(*) AS files",
        "sum(length) AS bytes",
        "bit_xor(xxhash64(path, length, modificationTime)) AS checksum",
    )
    return summary.first().asDict()


def fingerprint(content: Any) -> str:
    """Return a short, deterministic hash of JSON content for use as a directory name."""
    return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()[:16]
