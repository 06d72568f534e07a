"""Storage for a corpus as a single stream of token ids in grammar-compressed shards.

A token directory contains ``shards`` (Parquet files with one row per shard) and ``manifest.json``,
which is written last. Each shard stores consecutive whole documents: their ``doc_ids`` and
``doc_lengths``, and the five arrays of its :class:`~tripcast.llm.grammar.Grammar`. Each array is
serialized as a one-byte integer width followed by unsigned little-endian integers. ``part_start``
is the shard's token offset within its partition (``part``), and the manifest records the start
offset of each partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from tripcast.llm.batches import (
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    iter_bounded_ranges,
)
from tripcast.llm.documents import select_id_and_text
from tripcast.llm.grammar import Grammar, compress
from tripcast.llm.tokens import ID_TYPE, broadcast_encoder
from tripcast.schemas import BIGINT, struct_of
from tripcast.sources import storage
from tripcast.sources.tables import create_small_dataframe

SHARD_TOKENS = 2**19

_FORMAT_VERSION = "re-pair shards 1"
_SHARDS, _MANIFEST = "shards", "manifest.json"
_SHARD_SCHEMA = ", ".join(
    [
        "part int, part_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>",
        *(f"`{name}` binary" for name in Grammar._fields),
    ]
)

# Small row groups let readers skip unneeded shards and limit memory use.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _serialize_array(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            arrays = (shard[name] for name in Grammar._fields)
            yield shard, Grammar(
                *(np.frombuffer(a, f"<u{a[0]}", offset=1) for a in arrays)
            )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text encodes to just ``end_id``, and a text longer than ``shard_tokens`` gets
    its own shard. Each row is a document: null ids sort last, and a text hash breaks ties. Other
    columns are ignored, and empty input produces an empty stream. Fails if ``output_dir`` already
    contains shards.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in iter_chunks(batches):
            ids, offsets = encoder.get().encode(chunk["text"], end_id)
            for start, stop in iter_bounded_ranges(offsets, shard_tokens):
                grammar = compress(ids[offsets[start] : offsets[stop]])
                shard = {
                    "part": chunk["part"][:1],
                    "part_start": [tokens_written + offsets[start]],
                    "n_tokens": [offsets[stop] - offsets[start]],
                    "doc_ids": pa.ListArray.from_arrays([start, stop], chunk["doc_id"]),
                    "doc_lengths": [np.diff(offsets[start : stop + 1])],
                }
                arrays = {
                    name: [_serialize_array(values)]
                    for name, values in grammar._asdict().items()
                }
                yield pa.record_batch(shard | arrays)
            tokens_written += len(ids)

    # The input partition id is the last sort key, so heavily duplicated rows can span partitions.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "part"]
    sorted_df = (
        select_id_and_text(docs)
        .withColumns({"text_hash": xxhash64("text"), "part": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )
    shards_df = sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA).withColumns(
        {"first_doc_id": array_min("doc_ids"), "last_doc_id": array_max("doc_ids")}
    )
    path = storage.join(output_dir, _SHARDS)
    shards_df.write.options(**_PARQUET_OPTIONS).parquet(path)

    written_df = spark.read.schema(shards_df.schema).parquet(path)
    part_sizes = dict(sorted(written_df.groupBy("part").sum("n_tokens").collect()))
    *part_starts, n_tokens = lengths_to_offsets(list(part_sizes.values())).tolist()
    manifest = {"format": _FORMAT_VERSION, "end_id": end_id, "n_tokens": n_tokens}
    storage.write_json(
        spark,
        storage.join(output_dir, _MANIFEST),
        manifest | {"parts": list(zip(part_sizes, part_starts))},
    )


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a token directory. Ids are returned as little-endian unsigned 32-bit integers."""

    shards: DataFrame
    part_starts: dict[int, int]
    n_tokens: int

    @classmethod
    def open(cls, spark: SparkSession, token_dir: str) -> "TokenFiles":
        manifest = storage.read_json(spark, storage.join(token_dir, _MANIFEST))
        if manifest is None or manifest["format"] != _FORMAT_VERSION:
            raise FileNotFoundError(
                f"{token_dir} holds no completely written token files"
            )
        # One row for each task that wrote shards.
        parts_df = create_small_dataframe(
            spark, manifest["parts"], struct_of(part=BIGINT, before=BIGINT)
        )
        shards_df = spark.read.parquet(storage.join(token_dir, _SHARDS)).join(
            broadcast(parts_df), "part"
        )
        shards_df = shards_df.withColumn("start", col("before") + col("part_start"))
        return cls(shards_df, dict(manifest["parts"]), manifest["n_tokens"])

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

        ``between`` filters to an inclusive ``doc_id`` range and reads only the overlapping shards.
        """

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                offsets = lengths_to_offsets(shard["doc_lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            grammar.expand().astype(ID_TYPE, copy=False), offsets
                        ),
                    }
                )

        schema = "doc_id long, start long, n_tokens long, ids binary"
        if between is None:
            return self.shards.mapInArrow(decode, schema)
        min_id, max_id = between
        pruned_df = self.shards.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
        return pruned_df.mapInArrow(decode, schema).filter(
            col("doc_id").between(min_id, max_id)
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``ids`` at offsets ``[start, stop)``, one row per shard with its own ``start``.

        Only the grammar rules that cover this range are expanded.
        """

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                slice_start = max(start, shard["start"])
                ids = grammar.expand(
                    slice_start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch(
                    {"start": [slice_start], "ids": [ids.astype(ID_TYPE).tobytes()]}
                )

        part_offsets = list(self.part_starts.values())
        part_ranges = zip(
            self.part_starts, part_offsets, [*part_offsets[1:], self.n_tokens]
        )
        part_ids = [
            part for part, begin, end in part_ranges if begin < stop and end > start
        ]
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        pruned_df = self.shards.filter(col("part").isin(part_ids) & overlaps)
        return pruned_df.mapInArrow(decode, "start long, ids binary")
