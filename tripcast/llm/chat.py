"""Format conversations as training texts with loss masks, and audit the formatted output."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tripcast.llm.batches import CHUNK_BYTES, iter_chunks
from tripcast.llm.chat_template import Turn, parse, render, unescape
from tripcast.llm.documents import text_or_empty
from tripcast.operators.joins import Lookup
from tripcast.sources.workspace import materialize

PART_TURNS = 1024
PART_CHARS = 2**22

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "escaped_turns": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (record for chunk in iter_chunks(batches) for record in chunk.to_pylist())


def _chunk_records(records: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Group consecutive records into chunks, flushing each once it reaches ``target_chars``.

    Every record adds a fixed overhead, so records without text also count towards the size.
    """
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        if (size := size + len(record.get("text", "")) + 100) >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in _chunk_records(records, CHUNK_BYTES)
    )


def _block(part_turns: int) -> Column:
    return expr(f"bigint(turn) div {int(part_turns)}")


def format_conversations(
    turns: DataFrame, part_turns: int = PART_TURNS, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with the chat template.

    Each output row has the ``text``, the ``loss_spans`` of the assistant messages in code points,
    and the number of ``escaped_turns``. A typical conversation produces one row. A very large one
    is distributed across tasks as one ``block`` per ``part_turns`` turn numbers, and a block starts
    a new ``part`` after about ``part_chars`` characters. Turns are never split, however long.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are all rendered. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, block in itertools.groupby(
            _iter_records(batches), itemgetter("conv_id", "block")
        ):
            for part, records in enumerate(_chunk_records(block, part_chars)):
                rendered = render(
                    [Turn(record["role"], record["text"]) for record in records]
                )
                yield dict(zip(_FORMATTED_SCHEMA.names, (*key, part, *rendered)))

    normalized_df = turns.select(
        col("conv_id").cast("bigint"),
        _block(part_turns).alias("block"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_df = normalized_df.repartition("conv_id", "block").sortWithinPartitions(
        *normalized_df.columns
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            render_partition(batches), _FORMATTED_SCHEMA
        ),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(text := part["text"])
        for turn in parse(text):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in part["loss_spans"]:
            loss_chars += len(loss_text := unescape(text[span["start"] : span["end"]]))
            loss_hash.update(loss_text.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_AUDIT_SCHEMA.names, values))


def _audit_sorted_partitions(sorted_df: DataFrame) -> DataFrame:
    """Audit conversations whose parts are already contiguous and sorted within one partition."""

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(_iter_records(batches), itemgetter("conv_id"))
        return _to_record_batches(
            itertools.starmap(_audit_conversation, conversations), _AUDIT_SCHEMA
        )

    parts = sorted_df.select("conv_id", "text", "loss_spans")
    return parts.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations into counts and checksums to reconcile with the source.

    Returns one row per conversation: ``n_turns``, the SHA-256 of the parsed roles and texts (each
    followed by a newline), the length and SHA-256 of the unescaped text under the loss mask, and
    ``formatted_chars``. Digests are order-dependent, so parts are streamed in order, one at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "part"
    )
    return _audit_sorted_partitions(sorted_df)


def format_and_audit(
    turns: DataFrame, part_turns: int = PART_TURNS, part_chars: int = PART_CHARS
) -> DataFrame:
    """Format and audit conversations, avoiding a second shuffle where possible.

    Equivalent to :func:`audit_conversations` on the output of :func:`format_conversations`,
    including for edge cases. A conversation that fits in its first block is audited by the task
    that formatted it, so its text is shuffled once. Only the others, identified by their turn
    numbers, are repartitioned again.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    overflow_turns = turns.where(~_block(part_turns).eqNullSafe(0))
    overflow_counts = materialize(overflow_turns.groupBy("conv_id").count())
    if not (n_overflow_convs := overflow_counts.count()):
        return _audit_sorted_partitions(
            format_conversations(turns, part_turns, part_chars)
        )
    joined_df = Lookup(overflow_counts, ["conv_id"], n_overflow_convs).attach(turns)
    is_single_block = col("count").isNull() & col("conv_id").isNotNull()
    single_block_df, multi_block_df = (
        format_conversations(joined_df.where(condition), part_turns, part_chars)
        for condition in (is_single_block, ~is_single_block)
    )
    return _audit_sorted_partitions(single_block_df).union(
        audit_conversations(multi_block_df)
    )
