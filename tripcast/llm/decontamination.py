"""Detect and remove benchmark contamination in training texts.

The hashes of the benchmark items' word windows (n-grams) are broadcast and joined against every
window of every document, without shuffling the documents. Each hash match is then verified by
comparing the words. All logic uses native DataFrame expressions.

Texts are compared by their words (runs of digits, letters and non-ASCII characters) after ASCII
lowercasing. Null and empty texts have no words and match nothing. An item shorter than the window
size forms a single window. Items with the same id count as one, and a null item id is treated as
the empty string. Each row is checked independently and in full, regardless of its id; empty tables
produce no matches.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripcast.llm.documents import (
    ROW_KEY,
    ascii_lower,
    indices,
    let,
    row_key,
    text_or_empty,
    join_findings,
    with_text,
    anti_join_by_row_key,
    extract_words,
)
from tripcast.operators.joins import broadcast_limit, unique_column_name
from tripcast.sources.workspace import materialize

WINDOW_WORDS = 10

# The ASCII characters that are neither digits nor letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"

# Estimated size of a broadcast table entry excluding its text, and also of each item id.
_ENTRY_BYTES = 64


def _normalized_words() -> Column:
    return extract_words(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words")


def _slice_window() -> Column:
    return F.slice("words", col("start") + 1, col("length"))


def _explode_window_starts() -> Column:
    return explode(indices(size("words") - col("length") + 1)).alias("start")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with its hash, word count and the ids of items containing it."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    return (
        benchmark.select(item_id, _normalized_words())
        .withColumn("length", least(size("words"), lit(window_words)))
        .filter(col("length") > 0)
        .select("*", _explode_window_starts())
        .groupBy(
            xxhash64(_slice_window()).alias("hash"),
            array_join(_slice_window(), " ").alias("passage"),
            col("length").alias("size"),
        )
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _match_windows(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the verified occurrences of ``windows``, which must be small enough to broadcast."""
    doc_windows = (
        docs.select(*row_key(), _normalized_words())
        .select("*", explode(lit(lengths).cast("array<int>")).alias("length"))
        .select("*", _explode_window_starts())
    )
    same_hash = xxhash64(_slice_window()) == col("hash")
    # Avoid an equality: Spark would add it to the join key and build the string for every window.
    same_words = array_contains(array("passage"), array_join(_slice_window(), " "))
    matches = doc_windows.join(broadcast(windows), same_hash & same_words)
    return matches.select(*ROW_KEY, "start", "length", "item_ids")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the matched word indices (``hit_words``) and ``item_ids`` per contaminated document.

    A benchmark larger than ``spark.tripcast.maxBroadcastBytes`` is split into shards within that
    limit, and the documents are scanned once per shard.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    entry_bytes = octet_length("passage") + _ENTRY_BYTES * (
        size("item_ids").cast("bigint") + 1
    )
    total_bytes, lengths = windows.agg(F.sum(entry_bytes), collect_set("size")).first()
    n_shards = math.ceil(
        (total_bytes or 1) / max(broadcast_limit(docs.sparkSession), 2**16)
    )
    shard_matches = [
        materialize(
            _match_windows(
                docs, windows.filter(pmod("hash", lit(n_shards)) == shard), lengths
            )
        )
        for shard in range(n_shards)
    ]
    matched_ranges = transform(
        collect_set(struct("start", "length")),
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    finding = struct(
        sort_array(array_distinct(flatten(matched_ranges))).alias("hit_words"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy(*ROW_KEY)
        .agg(finding.alias("finding"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and sorted ``item_ids`` for each row.

    ``hit_words`` holds the indices of words inside any matched window. Other columns are ignored.
    """
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    word_counts = docs.select("doc_id", "text", n_words.alias("n_words"))
    joined_df = join_findings(
        word_counts, _find_contaminated_docs(docs, benchmark, window_words), "found"
    )
    array_cols = [
        coalesce(f"found.{field}", array()).alias(field)
        for field in ("hit_words", "item_ids")
    ]
    return joined_df.select("doc_id", "n_words", *array_cols)


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows with any benchmark match, leaving all columns of the other rows unchanged."""
    return anti_join_by_row_key(
        docs, _find_contaminated_docs(docs, benchmark, window_words)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all rows and columns."""
    finding = col(finding_col := unique_column_name(docs, "found"))
    clean_words = let(
        extract_words(col("text"), f"{_WORD_PATTERN}[{_SEPARATORS}]*"),
        lambda words: transform(
            array_except(indices(size(words)), finding["hit_words"]), lambda i: words[i]
        ),
    )
    clean_text = concat(
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0), array_join(clean_words, "")
    )
    joined_df = join_findings(
        docs, _find_contaminated_docs(docs, benchmark, window_words), finding_col
    )
    return with_text(
        joined_df, when(finding.isNull(), col("text")).otherwise(clean_text)
    ).drop(finding_col)
