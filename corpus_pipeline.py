"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Every stage returns
an empty DataFrame for empty input, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tripcast.llm import decontamination, packing, quality, simhash
from tripcast.llm.documents import WORD_PATTERN, read_corpus
from tripcast.llm.line_templates import LineTemplates
from tripcast.llm.queries import PACKING_END_ID, PACKING_VOCABULARY
from tripcast.llm.tokens import vocabulary_path
from tripcast.operators.joins import unique_column_name
from tripcast.sources.workspace import WorkingTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source.

    Null and empty texts are dropped. Nulls in other columns are allowed, and duplicate rows are
    either all kept or all dropped.
    """
    return quality.keep_good(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template, except in the first document that contains it.

    Documents left with no words by the removal are dropped. Documents that already had no words or
    a null text are unchanged. Duplicate rows count as one document and get the same text.
    """
    removed_count_col = unique_column_name(docs, "removed")
    cleaned_df = LineTemplates.parse(docs).remove_from(docs, count_as=removed_count_col)
    return cleaned_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(WORD_PATTERN)
    ).drop(removed_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, ordering null ids last.

    Duplicate rows share a group. All texts with no words, including nulls, also form one group.
    """
    return simhash.keep_one_of_each_group(
        docs, simhash.SimHashSettings(shingle_words=3, radius=3)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a passage from a benchmark item.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return decontamination.remove_contaminated_documents(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and position in a 4096-token sequence.

    Every row is packed, regardless of its id. A null or empty text yields only the end token id.
    """
    pieces_df = packing.tokenize_and_split(
        docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and deleted once the next
    stage's output has been written.
    """
    working_table = WorkingTable(read_corpus(spark, sf_dir))
    for _, stage in STAGES:
        working_table.replace(stage(spark, working_table.rows, sf_dir))
    return working_table.rows
