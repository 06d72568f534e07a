"""Queries that run the corpus operators with production settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    inline_outer,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tripcast.llm import decontamination, packing, quality, simhash
from tripcast.llm.documents import held_out, read_corpus
from tripcast.llm.language import LanguageModel, read_pieces
from tripcast.llm.licenses import scan_licenses
from tripcast.llm.line_templates import LineTemplates
from tripcast.llm.token_files import TokenFiles, write_token_files
from tripcast.llm.tokens import vocabulary_path
from tripcast.llm.toxicity import ToxicityModel
from tripcast.sources.workspace import Scratch

LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STREAM_VOCABULARY = "byte_bpe_50k.json"
STREAM_END_ID = 0
TOXICITY_THRESHOLD = 0.3


def _held_out_flag() -> Column:
    return coalesce(held_out(), lit(False)).alias("held_out")


def remove_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents, or two if it is long."""
    docs = read_corpus(spark, data_dir)
    return LineTemplates.parse(docs).remove_from(docs)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_corpus(spark, data_dir)
    pieces = read_pieces(vocabulary_path(LANGUAGE_VOCABULARY))
    predictions_df = LanguageModel.fit(docs.filter(~held_out()), pieces).predict(docs)
    return predictions_df.select("doc_id", _held_out_flag(), "lang_pred", "score")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    docs = read_corpus(spark, data_dir)
    pieces_df = packing.tokenize_and_split(
        docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files, then read back each document's offset and checksum."""
    docs = read_corpus(spark, data_dir)
    output_dir = Scratch(spark).path
    write_token_files(
        docs, output_dir, vocabulary_path(STREAM_VOCABULARY), STREAM_END_ID
    )
    stored_df = TokenFiles.open(spark, output_dir).documents()
    return stored_df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 3)."""
    groups_df = simhash.find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set."""
    docs = read_corpus(spark, data_dir)
    labels_df = read_corpus(spark, data_dir, "labels")
    scored_df = ToxicityModel.fit(
        docs.filter(~held_out()), labels_df.filter(~held_out())
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", _held_out_flag(), "score", predicted)


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it is within bounds for its language and source."""
    results_df = quality.assess_documents(read_corpus(spark, data_dir))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination_df = decontamination.find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license match with its coverage and span. Unmatched documents get a row of nulls."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id", inline_outer("matches")
    )
