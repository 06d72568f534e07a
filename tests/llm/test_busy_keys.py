"""Data skew tests where duplicates of one synthetic row, id included, are a third of the corpus."""

from pyspark.sql.functions import col, expr, spark_partition_id

from tests.llm.corpora import with_conflicting_columns
from tests.plans import settings
from tripcast.llm import simhash
from tripcast.llm.documents import row_key, join_findings
from tripcast.llm.line_templates import LineTemplates

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_corpus(spark, num_rows):
    """Build a corpus with all duplicates in one partition; all texts end in the same template."""
    return spark.range(num_rows, numPartitions=3).selectExpr(
        f"if(id < {num_rows // 3}, 0, id) AS doc_id",
        "translate(md5(string(doc_id)), '0123456789', 'ghijklmnop') || '\\nNo. ' || doc_id AS text",
    )


def test_join_findings_spreads_hot_key_across_partitions(spark):
    docs = with_conflicting_columns(make_skewed_corpus(spark, 150_000))
    findings_df = docs.select(*row_key(), col("doc_id").alias("finding")).distinct()
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_findings(docs, findings_df, "own_id")
        by_partition = joined_df.groupBy(spark_partition_id())
        partition_sizes = [
            row[1]
            for row in by_partition.agg(expr("count_if(own_id = doc_id)")).collect()
        ]
    assert joined_df.columns == [*docs.columns, "own_id"]
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 0.15 * 150_000


def test_shared_template_is_kept_only_in_first_document(spark):
    docs = make_skewed_corpus(spark, 45_000)
    cleaned_df = LineTemplates.parse(docs).remove_from(docs)
    assert dict(cleaned_df.groupBy("n_lines_removed").count().collect()) == {
        0: 15_000,
        1: 30_000,
    }


def test_duplicates_form_one_simhash_group(spark):
    group_sizes_df = (
        simhash.find_near_duplicate_groups(make_skewed_corpus(spark, 45_000))
        .groupBy("component_id")
        .count()
    )
    assert group_sizes_df.filter("count > 1").collect() == [(0, 15_000)]
