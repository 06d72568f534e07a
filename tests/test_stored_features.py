"""Each analysis step must scan only the feature partitions it needs."""

from tests.plans import get_physical_plan
from tripcast.sources.workspace import materialize


def get_scan_row_counts(df):
    """Return the output and scanned row counts of a shuffle-free plan."""
    output_count = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return output_count, scan.metrics().apply("numOutputRows").value()


def test_partitioned_table_preserves_schema_and_rows(spark):
    df = spark.range(9).selectExpr("if(id = 0, null, string(id % 2)) AS part", "id")
    stored_df = materialize(df, by=["part"])
    assert (
        stored_df.dtypes == df.dtypes
        and stored_df.orderBy("id").collect() == df.collect()
    )
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        stored_df.filter("part = '1'")
    )
    assert materialize(df.limit(0), by=["part"]).collect() == []
