import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    pq.write_table(
        documents(spark, EDGE_CASE_ROWS).toArrow(), corpus_dir / "documents.parquet"
    )
    benchmark_items = {
        "item_id": [1, 10, None, 2],
        "text": [generate_text("twice", 12), "ONE!", "漢字かな", None],
    }
    pq.write_table(pa.table(benchmark_items), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture
def without_python(monkeypatch):
    """Fail if any Parquet write uses Python workers, a Cartesian product or a nested loop join."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, path):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(writer._df)
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
