"""Filters must not shuffle texts below the broadcast limit, and results must not depend on it."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.plans import get_physical_plan, settings
from tripcast.llm import decontamination, quality, simhash
from tripcast.operators.joins import BROADCAST_LIMIT_KEY

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ROWS = [
    (1, generate_text(1, 80)),
    (2, generate_text(1, 80)),
    (3, generate_text(3, 80)),
    (4, None),
    (None, generate_text(5, 80)),
]


def remove_leaks(docs):
    benchmark_df = docs.sparkSession.createDataFrame(
        [(1, generate_text(3, 80))], "item_id long, text string"
    )
    return decontamination.remove_contaminated_documents(docs, benchmark_df)


@pytest.mark.parametrize("limit", [2**20, 0])
@pytest.mark.parametrize(
    "keep, dropped_id",
    [(quality.keep_good, 4), (simhash.keep_one_of_each_group, 2), (remove_leaks, 3)],
)
def test_texts_are_shuffled_only_above_broadcast_limit(spark, keep, dropped_id, limit):
    docs = with_conflicting_columns(documents(spark, ROWS)).checkpoint()
    with settings(spark, NO_AUTO_BROADCAST_CONF | {BROADCAST_LIMIT_KEY: str(limit)}):
        filtered_df = keep(docs)
        rows = filtered_df.collect()
    assert filtered_df.columns == docs.columns
    assert_same_rows(rows, [row for row in docs.collect() if row.doc_id != dropped_id])
    assert ("Exchange hashpartitioning" in get_physical_plan(filtered_df)) == (
        limit == 0
    )
