"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
)
from tripcast.llm.queries import PACKING_VOCABULARY
from tripcast.sources import storage
from tripcast.sources.workspace import materialize


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n) for n in range(20)}
    with_footers = {n: f"{clean[n]}\nPage {n} of the archive" for n in range(10, 20)}
    bad_docs = {
        30: "too short",
        31: generate_text(31).replace(" ", " ### "),
        32: clean[1].upper(),
        33: f"{generate_text(33)} {generate_text('question', 12)}",
    }
    rows = list((clean | with_footers | bad_docs).items())
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("question", 12))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    expected = clean | {10: with_footers[10]}
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in pieces],
        zip(
            expected,
            reference_token_ids(PACKING_VOCABULARY, expected.values(), end_id=1),
        ),
    )


def test_pipeline_deletes_intermediate_outputs(spark, odd_corpus_dir, monkeypatch):
    input_paths = []

    def passthrough_stage(spark, docs, sf_dir):
        input_paths.append(docs.inputFiles()[0])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass_on", passthrough_stage)] * 3)
    assert corpus_pipeline.run_pipeline(spark, odd_corpus_dir).count() == len(
        EDGE_CASE_ROWS
    )
    assert [storage.exists(spark, path) for path in input_paths] == [True, False, False]


@pytest.mark.parametrize(
    "stage, documents_left",
    list(
        zip(
            dict(corpus_pipeline.STAGES).values(),
            [8, len(EDGE_CASE_ROWS), 11, 11, len(EDGE_CASE_ROWS)],
        )
    ),
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, odd_corpus_dir, stage, documents_left
):
    result = materialize(stage(spark, odd_docs, odd_corpus_dir))
    if stage is corpus_pipeline.pack_sequences:
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == odd_docs.dtypes
    assert result.count() == documents_left
    assert stage(spark, no_docs, odd_corpus_dir).collect() == []
