"""Tests for quality rules and quantile sketches on synthetic prose and low-quality text."""

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.plans import settings
from tripcast.llm import quality, quantiles, queries, queries_sql
from tripcast.operators.joins import BROADCAST_LIMIT_KEY

pytestmark = pytest.mark.usefixtures("without_python")


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus_dir"])
def test_assess_quality_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    quality_df = queries.assess_quality(spark, data_dir)
    assert_matches_sql(quality_df, queries_sql.ASSESS_QUALITY, data_dir)


def test_text_stats_match_expected_counts(spark):
    expected = {
        "a b c d a b c": (7, 7, 0, 0, 6, 1),
        "a a a": (3, 3, 0, 0, 0, 1),
        "a a a a": (4, 4, 0, 0, 4, 1),
        "ab c d a bc d": (6, 8, 0, 0, 0, 1),
        "<é😀>\n\n \n\n<é😀>\n<é😀>\r": (3, 12, 6, 1, 0, 3),
    }
    docs = documents(spark, list(enumerate(expected)))
    assert (
        dict(docs.select("text", quality.compute_text_stats(docs.text)).collect())
        == expected
    )


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 2000), np.zeros(100))
    df = spark.createDataFrame(
        [(n % 7, float(v)) for n, v in enumerate(values)], ["part", "v"]
    )
    merged = quantiles.merge(quantiles.build_sketches(df, ["part"], "v"), [])
    probabilities = {"lowest": 0.01, "median": 0.5, "highest": 0.999}
    n, *estimates = quantiles.estimate_quantiles(merged, [], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert n == 2100 and estimates == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_quality_thresholds_are_group_specific(spark, broadcast_limit):
    def generate_markup(seed):
        return generate_text(seed).replace(" ", "> <")

    rows = [(n, generate_text(n), "en", "news") for n in range(60)]
    rows += [(100 + n, generate_markup(n), "de", "markup") for n in range(60)]
    groups = [("en", "news"), ("de", "markup"), ("en", "tiny"), ("de", "tiny")]
    rows += [
        (900 + n, generate_markup("probe"), *group) for n, group in enumerate(groups)
    ]
    with settings(spark, {BROADCAST_LIMIT_KEY: broadcast_limit}):
        rejected = (
            quality.assess_documents(documents(spark, rows))
            .filter("NOT kept")
            .collect()
        )
    assert sorted(row.doc_id for row in rejected) == [900, 902]
    assert all("symbols" in row.failed_rules for row in rejected)


def test_filter_leaves_passing_edge_case_rows_unchanged(odd_docs):
    passing_rows = assert_extra_columns_preserved(quality.keep_good(odd_docs), odd_docs)
    assert sorted(str(row[0]) for row in passing_rows) == sorted(
        map(str, [6, 8, 8, 9, 9, None, -(2**63), 2**63 - 1])
    )


def test_handles_empty_input(no_docs):
    assert (
        quality.assess_documents(no_docs).collect()
        == quality.keep_good(no_docs).collect()
        == []
    )
