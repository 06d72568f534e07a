"""Tests for weakly supervised toxicity scoring. All abusive text here is synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
)
from tripcast.llm import queries
from tripcast.llm.copies import deduplicate_texts
from tripcast.llm.label_model import LabelModel
from tripcast.llm.terms import find_term_indices
from tripcast.llm.toxicity import ToxicityModel, ToxicitySettings
from tripcast.llm.voters import (
    MANUAL_LABELING_FUNCTIONS,
    apply_labeling_functions,
    mine_labeling_functions,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_extracts_distinct_words_and_stems_per_text():
    text_indices, term_indices, vocabulary = find_term_indices(
        pa.array(["Idiots, idiots!", "", "öde idio"])
    )
    assert set(
        zip(text_indices.tolist(), vocabulary.take(term_indices).to_pylist())
    ) == {
        *[(0, term) for term in ("idiots", "idi*", "idio*", "idiot*")],
        *[(2, term) for term in ("öde", "idio", "idi*")],
    }
    assert len(text_indices) == 7


def test_manual_labeling_functions_fire_on_matching_text(spark):
    expected = {
        "You are such an idiot.": {"insults", "personal_attack"},
        "Shut up, or I will hurt you": {"dismissal", "threat"},
        "WHAT THE HECK NOW! f*ck": {"shouting", "masked_profanity"},
        "Thanks, see Miller et al. for the scumbling technique": {
            "courtesy",
            "citation",
        },
    }
    votes = apply_labeling_functions(
        documents(spark, list(enumerate(expected))), MANUAL_LABELING_FUNCTIONS
    )
    fired = [
        {
            lf.name
            for bit, lf in enumerate(MANUAL_LABELING_FUNCTIONS)
            if row.votes >> bit & 1
        }
        for row in sorted(votes.collect())
    ]
    assert fired == list(expected.values())


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.01, 0.02, 0.05, 0.02, 0.06]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 4] & (rng.random(len(votes)) < 0.7)
    votes = np.column_stack([votes, correlated_votes, np.zeros(len(votes), bool)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(7, int)
    )

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies[:6] == pytest.approx(
        [is_toxic[v].mean() for v in votes.T[:6]], abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4, -1]
    prob_parent_only, prob_with_child = model.posterior(
        np.array([[0, 0, 0, 0, 1, n, 0] for n in (0, 1)], bool)
    )
    assert prob_with_child == pytest.approx(prob_parent_only, abs=0.02)


def test_mining_ignores_terms_specific_to_heavily_duplicated_text(spark):
    rows = [
        (generate_text(n) + " zorblat" * (n < 10), float(n < 10)) for n in range(60)
    ]
    rows += [(generate_text("copied") + " zorblat", 1.0)] * 30
    mined_lfs = mine_labeling_functions(
        spark.createDataFrame(rows, "text string, label double")
    )
    assert [list(lf.terms) for lf in mined_lfs] == [
        [term] for term in ("zorblat", "zor*", "zorbl*")
    ]


def test_classifier_generalizes_beyond_labeling_function_terms(spark, odd_docs):
    toxic_phrases = [
        "idiot scum",
        "pathetic moron",
        "vile scum",
        "worthless filth",
        "stupid vermin",
    ]
    rows = [
        (100 + n, f"{generate_text(n)} {toxic_phrases[n % 5]} zorblat")
        for n in range(30)
    ]
    rows += [(200 + n, generate_text(-n)) for n in range(1, 200)]
    docs = odd_docs.unionByName(documents(spark, rows), allowMissingColumns=True)
    invalid_labels = labels(spark, [(None, 1), (201, None), (202, 7)])
    model = ToxicityModel.fit(docs, invalid_labels, ToxicitySettings(max_examples=200))
    eval_docs = documents(
        spark,
        [(1, generate_text("new", 9000) + " Zorblats!"), (2, generate_text("new"))],
    )
    toxic_score, clean_score = (
        row.score for row in sorted(model.score(eval_docs).collect())
    )
    assert toxic_score > 0.3 > 0.05 > clean_score
    scores = [row.score for row in model.score(odd_docs).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 < min(scores) <= max(scores) < 0.3


def test_duplicates_of_long_toxic_text_do_not_affect_recall(spark):
    toxic_words = ["zorblat", "quexnik", "vrumpel", "glaxor"]
    rows = [
        (n, f"{generate_text(n)} {toxic_words[n % 4] * (n < 24)}", int(n < 24))
        for n in range(300)
    ]
    words = generate_text("rant", 5000).split()
    exact_duplicates = [" ".join(words)] * 150
    near_duplicates = [
        " ".join([*words[: 30 * n], generate_text(n, 5), *words[30 * n + 5 :]])
        for n in range(150)
    ]
    duplicate_rows = [
        (1000 + n, f"{text} idiot", 1)
        for n, text in enumerate(exact_duplicates + near_duplicates)
    ]
    eval_rows = [
        (n, f"{generate_text(f'new {n}')} {toxic_words[n % 4] * (n < 20)}")
        for n in range(40)
    ]
    for corpus in (rows, rows + duplicate_rows):
        docs = documents(spark, [row[:2] for row in corpus])
        model = ToxicityModel.fit(docs, labels(spark, [row[::2] for row in corpus]))
        scores = model.score(documents(spark, eval_rows)).collect()
        assert {
            doc_id for doc_id, score in scores if score >= queries.TOXICITY_THRESHOLD
        } == set(range(20))


def test_all_significant_terms_are_mined_and_weighted(spark):
    # Use Cyrillic for the long texts so they share no stems with the short ones.
    words = generate_text("rant", 8000, letters="абвгдежзиклмнопрстуфхцчшэюя").split()
    rng = np.random.default_rng(0)
    rows = [
        (n, f"{generate_text(n)}{' zorblat' * (n < 4)}", int(n < 4)) for n in range(200)
    ]
    rows += [(1000 + n, " ".join(rng.permutation(words)), 1) for n in range(6)]
    docs = documents(spark, [row[:2] for row in rows])
    model = ToxicityModel.fit(docs, labels(spark, [row[::2] for row in rows]))
    assert {"zorblat", *words} <= set(model.weights)
    assert any("zorblat" in lf.terms for lf in model.voters)


def test_duplicates_count_once_and_use_majority_label(spark):
    rows = [(doc_id, generate_text("copied")) for doc_id in (1, 1, 2, 3)] + [
        (4, generate_text("own")),
        (5, None),
    ]
    rows += [
        (10 + n, f"{generate_text('near', 500)} {generate_text(n, 1)}")
        for n in range(4)
    ]
    labels_df = spark.createDataFrame(
        [(1, 1.0), (2, 0.0), (3, 0.0)], "doc_id long, label double"
    )
    deduplicated_df = deduplicate_texts(documents(spark, rows), labels_df).drop(
        "row_hash"
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, 2, 0.0, 1.0),
        (4, 1, None, 1.0),
        (5, 1, None, 1.0),
        *[(10 + n, 1, None, 0.25) for n in range(4)],
    ]


def test_precision_and_recall_on_held_out_documents(spark, medium_dir):
    ground_truth = {row[0]: row[2] for row in read_parquet_rows(medium_dir, "labels")}
    scored = queries.score_toxicity(spark, medium_dir).collect()
    assert len(scored) == len(read_parquet_rows(medium_dir))
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    pairs = [
        (ground_truth[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in ground_truth
    ]
    actual, predicted = np.array(pairs, bool).T
    assert actual[predicted].mean() > 0.9 and predicted[actual].mean() > 0.6


def test_handles_empty_input(spark, odd_docs, no_docs):
    model = ToxicityModel.fit(no_docs, labels(spark, []))
    assert model.score(no_docs).collect() == []
    assert all(row.score < 0.01 for row in model.score(odd_docs).collect())
