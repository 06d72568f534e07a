"""A toxicity classifier trained by weak supervision (Ratner et al., 2016).

Lexicon and regex labeling functions vote on every training document. A generative label model
estimates their accuracies and correlations from their agreement, and converts votes to posterior
labels. A logistic regression on words and stems is trained on those labels, and is the only model
used for scoring.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    sqrt,
    xxhash64,
)

from tripcast.llm.batches import iter_chunks
from tripcast.llm.copies import deduplicate_texts
from tripcast.llm.documents import ROW_KEY, select_id_and_text, row_key
from tripcast.llm.label_model import LabelModel
from tripcast.llm.terms import count_terms, find_term_indices, encode_terms
from tripcast.llm.voters import (
    MANUAL_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    mine_labeling_functions,
    unpack_votes,
)
from tripcast.sources.workspace import materialize

# Select a term as a feature if its texts' labels are this many standard deviations above chance.
_MIN_DEVIATIONS = 4.0

# Features are term counts, capped at this value.
_SATURATION = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits for the two hash-based samples, and classifier hyperparameters.

    Up to ``max_labelled`` distinct labelled texts are used to mine lexicons and anchor the label
    model. The classifier is trained on up to ``max_examples`` distinct texts with posterior labels,
    with one weight per significant term. Votes are computed and aggregated over all texts.
    """

    max_labelled: int = 50_000
    max_examples: int = 50_000
    ridge: float = 0.1
    iterations: int = 30
    voters: Sequence[LabelingFunction] = MANUAL_LABELING_FUNCTIONS


def _sample_by_hash(df: DataFrame, keys: Sequence[str], sample_size: int) -> DataFrame:
    """Sample the rows whose unique keys hash lowest, prefiltering to limit data transfer."""
    hash_fraction = pmod(xxhash64(*keys), lit(2**53)) / 2**53
    cutoff = (2 * sample_size + 100) / max(df.count(), 1)
    return materialize(
        df.filter(hash_fraction < cutoff)
        .orderBy(hash_fraction, *keys)
        .limit(sample_size)
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    label = F.max(col("toxic").cast("double")).alias("label")
    return valid_df.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(label)


def _build_training_examples(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return ``text``, ``label`` and ``weight`` for sampled keys. Duplicates split the weight."""
    joined_df = (
        select_id_and_text(docs)
        .select(*row_key(), "text")
        .join(broadcast(sample_df), list(ROW_KEY))
    )
    return joined_df.select(
        "text", "label", (col("weight") / col("repeats")).alias("weight")
    )


def _fit_label_model(
    votes_df: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> LabelModel:
    vote_patterns = votes_df.groupBy("votes", "label").agg(F.sum("weight")).toArrow()
    votes, labels, counts = (column.to_numpy() for column in vote_patterns.columns)
    classes = np.array([lf.toxic for lf in labeling_functions])
    return LabelModel.fit(
        unpack_votes(votes, len(labeling_functions)), counts, labels, classes
    )


def _sample_posterior_labels(
    votes_df: DataFrame, model: LabelModel, sample_size: int
) -> DataFrame:
    """Sample row keys with their known label, falling back to the posterior of class 1."""

    @arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(
            model.posterior(unpack_votes(votes.to_numpy(), len(model.parents)))
        )

    label = coalesce("label", posterior("votes")).alias("label")
    return materialize(
        _sample_by_hash(votes_df, ROW_KEY, sample_size).select(
            *ROW_KEY, "repeats", "weight", label
        )
    )


def _fit_classifier(
    examples: DataFrame,
    total_weight: float,
    toxic_rate: float,
    settings: ToxicitySettings,
) -> tuple[dict[str, float], float]:
    """Fit term weights and an intercept. ``toxic_rate`` is a fraction of ``total_weight``."""
    toxic_rate = min(max(toxic_rate, 1e-4), 1 - 1e-4)
    n = col("n")
    z_score = F.round(
        (col("label") - n * toxic_rate) / sqrt(n * toxic_rate * (1 - toxic_rate)), 6
    )
    significant_df = count_terms(examples).filter(
        (n > 2) & (z_score >= _MIN_DEVIATIONS)
    )
    z_scores = dict(sorted(significant_df.select("term", z_score).collect()))
    if not z_scores:
        return {}, math.log(toxic_rate / (1 - toxic_rate))
    # Scale features by z-score so that well-supported terms are penalised less than spurious ones.
    terms = list(z_scores)
    scales = np.array(list(z_scores.values())) / max(z_scores.values())
    # Expand each soft label into one row per class, weighted by the class probability.
    class_weights = [
        F.sum(col("weight") * prob) for prob in (1 - col("label"), col("label"))
    ]
    weighted_df = (
        encode_terms(examples, terms, _SATURATION)
        .groupBy(col("terms").cast("array<string>").alias("terms"))
        .agg(array(*class_weights).alias("weights"))
        .select("terms", posexplode("weights").alias("label", "weight"))
    )
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    train_df = materialize(weighted_df).coalesce(
        min(parallelism, math.ceil(total_weight / 20_000))
    )
    vocabulary = [str(index) for index in range(len(terms))]
    vectors_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "present"
    ).transform(train_df)
    scaler = ElementwiseProduct(
        scalingVec=scales, inputCol="present", outputCol="features"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=settings.ridge / total_weight,
        maxIter=settings.iterations,
        standardization=False,
    ).fit(scaler.transform(vectors_df))
    return (
        dict(zip(terms, (model.coefficients.toArray() * scales).tolist())),
        model.intercept,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with the labeling functions and label model used to train it."""

    weights: dict[str, float]
    intercept: float
    voters: Sequence[LabelingFunction]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on documents, with ``labels`` (``doc_id``, ``toxic``) for any subset of them.

        Labels with a null id, or a value other than 0 and 1, are ignored; conflicting labels
        resolve to 1. Null texts are treated as empty. Texts are deduplicated regardless of id, and
        near-duplicates share about one text's weight. If no term separates the classes, as with an
        empty table, every text is scored at the base rate of toxicity.
        """
        texts_df = deduplicate_texts(docs, _clean_labels(labels))
        keys = list(ROW_KEY)
        labelled_df = _sample_by_hash(
            texts_df.filter(col("label").isNotNull()), keys, settings.max_labelled
        )
        labeling_functions = [
            *settings.voters,
            *mine_labeling_functions(_build_training_examples(docs, labelled_df)),
        ]
        votes_df = (
            apply_labeling_functions(docs, labeling_functions)
            .groupBy(*keys)
            .agg(F.max("votes").alias("votes"))
        )
        gold_labels_df = broadcast(labelled_df.select(*keys, "label"))
        joined_df = materialize(
            votes_df.join(texts_df.drop("label"), keys).join(
                gold_labels_df, keys, "left"
            )
        )
        label_model = _fit_label_model(joined_df, labeling_functions)
        sample_df = _sample_posterior_labels(
            joined_df, label_model, settings.max_examples
        )
        total_weight, toxic_weight = sample_df.agg(
            F.sum("weight"), F.sum(col("weight") * col("label"))
        ).first()
        examples = _build_training_examples(docs, sample_df)
        toxic_rate = toxic_weight / total_weight if total_weight else 0.0
        return cls(
            *_fit_classifier(examples, total_weight or 0.0, toxic_rate, settings),
            labeling_functions,
            label_model,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

        Scores depend only on the text. Null and empty texts are scored from the intercept alone.
        """
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        intercept = self.intercept

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                text_indices, term_indices, _ = find_term_indices(
                    chunk["text"], terms, _SATURATION
                )
                log_odds = intercept + np.bincount(
                    text_indices, weights[term_indices], minlength=len(chunk)
                )
                score = np.exp(-np.logaddexp(0, -log_odds))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": score})

        return select_id_and_text(docs).mapInArrow(
            score_batches, "doc_id long, score double"
        )
