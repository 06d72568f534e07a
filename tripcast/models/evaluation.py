"""Model evaluation and comparison. Errors are in log space, against the ``label`` column."""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
)

from tripcast.functions.target import duration_seconds, log_duration, root_mean_square
from tripcast.functions.temporal import MINUTE
from tripcast.functions.values import as_double
from tripcast.models.ensemble import TreeEnsemble
from tripcast.operators.ranking import with_place
from tripcast.operators.reports import unpivot_summary
from tripcast.schemas import BIGINT, DOUBLE, STRING, struct_of
from tripcast.sources.tables import create_small_dataframe

Models = Mapping[str, TreeEnsemble]

_PARTIAL_SUMS_SCHEMA = struct_of(
    model_name=STRING, fold=STRING, rows=BIGINT, tree_no=BIGINT, squares=DOUBLE
)
_AGREEMENT_SCHEMA = struct_of(
    model_a=STRING,
    model_b=STRING,
    trips=BIGINT,
    correlation=DOUBLE,
    rms_difference=DOUBLE,
)


def predict_with_models(
    df: DataFrame, models: Models
) -> tuple[DataFrame, dict[str, Column]]:
    """Score with all models in one pass. Return the result and each model's prediction column."""
    output_cols = {name: f"_prediction_{index}" for index, name in enumerate(models)}
    scored_df = df.withColumns(
        {output_cols[name]: models[name].log_prediction() for name in models}
    )
    return scored_df, {name: col(column) for name, column in output_cols.items()}


def with_predicted_and_actual(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add the predicted and actual durations in log space, seconds and minutes."""
    predicted = duration_seconds(col("log_prediction"))
    actual = col("trip_duration")
    return df.withColumn("log_prediction", model.log_prediction()).withColumns(
        {
            "log_actual": log_duration(actual),
            "predicted_seconds": predicted,
            "actual_seconds": actual,
            "predicted_minutes": predicted / MINUTE,
            "actual_minutes": actual / MINUTE,
        }
    )


def model_errors(df: DataFrame, models: Models) -> DataFrame:
    """Compute each model's ``rmsle`` and ``mean_error``, plus the error of a constant baseline."""
    scored_df, predictions = predict_with_models(df, models)
    label = col("label")
    errors = [
        struct(
            lit(name).alias("model_name"),
            count("*").alias("trips"),
            root_mean_square(prediction - label).alias("rmsle"),
            avg(prediction - label).alias("mean_error"),
            stddev_pop(label).alias("constant_rmsle"),
        )
        for name, prediction in predictions.items()
    ]
    summary_df = scored_df.agg(array(*errors).alias("errors"))
    return summary_df.select(inline("errors")).filter(col("trips") > 0)


def errors_by_segment(
    df: DataFrame, model: TreeEnsemble, segments: Mapping[str, Column]
) -> DataFrame:
    """Compute ``rmsle`` and ``mean_error`` per value of each segment column, including null."""
    error = (model.log_prediction() - col("label")).alias("error")
    return (
        df.select(
            error,
            *[value.cast("string").alias(name) for name, value in segments.items()],
        )
        .unpivot("error", None, "segment", "segment_value")
        .groupBy("segment", "segment_value")
        .agg(
            count("*").alias("trips"),
            root_mean_square(col("error")).alias("rmsle"),
            avg("error").alias("mean_error"),
        )
    )


def errors_by_tree(
    df: DataFrame, models: Models, fold_col: str | None = None
) -> DataFrame:
    """Compute each model's ``rmse`` after each tree, optionally grouped by ``fold_col``.

    All trees are evaluated in one pass, with each task keeping only its sums of squared errors.
    """
    # A model without splits still needs one input column to determine the row count.
    walkers = [
        (name, model.tree_numbers, model.features or ["label"], model.walker())
        for name, model in models.items()
    ]
    input_cols = sorted(
        {"label", *(name for model in models.values() for name in model.features)}
    )

    def sum_squared_errors(batches):
        sums, counts = {}, {}
        for batch in batches:
            encoded_folds = batch["fold"].dictionary_encode()
            fold_names = encoded_folds.dictionary.to_pylist()
            fold_indices = encoded_folds.indices.to_numpy()
            for fold, row_count in zip(fold_names, np.bincount(fold_indices)):
                counts[fold] = counts.get(fold, 0) + row_count
            for name, _, columns, traverse in walkers:
                error = -batch["label"].to_numpy()
                sse_by_tree = []
                for leaf_values in traverse([batch[column] for column in columns]):
                    error += leaf_values
                    sse_by_tree.append(np.bincount(fold_indices, error * error))
                for fold, sse in zip(fold_names, np.transpose(sse_by_tree)):
                    sums[name, fold] = sums.get((name, fold), 0) + sse
        for (name, trees, _, _), fold in itertools.product(walkers, counts):
            constant_cols = [
                [value] * len(trees) for value in (name, fold, counts[fold])
            ]
            yield pa.record_batch(
                [*constant_cols, trees, sums[name, fold]], _PARTIAL_SUMS_SCHEMA.names
            )

    fold = col(fold_col).cast("string") if fold_col else lit("all")
    input_df = df.select(fold, *map(as_double, input_cols)).toDF("fold", *input_cols)
    partial_sums_df = input_df.mapInArrow(sum_squared_errors, _PARTIAL_SUMS_SCHEMA)
    return partial_sums_df.groupBy("model_name", "fold", "tree_no").agg(
        sqrt(F.sum("squares") / F.sum("rows")).alias("rmse")
    )


def model_agreement(df: DataFrame, models: Models) -> DataFrame:
    """Compute the correlation and RMS difference of predictions for each pair of models."""
    if len(models) < 2:
        return create_small_dataframe(df.sparkSession, [], _AGREEMENT_SCHEMA)
    scored_df, predictions = predict_with_models(df, models)
    pairs = []
    for name_a, name_b in itertools.combinations(sorted(models), 2):
        a, b = predictions[name_a], predictions[name_b]
        correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        fields = (
            lit(name_a),
            lit(name_b),
            count("*"),
            correlation,
            root_mean_square(a - b),
        )
        pairs.append(struct(*fields).cast(_AGREEMENT_SCHEMA))
    summary_df = scored_df.agg(array(*pairs).alias("pairs"))
    return summary_df.select(inline("pairs")).filter(col("trips") > 0)


def split_counts(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the split count (``importance``) and rank (``place``) of each feature per model."""
    counts_df = nodes.groupBy("model_name").agg(
        *[count_if(~col("is_leaf") & (col("feature") == n)).alias(n) for n in features]
    )
    row_specs = [
        {"model_name": col("model_name"), "feature": name, "importance": col(name)}
        for name in features
    ]
    return with_place(
        unpivot_summary(counts_df, row_specs), "importance", within=["model_name"]
    )
