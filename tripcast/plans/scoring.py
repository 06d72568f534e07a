"""Scoring and evaluation queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor

from tripcast.functions.geo import grid_cell
from tripcast.functions.temporal import week_start
from tripcast.jobs import submission
from tripcast.jobs.examination import (
    SPOT_CHECK_COLUMNS,
    draw_spot_checks,
    featured_trips,
)
from tripcast.jobs.serving import run_scoring_job
from tripcast.models import evaluation
from tripcast.models.blending import fit_blend
from tripcast.models.bundle import TripModel, resolve_current_model_dir
from tripcast.operators.profiles import compute_histogram
from tripcast.operators.ranking import is_lowest
from tripcast.operators.trips import filter_labelled
from tripcast.plans import inputs
from tripcast.schemas import BASE_FEATURES, DOUBLE, STRING, struct_of
from tripcast.sources import requests
from tripcast.sources.tables import read_table, create_small_dataframe
from tripcast.sources.workspace import materialize, new_scratch_path

_BLEND_TERMS = struct_of(term=STRING, weight=DOUBLE, blend_rmsle=DOUBLE)


def _load_labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(inputs.load_served_model_and_trips(spark, data_dir)[1])


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and failing fields of each request."""
    validated = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return validated.select("request_id", "status", "failing_fields").dropDuplicates(
        ["request_id"]
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all logged requests with the served model, quarantining those that fail validation."""
    request_log = read_table(spark, data_dir, "score_requests")
    model = TripModel.load(spark, data_dir)
    return run_scoring_job(
        request_log, model.trees, new_scratch_path(spark, "scoring")
    ).drop("received_at")


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the served model's predictions for all unlabelled trips, and read them back."""
    return submission.run_prediction_job(
        spark, data_dir, data_dir, new_scratch_path(spark, "submit")
    )


def spot_check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual minutes for a random sample of ten labelled trips."""
    model = TripModel.load(spark, data_dir)
    sampled = featured_trips(spark, data_dir, model, "train", draw_spot_checks)
    scored = evaluation.with_predicted_and_actual(sampled, model.trees)
    return scored.select(*SPOT_CHECK_COLUMNS)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's prediction and the actual duration for each labelled trip."""
    model, trips = inputs.load_served_model_and_trips(spark, data_dir)
    return evaluation.with_predicted_and_actual(trips, model).select(
        "id",
        "log_prediction",
        "log_actual",
        "predicted_seconds",
        "actual_seconds",
        "predicted_minutes",
        "actual_minutes",
    )


def prediction_truth_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled trips in 0.1-wide bins of log prediction and label.

    The resulting 2D histogram is a scalable alternative to a scatter plot.
    """
    model, trips = inputs.load_served_model_and_trips(spark, data_dir)
    prediction = model.log_prediction()
    bins = {
        "prediction_bin": grid_cell(prediction, 1),
        "actual_bin": grid_cell(col("label"), 1),
    }
    return (
        filter_labelled(trips)
        .withColumns(bins)
        .groupBy(*bins)
        .agg(count("*").alias("trips"))
    )


def served_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's error by week, weekday, hour, vendor and distance."""
    segments = {
        "week": week_start(col("pickup_datetime")),
        "weekday": col("pickup_weekday"),
        "hour": col("pickup_hour"),
        "vendor": col("vendor_id"),
        "whole_km": floor("distance_haversine"),
    }
    model, trips = inputs.load_served_model_and_trips(spark, data_dir)
    return evaluation.errors_by_segment(filter_labelled(trips), model, segments)


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the served model's log predictions for each split.

    The train and test distributions should be similar.
    """
    model, trips = inputs.load_served_model_and_trips(spark, data_dir, split=None)
    # Materialize because the histogram takes two passes: one for the range, one for the bin counts.
    scored = materialize(trips.select("split", model.log_prediction().alias("value")))
    renames = {"group_rows": "split_rows", "group_mean": "split_mean"}
    return compute_histogram(scored, "value", by=["split"]).withColumnsRenamed(renames)


def saved_model_rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's RMSLE and bias on the labelled trips."""
    models = inputs.load_models(spark, data_dir)
    return evaluation.model_errors(_load_labelled_trips(spark, data_dir), models)


def saved_model_round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's RMSE per boosting round and flag its best round."""
    models = inputs.load_models(spark, data_dir)
    errors = evaluation.errors_by_tree(
        _load_labelled_trips(spark, data_dir), models
    ).drop("fold")
    return errors.withColumn(
        "is_best", is_lowest("rmse", "tree_no", within=["model_name"])
    )


def submission_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the saved models' predictions on the unlabelled trips."""
    _, trips = inputs.load_served_model_and_trips(spark, data_dir, "test")
    return evaluation.model_agreement(trips, inputs.load_models(spark, data_dir))


def split_count_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 25 features by split count for each saved model."""
    nodes = read_table(spark, resolve_current_model_dir(spark, data_dir), "model_nodes")
    return evaluation.split_counts(nodes, BASE_FEATURES)


def blend_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of the saved models on labelled trips and return its weights and intercept."""
    models = inputs.load_models(spark, data_dir)
    blend = fit_blend(
        *evaluation.predict_with_models(_load_labelled_trips(spark, data_dir), models)
    )
    terms = [*blend.weights.items(), ("(intercept)", blend.intercept)] if blend else []
    return create_small_dataframe(
        spark, [(*term, blend.rmse) for term in terms], _BLEND_TERMS
    )
