"""Model ensembling: linear blends, out-of-fold predictions and stacking."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from tripcast.functions.hashing import assign_kfold
from tripcast.models.boosting import Recipe, TrainingSet
from tripcast.models.ensemble import TreeEnsemble, log_prediction_by_model
from tripcast.operators.trips import filter_labelled
from tripcast.session import map_concurrently
from tripcast.sources.workspace import materialize


@dataclass(frozen=True)
class Blend:
    """A linear blend: an intercept, one weight per model, and the training RMSE."""

    intercept: float
    weights: dict[str, float]
    rmse: float

    def apply(self, predictions: Mapping[str, Column]) -> Column:
        terms = (predictions[name] * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_blend(df: DataFrame, predictions: Mapping[str, Column]) -> Blend | None:
    """Fit a least-squares blend for ``label`` in one pass, or return None if ``df`` is empty.

    If predictions are collinear, the minimum-norm solution is used.
    """
    columns = [*predictions.values(), col("label")]
    count, means, covariances = df.agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(*[covar_pop(a, b) for a in columns for b in columns]),
    ).first()
    if not count:
        return None
    covariance = np.reshape(covariances, (len(columns), -1))
    weights = np.linalg.lstsq(covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-12)[0]
    residual_variance = covariance[-1, -1] - weights @ covariance[:-1, -1]
    return Blend(
        intercept=float(means[-1] - weights @ means[:-1]),
        weights=dict(zip(predictions, weights.tolist())),
        rmse=math.sqrt(max(residual_variance, 0)),
    )


@dataclass(frozen=True)
class CrossFit:
    """Labelled rows assigned to folds by id, with one model per recipe and held-out fold."""

    rows: DataFrame
    folds: int
    models: Mapping[str, Sequence[TreeEnsemble]]

    @classmethod
    def fit(
        cls,
        trips: DataFrame,
        recipes: Mapping[str, Recipe],
        folds: int = 5,
        seed: int = 42,
    ) -> "CrossFit":
        features = dict.fromkeys(
            name for recipe in recipes.values() for name in recipe.features
        )
        fold = assign_kfold(col("id"), folds, seed).alias("fold")
        labelled_df = materialize(
            filter_labelled(trips).select("id", "label", fold, *features)
        )
        training_set = TrainingSet.of(labelled_df, features, "fold")
        recipe_list = list(recipes.values())

        def fit_fold(held_out_fold: int) -> list[TreeEnsemble]:
            with training_set.filter(col("fold") != held_out_fold) as train_split:
                return train_split.fit_many(recipe_list)

        models_by_fold = map_concurrently(
            fit_fold, range(folds), training_set.concurrent_fits(recipe_list)
        )
        return cls(
            labelled_df, folds, dict(zip(recipes, map(list, zip(*models_by_fold))))
        )

    def out_of_fold(self) -> DataFrame:
        """Return each row with one out-of-fold log prediction per recipe."""
        predictions = [
            log_prediction_by_model(col("fold"), models).alias(name)
            for name, models in self.models.items()
        ]
        return self.rows.select("id", "label", "fold", *predictions)

    def with_predictions(self, df: DataFrame) -> DataFrame:
        """Add one log prediction per recipe to new rows, averaged over its fold models."""
        return df.withColumns(
            {
                name: sum(model.log_prediction() for model in models) / self.folds
                for name, models in self.models.items()
            }
        )
