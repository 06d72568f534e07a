"""Tests for fitting, exporting and blending trees on synthetic data with a known target function."""

import logging
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, expm1, floor, lit, rand, randn, when

from tests.compare import run_sql
from tripcast.models.evaluation import model_errors
from tripcast.plans import scoring
from tripcast.plans.inputs_sql import STATELESS_FEATURES_CTE, build_scored_cte

FEATURES = ["strong", "weak", "noise", "constant"]


@pytest.fixture(scope="module")
def trips(spark):
    """Generate trips whose log duration depends mainly on ``strong`` and slightly on ``weak``.

    Rows with a null ``strong`` have long durations.
    """
    df = spark.range(3000, numPartitions=2).select(
        col("id").cast("string"),
        when(rand(1) > 0.1, floor(rand(2) * 8)).alias("strong"),
        rand(3).alias("weak"),
        rand(4).alias("noise"),
        lit(1).alias("constant"),
    )
    label = 4 + coalesce("strong", lit(10)) * 0.3 + col("weak") + randn(5) * 0.2
    return df.withColumn("trip_duration", expm1(label).cast("long"))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_saved_model_blend_matches_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, rows = run_sql(
        f"""WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte("plain WHERE trip_duration >= 0", models="true")}
        SELECT [1] || list(log_prediction ORDER BY model_name), min(log_trip_duration)
        FROM scored GROUP BY row_no""",
        data_dir,
    )
    design_matrix, labels = map(np.array, zip(*rows))
    expected = design_matrix @ np.linalg.lstsq(design_matrix, labels)[0]
    blend = sorted(scoring.blend_saved_models(spark, data_dir).collect())
    assert np.allclose(design_matrix @ [row.weight for row in blend], expected)
    assert blend[0].blend_rmsle == pytest.approx(
        np.sqrt(np.mean((expected - labels) ** 2))
    )
