"""DuckDB SQL equivalents of the queries in :mod:`tripcast.plans.training`."""

from tripcast.plans.inputs_sql import HOLDOUT_FOLD

TRAIN_VALID_SPLIT = f"SELECT id, {HOLDOUT_FOLD} AS fold FROM trips_train"
