"""Storage and scoring of tree ensembles represented as node tables.

At each split, a row goes to ``yes_id`` if its feature is strictly below ``threshold``, to
``missing_id`` if it is null, and to ``no_id`` otherwise. Its log prediction is the sum of the leaf
values it reaches.

Trees are traversed with NumPy over Arrow batches. As SQL expressions, even 40 small trees exceed
the JVM's method size limit for compilation.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from tripcast.functions.values import as_double
from tripcast.schemas import MODEL_NODES
from tripcast.sources import storage
from tripcast.sources.tables import read_raw
from tripcast.sources.workspace import materialize

SERVING_MODEL_NAME = "served"

# Models are sent to every task, at about 100 bytes per node.
MAX_NODES = 10_000_000


class TreeEnsemble:
    """A tree ensemble. Its size depends on tree count and depth, not on data volume."""

    def __init__(self, nodes: pd.DataFrame):
        if len(nodes) > MAX_NODES:
            raise ValueError(
                f"more than {MAX_NODES} tree nodes; use fewer or shallower trees"
            )
        self.nodes = nodes.sort_values(
            ["tree_no", "node_depth", "node_id"], ignore_index=True
        )
        self.tree_numbers = self.nodes["tree_no"].unique()
        self.split_counts = (
            self.nodes["feature"][~self.nodes["is_leaf"]].value_counts().to_dict()
        )
        self.features = sorted(self.split_counts)

    def up_to(self, tree_no: int) -> "TreeEnsemble":
        """Return the ensemble truncated after the given tree."""
        return TreeEnsemble(self.nodes[self.nodes["tree_no"] <= tree_no])

    def to_table(
        self, spark: SparkSession, name: str = SERVING_MODEL_NAME
    ) -> DataFrame:
        nodes = self.nodes.assign(model_name=name)[MODEL_NODES.names]
        return spark.createDataFrame(pa.Table.from_pandas(nodes), MODEL_NODES)

    def save(
        self, spark: SparkSession, model_dir: str, name: str = SERVING_MODEL_NAME
    ) -> None:
        """Overwrite the directory's ``model_nodes`` table, which :func:`load_model` reads."""
        materialize(
            self.to_table(spark, name), storage.join(model_dir, "model_nodes.parquet")
        )

    def walker(self) -> Callable[[Sequence[pa.Array]], Iterator[np.ndarray]]:
        """Return a function that yields each tree's leaf values for a batch of ``features``.

        It closes over plain arrays only, so executors do not need this package.
        """
        nodes = self.nodes
        get_node_indices = pd.Index(nodes["node_id"]).get_indexer
        children = np.stack(
            [get_node_indices(nodes[n]) for n in ("missing_id", "yes_id", "no_id")],
            axis=1,
        )
        leaves = np.flatnonzero(nodes["is_leaf"])
        children[leaves] = leaves[:, None]
        feature_index = (
            pd.Index(self.features).get_indexer(nodes["feature"]).clip(min=0)
        )
        # Each node has three slots, so its base slot plus the branch index looks up the next node.
        next_slot = 3 * children.ravel()
        feature_index, threshold, leaf_value = (
            np.repeat(np.asarray(values), 3)
            for values in (feature_index, nodes["threshold"], nodes["leaf_value"])
        )
        roots = np.flatnonzero(nodes["node_depth"] == 0)
        depths = nodes.groupby("tree_no")["node_depth"].max().to_numpy()

        def traverse(inputs):
            values = np.concatenate(
                [array.to_numpy(zero_copy_only=False) for array in inputs]
            )
            row_indices = np.arange(len(inputs[0]))
            feature_offset = feature_index * len(row_indices)
            for root, depth in zip(roots, depths):
                slot = 3 * root
                for _ in range(depth):
                    value = values.take(feature_offset.take(slot) + row_indices)
                    split_threshold = threshold.take(slot)
                    # Nulls are converted to NaN, fail both comparisons and take branch 0.
                    branch = (value < split_threshold).view(np.int8) + 2 * (
                        value >= split_threshold
                    ).view(np.int8)
                    slot = next_slot.take(slot + branch)
                yield np.broadcast_to(leaf_value.take(slot), row_indices.shape)

        return traverse

    def log_prediction(self) -> Column:
        """Predict ``ln(seconds + 1)`` from feature columns resolved by name; never returns null."""
        traverse = self.walker()

        @arrow_udf("double")
        def sum_leaf_values(*inputs: pa.Array) -> pa.Array:
            return pa.array(sum(traverse(inputs)))

        # A model without splits still needs one input column to determine the row count.
        inputs = [as_double(name) for name in self.features] or [lit(0.0)]
        return sum_leaf_values(*inputs)


def log_prediction_by_model(
    model_index: Column, models: Sequence[TreeEnsemble]
) -> Column:
    """Compute each row's log prediction with the model at ``model_index``, in one pass."""
    features = sorted({name for model in models for name in model.features})
    walkers = [
        (model.walker(), [features.index(n) + 1 for n in model.features])
        for model in models
    ]

    @arrow_udf("double")
    def sum_selected_leaf_values(*inputs: pa.Array) -> pa.Array:
        model_indices = inputs[0].to_numpy()
        sums = np.zeros(len(inputs[0]))
        for index, (traverse, columns) in enumerate(walkers):
            row_indices = np.flatnonzero(model_indices == index)
            sums[row_indices] = sum(
                traverse(
                    [inputs[column].take(row_indices) for column in columns or [0]]
                )
            )
        return pa.array(sums)

    return sum_selected_leaf_values(model_index, *map(as_double, features))


def collect_models(nodes: DataFrame) -> dict[str, TreeEnsemble]:
    """Collect the models in a node table to the driver, ordered by name."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if table.num_rows > MAX_NODES:
        raise ValueError(
            f"more than {MAX_NODES} tree nodes; load fewer models at a time"
        )
    return {
        name: TreeEnsemble(group)
        for name, group in table.to_pandas().groupby("model_name")
    }


def load_model(
    spark: SparkSession, model_dir: str, name: str = SERVING_MODEL_NAME
) -> TreeEnsemble:
    """Load a model from a directory's ``model_nodes`` table, as written by the training job."""
    nodes = read_raw(spark, model_dir, "model_nodes")
    models = collect_models(nodes.where(col("model_name") == name))
    if name not in models:
        raise LookupError(f"{model_dir} holds no model named {name!r}")
    return models[name]
