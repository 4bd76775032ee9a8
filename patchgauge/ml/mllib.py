"""MLlib tree helpers for the studies and challenger models, which only need shallow trees."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchgauge.ml.examples import feature_array
from patchgauge.ml.forest import TOO_FEW_EXAMPLES_MESSAGE
from patchgauge.ml.splits import LEAF
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.ml.trees import NODE_FIELDS
from patchgauge.schema import FEATURES

# Studies that do not produce the production model use this smaller forest, which has similar accuracy.
STUDY_FOREST_SETTINGS = TreeSettings(trees=20, max_depth=8)
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 250_000


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    return array_to_vector(feature_array(features)).alias("features")


def partition_count(
    row_count: int, rows_per_partition: int = ROWS_PER_PARTITION
) -> int:
    """Return the number of partitions for a fit on ``row_count`` examples, which also caps the cores it can use."""
    return max(MIN_PARTITIONS, math.ceil(row_count / rows_per_partition))


def repartition_deterministically(
    examples: DataFrame, row_count: int, rows_per_partition: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Partition and sort by ``example_id`` for reproducibility, since MLlib samples by partition and row position."""
    return examples.repartition(
        partition_count(row_count, rows_per_partition), "example_id"
    ).sortWithinPartitions("example_id")


class StudyForest:
    """An MLlib random forest, fitted on materialized examples, that considers all features at each split."""

    def __init__(
        self,
        train_df: DataFrame,
        settings: TreeSettings = STUDY_FOREST_SETTINGS,
        features: Sequence[str] = FEATURES,
    ):
        row_count, self._lowest, self._highest = train_df.selectExpr(
            "count(*)", "min(label)", "max(label)"
        ).first()
        if row_count == 0:
            raise ValueError(TOO_FEW_EXAMPLES_MESSAGE)
        forest = RandomForestRegressor(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            featureSubsetStrategy="all",
        )
        self.features = list(features)
        forest.setBootstrap(settings.bootstrap).setCacheNodeIds(True)
        self._model = forest.fit(
            repartition_deterministically(train_df, row_count).select(
                feature_vector(features), "label"
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, clipped to the range of the training labels."""
        scored_df = self._model.transform(
            df.select("*", feature_vector(self.features))
        ).drop("features")
        clipped_prediction = F.least(
            F.greatest("prediction", F.lit(self._lowest)), F.lit(self._highest)
        )
        return scored_df.withColumn("prediction", clipped_prediction)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's reduction in squared error, averaged over the trees."""
        return dict(
            zip(
                self.features,
                self._model.featureImportances.toArray().tolist(),
                strict=True,
            )
        )


def tree_to_row(tree_id: int, tree: DecisionTreeRegressionModel) -> dict:
    """Convert a fitted tree to a ``TREES_ARROW_SCHEMA`` row, so it can be saved and applied like any other model."""
    nodes = []
    stack = [(1, tree._java_obj.rootNode())]
    while stack:
        node_id, node = stack.pop()
        if node.subtreeDepth() == 0:
            nodes.append((node_id, LEAF, 0.0, node.prediction(), 0.0))
        else:
            split = node.split()
            gain = node.gain() * node.impurityStats().count()
            nodes.append(
                (
                    node_id,
                    split.featureIndex(),
                    split.threshold(),
                    node.prediction(),
                    gain,
                )
            )
            stack += [
                (2 * node_id, node.leftChild()),
                (2 * node_id + 1, node.rightChild()),
            ]
    return {
        "tree": tree_id,
        **dict(zip(NODE_FIELDS, zip(*nodes, strict=True), strict=True)),
    }
