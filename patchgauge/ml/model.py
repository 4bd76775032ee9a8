"""A fitted tree ensemble, stored as a table of trees that can be saved, loaded, queried and used for scoring."""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.ml.examples import model_inputs
from patchgauge.ml.splits import LEAF
from patchgauge.ml.trees import (
    NODE_FIELDS,
    TREES_SCHEMA,
    PackedTree,
    cut_trees,
    read_trees,
    write_pieces,
)
from patchgauge.session import core_count, get_cpu_bound_partition_count
from patchgauge.storage.batches import finished_batches, allocate_batch_folder
from patchgauge.storage.paths import create_text, qualify_path

NODES_PER_FILE = 1 << 21
# Rows a task scores per scan of the stored model, and rows per vectorized tree traversal.
ROWS_PER_READING = 1 << 19
ROWS_AT_ONCE = 1 << 13
# Caps the inputs and sums a task buffers per model scan at 32 MB, regardless of row width.
VALUES_PER_READING = 1 << 22
# At or above this many traversal steps per row, it is worth repartitioning the rows evenly across all cores first.
# Using more tasks than cores would only read the model more often.
MIN_STEPS_TO_DISTRIBUTE = 1000

TreeTraversal = Callable[[PackedTree, np.ndarray, np.ndarray], None]


class Predictor(Protocol):
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""


@dataclass(frozen=True)
class ModelInfo:
    """Model metadata. The prediction is ``offset + tree_weight * sum of leaf values``, clipped to ``bounds``."""

    features: list[str]
    trees: int
    max_depth: int
    seed: int
    train_rows: int
    mean_label: float
    offset: float
    tree_weight: float
    bounds: list[float] | None

    def as_json(self) -> str:
        return json.dumps(asdict(self))


class TreeModel:
    """A forest or boosted trees, stored in ``folder`` as one Parquet row per tree, each with a copy of ``info``."""

    def __init__(self, spark: SparkSession, folder: str, info: ModelInfo):
        self.spark = spark
        self.folder = folder
        self.info = info

    @classmethod
    def assemble(
        cls, fragments_df: DataFrame, info: ModelInfo, model_dir: str
    ) -> "TreeModel":
        """Merge the fragments of each tree and write the trees, in order, as the latest version in ``model_dir``.

        A version only becomes visible once it is complete, so a running job never sees its model change. A tree
        with no fragments, because its sample was empty, predicts the mean label.
        """
        spark = fragments_df.sparkSession
        num_trees = max(info.trees, 1)
        max_nodes = num_trees * min(2 * info.train_rows, 2 ** (info.max_depth + 1))
        num_files = min(
            num_trees,
            max(
                get_cpu_bound_partition_count(spark),
                math.ceil(max_nodes / NODES_PER_FILE),
            ),
        )
        tree_ids_df = spark.range(num_trees, numPartitions=1).selectExpr(
            "int(id) AS tree"
        )
        output_df = fragments_df.unionByName(tree_ids_df, allowMissingColumns=True)
        output_df = output_df.withColumn(
            "file", F.expr(f"int(tree * {num_files}L DIV {num_trees})")
        ).repartitionById(num_files, "file")
        folder = allocate_batch_folder(spark, model_dir)
        write_partition = partial(
            write_pieces, qualify_path(spark, folder), info.mean_label, info.as_json()
        )
        output_df.drop("file").sortWithinPartitions("tree").mapInArrow(
            write_partition, "file string"
        ).collect()
        create_text(spark, f"{folder}/_SUCCESS", "")
        return cls(spark, folder, info)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> "TreeModel":
        """Load a complete version from ``model_dir``, by default the latest."""
        versions = [
            batch_id
            for batch_id in finished_batches(spark, model_dir)
            if version in (None, batch_id)
        ]
        if not versions:
            raise FileNotFoundError(f"no such saved model in {model_dir}")
        folder = f"{model_dir}/batch={versions[-1]}"
        (info_json,) = spark.read.schema("info string").parquet(folder).first()
        return cls(spark, folder, ModelInfo(**json.loads(info_json)))

    def save(self, model_dir: str) -> "TreeModel":
        """Save a copy as the latest version in ``model_dir``, and return it."""
        truncated_df = self._trees.mapInArrow(
            partial(cut_trees, max_depth=self.info.max_depth), TREES_SCHEMA
        )
        return self.assemble(truncated_df, self.info, model_dir)

    @property
    def _trees(self) -> DataFrame:
        return (
            self.spark.read.schema(TREES_SCHEMA)
            .parquet(self.folder)
            .filter(F.col("tree") < self.info.trees)
        )

    @property
    def nodes(self) -> DataFrame:
        """One row per node, with the columns ``tree`` and ``NODE_FIELDS``."""
        nodes_df = self._trees.select("tree", F.inline(F.arrays_zip(*NODE_FIELDS)))
        at_max_depth = F.col("node") >= 2**self.info.max_depth
        leaf_fields = {
            "feature": F.lit(LEAF).cast("smallint"),
            "threshold": F.lit(0.0),
            "gain": F.lit(0.0),
        }
        truncated_df = nodes_df.filter(F.col("node") < 2 ** (self.info.max_depth + 1))
        return truncated_df.withColumns(
            {
                name: F.when(at_max_depth, value).otherwise(F.col(name))
                for name, value in leaf_fields.items()
            }
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total reduction in squared error, or all zeros if no tree has a split."""
        gains = dict(
            self.nodes.filter(F.col("feature") != LEAF)
            .groupBy("feature")
            .sum("gain")
            .collect()
        )
        total_gain = sum(gains.values()) or 1.0
        return {
            name: gains.get(index, 0.0) / total_gain
            for index, name in enumerate(self.info.features)
        }

    def smaller_forest(self, trees: int, max_depth: int) -> "TreeModel":
        """Return the first ``trees`` trees of a forest, truncated to ``max_depth``.

        Each tree depends only on the seed and its id, and no level depends on deeper ones, so the result is
        identical to a forest fitted with the smaller settings.
        """
        if trees > self.info.trees or max_depth > self.info.max_depth:
            raise ValueError(
                f"the forest has only {self.info.trees} trees of depth {self.info.max_depth}"
            )
        info = replace(
            self.info, trees=trees, max_depth=max_depth, tree_weight=1 / trees
        )
        return TreeModel(self.spark, self.folder, info)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Features are matched by name; nulls count as 0 and a missing column raises."""
        prediction = self.info.offset + self.info.tree_weight * F.col("sums")[0]
        if self.info.bounds:
            prediction = F.least(
                F.greatest(prediction, F.lit(self.info.bounds[0])),
                F.lit(self.info.bounds[1]),
            )
        return (
            self._sum_over_trees(rows, PackedTree.add_leaves, 1)
            .withColumn("prediction", prediction)
            .drop("sums")
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add ``base_value`` and per-feature ``contributions``, which together sum to the prediction.

        Each split on a row's decision path changes its expected label. That change is attributed to the
        split's feature.
        """
        num_features = len(self.info.features)
        columns = {
            "base_value": self.info.offset
            + self.info.tree_weight * F.col("sums")[num_features],
            "contributions": F.transform(
                F.slice("sums", 1, num_features),
                lambda total: self.info.tree_weight * total,
            ),
        }
        return (
            self._sum_over_trees(rows, PackedTree.add_contributions, num_features + 1)
            .withColumns(columns)
            .drop("sums")
        )

    def _sum_over_trees(
        self, rows: DataFrame, traverse: TreeTraversal, num_outputs: int
    ) -> DataFrame:
        """Add a ``sums`` column in one pass. Tasks deduplicate buffered rows and read the stored trees one at a time."""
        inputs = model_inputs(rows, self.info.features)
        folder = qualify_path(self.spark, self.folder)
        info = self.info
        max_buffered_rows = min(
            ROWS_PER_READING, VALUES_PER_READING // (len(info.features) + num_outputs)
        )

        def score_buffer(buffer: list[pa.Array]) -> Iterator[pa.Array]:
            features, inverse_indices = arrays.deduplicate_rows(
                np.concatenate([arrays.to_matrix(batch) for batch in buffer])
            )
            buffer.clear()
            sums = np.zeros((len(features), num_outputs))
            for full_tree in read_trees(folder, info.trees):
                tree = full_tree._replace(depth=min(full_tree.depth, info.max_depth))
                for start in range(0, len(features), ROWS_AT_ONCE):
                    traverse(
                        tree,
                        features[start : start + ROWS_AT_ONCE],
                        sums[start : start + ROWS_AT_ONCE],
                    )
            for start in range(0, len(inverse_indices), ROWS_AT_ONCE):
                yield arrays.to_list_array(
                    sums[inverse_indices[start : start + ROWS_AT_ONCE]]
                )

        @F.arrow_udf("array<double>")
        def walk_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for buffer in arrays.batch_by_size(filter(len, batches), max_buffered_rows):
                yield from score_buffer(buffer)

        if info.trees * info.max_depth >= MIN_STEPS_TO_DISTRIBUTE:
            rows = rows.repartition(core_count(rows.sparkSession))
        return rows.withColumn("sums", walk_trees(inputs))
