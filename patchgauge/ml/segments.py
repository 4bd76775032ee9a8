"""Segment accounts by patch health using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.ml.examples import SEED, feature_array
from patchgauge.schema import ACCOUNT_KEY
from patchgauge.storage.scratch import materialize

SEGMENT_FEATURES = (
    "stopped_instances_percentage",
    "offline_instances_percentage",
    "pending_reboot_percentage",
    "old_instance_percentage",
)
MAX_ITERATIONS = 500
MAX_INITIALIZATIONS = 10


def account_segments(
    features: DataFrame, num_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each account that has servers to its nearest centroid, returning ``point``, ``segment`` and ``centre``.

    Segments are numbered in ascending order of the sum of their centroid's percentages, so segment 1 is the healthiest.
    """
    accounts = features.filter("patch_group_instances > 0")
    points = materialize(
        accounts.select(*ACCOUNT_KEY, feature_array(SEGMENT_FEATURES).alias("point"))
    )
    centroids = _fit_centroids(
        materialize(points.groupBy("point").count()), num_segments, seed
    )
    centroids_col = F.lit(
        sorted(centroids, key=lambda centroid: (sum(centroid), centroid))
    ).cast("array<array<double>>")

    squared_distance = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in range(len(SEGMENT_FEATURES))
    )
    nearest = f"array_min(transform(centres, (centre, i) -> struct({squared_distance} AS distance, i + 1 AS segment)))"
    assigned = points.withColumn("centres", centroids_col).withColumn(
        "segment", F.expr(f"{nearest}.segment")
    )
    return assigned.selectExpr(
        *ACCOUNT_KEY, "point", "segment", "element_at(centres, segment) AS centre"
    )


def _fit_centroids(
    distinct_points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means, retrying until it converges with no empty clusters, and return the centroids.

    Duplicate points are very common, so the input is deduplicated and weighted by ``count``.
    """
    first_rows = distinct_points.take(num_segments + 1)
    if len(first_rows) <= num_segments:
        return [row.point for row in first_rows]
    vectors = distinct_points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(weightCol="count", k=num_segments, maxIter=MAX_ITERATIONS, tol=1e-3)
    for attempt in range(MAX_INITIALIZATIONS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(vectors)
        cluster_sizes = model.summary.clusterSizes
        if (
            model.summary.numIter < MAX_ITERATIONS
            and sum(size > 0 for size in cluster_sizes) == num_segments
        ):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means did not converge on {num_segments} segments in {MAX_INITIALIZATIONS} starts"
    )
