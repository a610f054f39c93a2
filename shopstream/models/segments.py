"""Shopper segmentation by view, cart, favorite and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, lit, log1p

from shopstream.analytics.shoppers import BEHAVIOR_COUNTS, behavior_counts
from shopstream.functions.filters import all_not_null
from shopstream.models.classifier import ROUNDING_DIGITS
from shopstream.plans.lineage import materialize

_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 250_000


def segment_shoppers(
    behavior: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each user's behavior counts and ``segment``, numbered from 0 (least active) upward.

    Runs k-means ``num_runs`` times on ``ln(1 + count)`` and keeps the lowest-cost model. Training
    uses distinct points weighted by user count, as there are far fewer points than users. A seed
    is only reproducible with the same partitioning, so the partition count depends solely on the
    number of points.
    """
    count_cols = list(BEHAVIOR_COUNTS)
    by_user = behavior.filter(all_not_null("user_id")).groupBy("user_id")
    users = materialize(by_user.agg(*behavior_counts(*count_cols)))
    features = [log1p(name) for name in count_cols]
    distinct_points = users.groupBy(*count_cols).count()
    if not (num_points := distinct_points.count()):
        return users.withColumn("segment", lit(0).cast("long"))
    num_partitions = max(num_points // _POINTS_PER_PARTITION, _MIN_PARTITIONS)
    training_df = materialize(
        distinct_points.repartition(num_partitions, *reversed(count_cols))
        .sortWithinPartitions(*count_cols)
        .select(array_to_vector(array(*features)).alias("features"), "count")
    )

    k_means = KMeans(k=num_segments, weightCol="count", maxIter=100, tol=5e-3)
    models = [k_means.setSeed(seed).fit(training_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 2))
    centers = [
        center.round(ROUNDING_DIGITS).tolist() for center in best_model.clusterCenters()
    ]
    return users.withColumn(
        "segment", _nearest_center(features, sorted(centers, key=sum))
    )


def _nearest_center(point: list[Column], centers: list[list[float]]) -> Column:
    distances = array(
        *[sum((x - c) ** 2 for x, c in zip(point, center)) for center in centers]
    )
    return array_position(distances, array_min(distances)) - 1
