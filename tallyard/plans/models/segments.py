"""K-means client segmentation by car count, visit count and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.workspace import materialize

FEATURES = ("car_count", "visit_count", "spend")

_MAX_ITERATIONS = 100
# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 0.005
_NUM_INITIALIZATIONS = 5


def segment_clients(client_spend: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign a ``segment`` to each client with tasks, numbered in ascending order of spend.

    ``client_spend`` comes from ``analytics.revenue.client_spend``. The features are heavy-tailed,
    so they are log1p-transformed and standardized before clustering.
    """
    clients = materialize(
        client_spend.filter("task_count > 0").select("passport", *FEATURES)
    )
    # Aggregate clients with identical features into one weighted point.
    points = materialize(clients.groupBy(*FEATURES).count())
    point_count = points.count()
    if point_count < 2:
        return clients.withColumn("segment", F.lit(0))
    log_features = [F.log1p(name) for name in FEATURES]
    moments = clients.select(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    scaled = (
        (x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(log_features, moments)
    )
    features = array_to_vector(F.array(*scaled))
    weighted_points = points.withColumn("features", features)
    num_clusters = min(num_segments, point_count)
    for seed in range(_NUM_INITIALIZATIONS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="count",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    predictions = model.transform(clients.withColumn("features", features))
    return predictions.select(*clients.columns, segment.alias("segment"))
