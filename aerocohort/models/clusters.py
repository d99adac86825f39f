"""K-means clustering of low-dimensional numeric profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit

from aerocohort.concurrency import parallel_map

# K-means can converge around a few outliers, so run it with this many seeds and keep the best fit.
RESTARTS = 4
MAX_ITERATIONS = 100


def cluster_profiles(df: DataFrame, num_dims: int, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` and the ``distance`` from ``profile`` to its centroid.

    ``df`` must be materialised.
    """
    features_df = df.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=1e-6,
            predictionCol="cluster_id",
        ).fit(features_df)

    if df.select("profile").distinct().limit(2).count() < 2:
        clustered_df = df.withColumn("cluster_id", lit(0))
    else:
        models = parallel_map(df.sparkSession, fit_kmeans, range(RESTARTS))
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
        clustered_df = best_model.transform(features_df).drop("features")
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        array(*(expr(f"avg(profile[{i}])") for i in range(num_dims))).alias("centre")
    )
    squared_distance = " + ".join(
        f"pow(profile[{i}] - centre[{i}], 2)" for i in range(num_dims)
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return (
        clustered_df.join(broadcast(centroids_df), "cluster_id")
        .withColumn("distance", expr(f"sqrt({squared_distance})"))
        .drop("centre")
    )
