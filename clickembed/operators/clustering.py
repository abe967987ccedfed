"""Vector clustering with Spark ML's k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.functions.draws import DEFAULT_SEED
from clickembed.functions.vectors import squared_distance
from clickembed.operators.joins import lookup_join
from clickembed.sources.staging import stage


def cluster_vectors(
    df: DataFrame, vector_col: str, max_clusters: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's ``cluster`` and its squared ``distance`` to the cluster centroid.

    Centroids are recomputed after the final assignment, because the fitted ones lag it by one iteration.
    """
    staged = stage(df)
    if not staged.rows:
        return staged.frame.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    def with_features(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("features", array_to_vector(F.col(vector_col)))

    # The block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(k=max_clusters, solver="row", seed=seed, predictionCol="cluster")
    model = kmeans.fit(with_features(staged.spread()))
    assigned = model.transform(with_features(staged.frame))
    centroids = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    distance = squared_distance(F.col(vector_col), F.col("mean")).alias("distance")
    return lookup_join(assigned, stage(centroids), "cluster").select(
        *df.columns, "cluster", distance
    )
