"""Client segmentation by hourly activity profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcast.functions.times import utc_hour
from nearcast.models.clustering import best_kmeans
from nearcast.scratch import materialize

_HOURS = range(24)


def build_hourly_profiles(fixes: DataFrame, min_fixes: int = 20) -> DataFrame:
    """Build a `profile` for each client with at least `min_fixes` fixes: the fraction of them in each UTC hour."""
    hourly_counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in _HOURS])
    return (
        fixes.select("client_id", utc_hour("ping_time").alias("hour"))
        .groupBy("client_id")
        .agg(F.count("*").alias("fixes"), hourly_counts.alias("profile"))
        .where(F.col("fixes") >= min_fixes)
        .withColumn(
            "profile", F.transform("profile", lambda count: count / F.col("fixes"))
        )
    )


def segment_clients(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster the profiles with k-means and add the 0-based cluster id as `segment`."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = best_kmeans(
        KMeans(k=num_segments, predictionCol="segment", tol=1e-3), features
    )
    return model.transform(features).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and mean profile."""
    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS])
    return segmented.groupBy("segment").agg(
        F.count("*").alias("clients"), mean_profile.alias("mean_profile")
    )
