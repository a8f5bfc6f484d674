"""Groups of partner-state segments whose players behave alike."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.lifetimes import SEGMENT
from churnlens.session import materialize

PROFILE = ["mean_deposit_log", "mean_handle_log", "mean_duration", "quick_churn_rate"]


def segment_profiles(features: DataFrame, lifetimes: DataFrame, segments: DataFrame) -> DataFrame:
    """n_accounts and the profile columns of each of ``segments`` that has accounts.

    An account belongs to the segment of its first month; null parts match nothing.
    """
    accounts = (features.select("account_id", *SEGMENT, "total_deposit_log", "total_handle_log")
                        .join(segments.select(*SEGMENT).distinct(), SEGMENT, "left_semi").join(lifetimes.select("account_id", "duration", "quick_churn"), "account_id"))
    means = [F.avg(c).alias(name) for c, name in zip(["total_deposit_log", "total_handle_log", "duration", "quick_churn"], PROFILE, strict=True)]
    return accounts.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n_accounts"), *means)


def cluster_segments(profiles: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """``profiles`` with cluster, one of at most ``k``, and cluster_accounts, the accounts of all its segments.

    Profile columns are scaled to the same spread, every segment counting once.  k-means
    then runs until its means stand still, so no segment is nearer to another cluster's
    mean than to its own, and equal profiles share a cluster.  One row for each segment is all
    that is clustered, so one partition is enough.
    """
    profiles = materialize(profiles.coalesce(1))
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": F.lit(0), "cluster_accounts": F.lit(0).cast("long")})
    steps = [VectorAssembler(inputCols=PROFILE, outputCol="profile"), StandardScaler(inputCol="profile", outputCol="scaled", withMean=True),
             KMeans(featuresCol="scaled", predictionCol="cluster", k=max(k, 2), seed=seed, maxIter=1000, tol=1e-9, solver="row")]
    found = Pipeline(stages=steps).fit(profiles).transform(profiles).select(*profiles.columns, "cluster")
    return found.join(found.groupBy("cluster").agg(F.sum("n_accounts").alias("cluster_accounts")), "cluster").select(*profiles.columns, "cluster", "cluster_accounts")
