"""Reference samples of segments as JSON objects of feature arrays, one folder for each segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import nonfinite_to_null
from churnlens.session import run_id

FEATURES = ["total_deposit_log", "total_handle_log", "abs_ngr_log"]
#: Accounts whose values stand in one JSON object, about.
OBJECT_ROWS = 100_000


def reference_places(configs: DataFrame) -> DataFrame:
    """(partner_id, state, place): the folder of each segment with a reference location, none for a blank one.

    The folder's name starts like the location.  A digest of location and segment keeps
    apart segments that share a location, and locations that differ in odd letters only.
    """
    name = F.left(F.regexp_replace("ref_bucket", "[^A-Za-z0-9.-]+", "_"), F.lit(80))
    digest = F.left(F.sha2(F.to_json(F.struct("ref_bucket", "partner_id", "state")), 256), F.lit(16))
    return (configs.where(F.col("ref_bucket").rlike(r"\S")).dropDuplicates(["partner_id", "state"])
                   .select("partner_id", "state", F.concat_ws("-", name, digest).alias("place")))


def write_reference_samples(features: DataFrame, configs: DataFrame, root: str, object_rows: int = OBJECT_ROWS) -> None:
    """Write the finite values of each configured segment's accounts as objects ``{feature: [values]}`` below ``root``.

    A large segment gets several objects.  Each run writes to a folder of its own and is
    named in ``root + '_runs'`` when it is complete; from then on readers see it instead of the one before.
    """
    spark, run = features.sparkSession, run_id()
    rows = features.join(reference_places(configs), ["partner_id", "state"]).select("place", "account_id", *(nonfinite_to_null(F.col(c).cast("double")).alias(c) for c in FEATURES))
    objects = rows.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / object_rows).alias("objects"))
    part = F.pmod(F.xxhash64("account_id"), "objects").alias("part")
    samples = rows.join(objects, "place").groupBy("place", part).agg(*(F.collect_list(c).alias(c) for c in FEATURES)).drop("part")
    samples.write.partitionBy("place").json(f"{root}/{run}")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").json(f"{root}_runs")


def read_reference_samples(spark: SparkSession, configs: DataFrame, root: str) -> DataFrame:
    """(partner_id, state, feature, value): one row for each value of the latest complete run."""
    run = spark.read.schema("run string").json(f"{root}_runs").agg(F.max("run")).first()[0]
    objects = spark.read.schema(", ".join([*(f"{c} array<double>" for c in FEATURES), "place string"])).json(f"{root}/{run}")
    arrays = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("values")) for c in FEATURES))
    return (objects.select("place", F.explode(arrays).alias("_a")).select("place", "_a.feature", F.explode("_a.values").alias("value"))
                   .join(reference_places(configs), "place").select("partner_id", "state", "feature", "value"))
