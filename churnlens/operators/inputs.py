"""Checks of model inputs before accounts are scored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.lifetimes import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def require_inputs(features: DataFrame, numeric=tuple(NUMERIC_FEATURES), categorical=tuple(CATEGORICAL_FEATURES)) -> None:
    """Raise ``ValueError`` if a model input is absent or has another type."""
    types = {f.name: f.dataType for f in features.schema.fields}
    wrong = [c for kind, names in ((T.NumericType, numeric), (T.StringType, categorical)) for c in names
             if not isinstance(types.get(c), kind)]
    if wrong:
        raise ValueError(f"model inputs absent or of another type: {', '.join(wrong)}")


def model_input_check(features: DataFrame, cutoff: dt.date, numeric=tuple(NUMERIC_FEATURES),
                      categorical=tuple(CATEGORICAL_FEATURES)) -> DataFrame:
    """(feature, n, n_missing, n_infinite, n_outside) of accounts that start at ``cutoff`` or later.

    Outside are finite numbers beyond the range of earlier accounts, and categories
    that none of them has.  ``features`` has first_month beside the model inputs.
    """
    require_inputs(features, numeric, categorical)
    is_new = F.col("first_month") >= F.lit(cutoff)
    numbers = features.select(is_new.alias("_new"), *[F.col(c).cast("double").alias(c) for c in numeric])

    def finite(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    seen = numbers.where("not _new").agg(*[f(F.when(finite(c), F.col(c))).alias(f"{c}_{end}")
                                           for c in numeric for f, end in ((F.min, "low"), (F.max, "high"))]).first()
    counts = []
    for c in numeric:
        low, high = seen[f"{c}_low"], seen[f"{c}_high"]
        outside = finite(c) if low is None else finite(c) & ~F.col(c).between(low, high)
        counts.append(F.struct(F.lit(c).alias("feature"), F.count(F.lit(1)).alias("n"),
                               F.count_if(F.col(c).isNull() | F.isnan(c)).alias("n_missing"),
                               F.count_if(F.abs(c) == float("inf")).alias("n_infinite"), F.count_if(outside).alias("n_outside")))
    of_numbers = numbers.where("_new").agg(F.array(*counts).alias("_c")).select(F.inline("_c"))

    values = (features.select(is_new.alias("_new"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in categorical])).alias("_v"))
        .groupBy("_v.feature", "_v.value").agg(F.count_if("_new").alias("n"), F.count_if(~F.col("_new")).alias("known")))
    none = features.sparkSession.createDataFrame([(c, None, 0, 0) for c in categorical], "feature string, value string, n long, known long")
    of_categories = values.union(none).groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.lit(0).cast("long").alias("n_infinite"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col("known") == 0), F.col("n")).otherwise(0)).alias("n_outside"))
    return of_numbers.unionByName(of_categories)
