"""Monotone (isotonic) recalibration of churn scores without refitting the model.

The labelled window is first reduced to one row per distinct score.  Scores that
break the order are pooled in narrow ranges, and then among the blocks that are
left.  Applying the correction is an as-of lookup by running counts, so neither
step needs all distinct scores in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ranking import cumulative_sums
from churnlens.session import materialize


def fit_isotonic(window: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(score, n, mean_label, calibrated): the non-decreasing least-squares fit at each distinct score."""
    return isotonic_by(window, [], label, score)


def apply_calibration(scores: DataFrame, table: DataFrame, score: str = "score") -> DataFrame:
    """Add ``calibrated``: the correction at the largest fitted score <= score (the smallest below all).

    Distinct scores and fitted scores are put in one order.  The number of fitted
    scores up to a place names the one that applies there.  Null and NaN scores,
    and all scores where nothing is fitted, get null.
    """
    value = F.col(score).cast("double")
    points = table.select(F.col("score").cast("double").alias("_at"), "calibrated", F.lit(1).alias("_point"))
    asked = (scores.where(value.isNotNull() & ~F.isnan(value)).select(value.alias("_at")).distinct()
                   .select("_at", F.lit(None).cast("double").alias("calibrated"), F.lit(0).alias("_point")))
    order = materialize(cumulative_sums(points.unionByName(asked), "_at", ["_point"]))
    fitted = order.where("_point = 1").select(F.col("cum__point").alias("_nth"), "calibrated")
    found = (order.where("_point = 0").select("_at", F.greatest("cum__point", F.lit(1)).alias("_nth"))
                  .join(fitted, "_nth").select("_at", "calibrated"))
    return scores.join(found, value == F.col("_at"), "left").drop("_at")


#: Score ranges that are pooled on their own before a group's ranges meet, at most.
RANGES = 1000
#: Distinct scores for which a group gets one more range, so that small groups aren't cut into thousands of tiny ones.
RANGE_SCORES = 10_000


def pool_violators(total: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The block of each of the ordered points, so that means of blocks rise strictly."""
    sums, counts, starts = [], [], []
    for i, (t, c) in enumerate(zip(total.tolist(), n.tolist(), strict=True)):
        start = i
        while sums and sums[-1] * c >= t * counts[-1]:
            t, c, start = t + sums.pop(), c + counts.pop(), starts.pop()
        sums.append(t)
        counts.append(c)
        starts.append(start)
    return np.repeat(np.arange(len(starts)), np.diff([*starts, len(n)]))


def isotonic_by(window: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by, score, n, mean_label, calibrated): the non-decreasing least-squares fit of each group.

    Violators are pooled inside narrow ranges of scores first, and then among the
    blocks that are left.  The order of pooling doesn't change the fit, and no task
    gets all scores of a large group: means of 0/1 labels that rise from block to
    block leave at most about N^(2/3) blocks of N rows in a range.  Without ``by``,
    all rows are one group.
    """
    points = (window.where(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(*by, F.col(score).alias("score"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("total")))
    ranges = F.lit(RANGES)
    if by:
        points = points.join(points.groupBy(*by).agg(F.count(F.lit(1)).alias("_scores")), by)
        ranges = F.least(F.ceil(F.col("_scores") / RANGE_SCORES), ranges)
    points = points.select(*by, "score", "n", "total", F.floor(F.col("score") * ranges).alias("part"))
    keys = "".join(f"{c} {t}, " for c, t in window.select(*by).dtypes)

    def within(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score")
        return pdf.assign(block=pdf["score"].groupby(pool_violators(pdf["total"].to_numpy(), pdf["n"].to_numpy())).transform("min"))

    def among(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        groups = pdf.groupby(pool_violators(pdf["total"].to_numpy(), pdf["n"].to_numpy()))
        return pdf.assign(calibrated=groups["total"].transform("sum") / groups["n"].transform("sum"))[[*by, "block", "calibrated"]]

    local = materialize(points.groupBy(*by, "part").applyInPandas(within, f"{keys}score double, n long, total double, part long, block double"))
    blocks = local.groupBy(*by, "block").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    fitted = blocks.groupBy(*by).applyInPandas(among, f"{keys}block double, calibrated double")
    return local.join(fitted, [*by, "block"]).select(*by, "score", "n", (F.col("total") / F.col("n")).alias("mean_label"), "calibrated")
