"""Ranking, error and calibration metrics of churn scores, overall or per group.

Every metric takes ``by`` group columns, so one distributed job computes it for
all segments, model versions or snapshots at once; a group's value equals the
single-table metric on its rows.  Scores are first aggregated to one row per
(group, distinct score) with positive and negative counts; running totals over
descending score come from the bucketed :func:`cumulative_sums`, so a hot group
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ranking import cumulative_sums, quantiles_from_counts
from churnlens.session import materialize


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows with a known outcome."""
    return df.where(F.col(label).isNotNull())


def score_totals(df: DataFrame, by=(), label: str = "label", score: str = "score") -> DataFrame:
    """(by, score, p, n): positives and negatives per distinct score of the labelled rows."""
    return labelled(df, label).groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n"))


def score_counts(totals: DataFrame, by=()) -> DataFrame:
    """:func:`score_totals` with tp and fp, the positives and negatives at or above each score."""
    ranked = cumulative_sums(totals.withColumn("_desc", -F.col("score")), "_desc", ["p", "n"], by)
    return ranked.withColumnRenamed("cum_p", "tp").withColumnRenamed("cum_n", "fp").drop("_desc")


def ranking_metrics(df: DataFrame, by=(), label: str = "label", score: str = "score") -> DataFrame:
    """(by, n_pos, n_neg, auc_roc, auc_pr).

    AUC = sum over scores of n * (TP - p/2) / (P * N) (ties count half);
    average precision = sum over scores of p * TP / (TP + FP) / P (a step sum).
    Null on a zero denominator.
    """
    return _ranking(score_totals(df, by, label, score), by)


def _ranking(totals: DataFrame, by) -> DataFrame:
    agg = score_counts(totals, by).groupBy(*by).agg(
        F.sum("p").alias("n_pos"), F.sum("n").alias("n_neg"),
        F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)).alias("_auc_num"),
        F.sum(F.when(F.col("p") > 0, F.col("p").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp")))
               .otherwise(F.lit(0.0))).alias("_ap_num"))
    return agg.select(
        *by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
        F.try_divide(F.col("_auc_num"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc_roc"),
        F.try_divide(F.col("_ap_num"), F.col("n_pos").cast("double")).alias("auc_pr"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One point per distinct score threshold plus the origin; collinear points are kept."""
    sc = score_counts(score_totals(df, (), label, score))
    totals = sc.agg(F.sum("p").alias("P"), F.sum("n").alias("N")).first()
    p_all, n_all = totals["P"] or 0, totals["N"] or 0
    pts = sc.select(F.col("score").alias("threshold"),
                    F.try_divide(F.col("fp").cast("double"), F.lit(float(n_all))).alias("fpr"),
                    F.try_divide(F.col("tp").cast("double"), F.lit(float(p_all))).alias("tpr"))
    if n_all == 0:
        pts = pts.withColumn("fpr", F.lit(None).cast("double"))
    if p_all == 0:
        pts = pts.withColumn("tpr", F.lit(None).cast("double"))
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(pts)


def brier(df: DataFrame, by=(), label: str = "label", score: str = "score") -> DataFrame:
    """(by, brier, n): mean squared error of the probability."""
    by = list(by)
    d = labelled(df, label)
    return d.groupBy(*by).agg(F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
                              F.count(F.lit(1)).alias("n"))


def brier_score(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row (brier, n); brier is null when there is no labelled row."""
    d = labelled(df, label)
    return d.agg(F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
                 F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score",
                     by=()) -> DataFrame:
    """(by, tn, fp, fn, tp) with predicted class 1 when score >= threshold."""
    by = list(by)
    d = labelled(df, label)
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    aggs = [F.count_if(~pos & ~pred).alias("tn"), F.count_if(~pos & pred).alias("fp"),
            F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp")]
    out = d.groupBy(*by).agg(*aggs) if by else d.agg(*aggs)
    return out.select(*by, *[F.col(c).cast("long") for c in ["tn", "fp", "fn", "tp"]])


def classification_report(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted means.

    Input is a one-row confusion matrix; a zero denominator gives 0.
    """
    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    n = tn + fp + fn + tp
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f0 = F.coalesce(F.try_divide(2 * p0 * r0, p0 + r0), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p1 * r1, p1 + r1), F.lit(0.0))
    s0, s1 = tn + fp, fn + tp
    base = cm.select(p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
                     p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"), n.alias("n"),
                     ratio(tn + tp, n).alias("acc"))

    def wavg(a, b):
        return F.coalesce(F.try_divide(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"),
                                       F.col("n").cast("double")), F.lit(0.0))

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("row_name"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")))
    return (base.select(F.explode(rows).alias("r")).select("r.*")
                .select("row_name", "precision", "recall", "f1", F.col("support").cast("long")))


def calibration_bins(totals: DataFrame, n_bins: int = 10, by=()) -> DataFrame:
    """:func:`score_totals` with ``bin``: the number of interior quantile edges strictly below the score.

    Edges are the interpolated quantiles at 0, 1/B, ..., 1 with duplicates
    removed and the first and last dropped, so bins are closed on the right and
    a constant score gives a single bin.  Edges are computed per group (at most
    B + 1 values each) and meet the distinct scores, never the rows.  ``totals``
    is read several times, so it should be a stored table.
    """
    by = list(by)
    counts = totals.where(F.col("score").isNotNull()).select(*by, "score", (F.col("p") + F.col("n")).alias("_c"))
    q = quantiles_from_counts(counts, "score", [k / n_bins for k in range(n_bins + 1)], by)
    edges = q.groupBy(*by).agg(F.array_sort(F.collect_set("quantile")).alias("_edges"))
    if by:
        binned = totals.join(edges, by)
        inner = [F.when(F.size("_edges") > k + 1, F.get("_edges", F.lit(k))) for k in range(1, n_bins)]
    else:
        binned = totals
        inner = [F.lit(e) for e in edges.first()["_edges"][1:-1]]
    below = sum((F.when(F.col("score") > e, 1).otherwise(0) for e in inner), F.lit(0))
    return binned.select(*totals.columns, F.when(F.col("score").isNotNull(), below).alias("bin"))


def reliability_curve(df: DataFrame, n_bins: int = 10, by=(), label: str = "label",
                      score: str = "score") -> DataFrame:
    """(by, bin, n, mean_score, observed_rate) per non-empty quantile bin of score."""
    n = F.sum(F.col("p") + F.col("n"))
    return (calibration_bins(materialize(score_totals(df, by, label, score)), n_bins, by).groupBy(*by, "bin")
            .agg(n.alias("n"), (F.sum(F.col("score") * (F.col("p") + F.col("n"))) / n).alias("mean_score"),
                 (F.sum("p") / n).alias("observed_rate")))


def expected_calibration_error(df: DataFrame, n_bins: int = 10, by=(), label: str = "label",
                               score: str = "score") -> DataFrame:
    """(by, ece, n_bins, n): sum over bins of |sum label - sum score| divided by n; no row without labels."""
    return _calibration_error(materialize(score_totals(df, by, label, score)), n_bins, by)


def _calibration_error(totals: DataFrame, n_bins: int, by) -> DataFrame:
    rows = F.col("p") + F.col("n")
    per_bin = calibration_bins(totals, n_bins, by).groupBy(*by, "bin").agg(
        F.sum(rows).alias("_n"), F.abs(F.sum("p") - F.sum(F.col("score") * rows)).alias("_gap"))
    return per_bin.groupBy(*by).agg(
        F.try_divide(F.sum("_gap"), F.sum("_n")).alias("ece"),
        F.count(F.lit(1)).cast("int").alias("n_bins"),
        F.sum("_n").cast("long").alias("n")).where("n > 0")


def model_quality(df: DataFrame, by=(), n_bins: int = 10, label: str = "label",
                  score: str = "score") -> DataFrame:
    """(by, n, n_pos, auc_roc, auc_pr, brier, ece) for each group of labelled rows.

    All metrics come from one table of counts per distinct score.
    """
    by = list(by)
    totals = materialize(score_totals(df, by, label, score))
    s, n = F.col("score"), F.sum(F.col("p") + F.col("n"))
    error = totals.groupBy(*by).agg(
        F.try_divide(F.sum(F.col("p") * F.pow(s - 1, F.lit(2)) + F.col("n") * F.pow(s, F.lit(2))),
                     F.sum(F.when(s.isNotNull(), F.col("p") + F.col("n")))).alias("brier"), n.alias("n"))
    ranks, ece = _ranking(totals, by), _calibration_error(totals, n_bins, by).select(*by, "ece")
    if by:
        out = error.join(ranks, by).join(ece, by, "left")
    else:  # one row each, put side by side without a join
        rows = error.unionByName(ranks, allowMissingColumns=True).unionByName(ece, allowMissingColumns=True)
        out = rows.agg(*[F.max(c).alias(c) for c in rows.columns]).where("n > 0")
    return out.select(*by, F.col("n").cast("long"), "n_pos", "auc_roc", "auc_pr", "brier", "ece")
