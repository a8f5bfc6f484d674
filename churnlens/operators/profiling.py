"""Profiling of raw and cleaned activity: sizes, missing values, distributions, correlations.

Column-wise profiles unpivot the profiled columns into one (column_name, value)
table, so a single distributed aggregate serves every column and exact
quantiles use the bucketed order statistics of :mod:`churnlens.operators.ranking`.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import nan_to_null
from churnlens.operators.ranking import column_order_statistics, interpolated_quantiles


def long_values(df: DataFrame, columns, name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot numeric columns into (column_name, value) rows; NaN becomes null."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), nan_to_null(F.col(c).cast("double")).alias(value)) for c in columns
    ])).alias("_cv")).select("_cv.*")


def describe(df: DataFrame, columns) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column."""
    long = long_values(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = interpolated_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"])
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(a)
          for p, a in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left").join(wide, "column_name", "left")
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean",
                      F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def overview(df: DataFrame) -> DataFrame:
    """Rows, non-null ids, exact distinct accounts, first and last month."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count("account_id").alias("n_ids"),
                  F.countDistinct("account_id").alias("n_accounts"),
                  F.min("activity_month").alias("first_month"), F.max("activity_month").alias("last_month"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in double columns) per column and their share of rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f.name))
    row = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n_missing"))
                      for f in df.schema.fields])
    return (row.select("_rows", F.explode(pairs).alias("_p"))
               .select("_p.column_name", F.col("_p.n_missing").cast("long").alias("n_missing"),
                       F.try_divide(F.col("_p.n_missing").cast("double"), F.col("_rows").cast("double"))
                        .alias("share")))


def active_months(active: DataFrame) -> DataFrame:
    """Distinct active months per account."""
    return active.groupBy("account_id").agg(F.countDistinct("activity_month").alias("active_months"))


def activity_distribution(per_account: DataFrame) -> DataFrame:
    """Accounts per number of active months and their share of all accounts."""
    counts = per_account.groupBy("active_months").agg(F.count(F.lit(1)).alias("accounts"))
    total = F.sum("accounts").over(Window.partitionBy())
    return counts.select(F.col("active_months").cast("long"), F.col("accounts").cast("long"),
                         (F.col("accounts") / total).alias("share"))


def mean_time_to_activity(clean: DataFrame) -> DataFrame:
    """Sum of tenure over sum of running frequency (a ratio of sums)."""
    return clean.agg(F.try_divide(F.sum("months_active").cast("double"),
                                  F.sum("activity_frequency").cast("double")).alias("value"))


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    One aggregate computes the regression sums of all pairs; a zero variance or
    fewer than two rows gives null (plain ``corr`` would raise under ANSI mode).
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(b).cast("double"), F.col(a).cast("double")
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.count_if(both).alias(f"n__{i}__{b}"))
            aggs.append(F.regr_sxy(y, x).alias(f"sxy__{i}__{b}"))
            aggs.append(F.regr_sxx(y, x).alias(f"sxx__{i}__{b}"))
            aggs.append(F.regr_syy(y, x).alias(f"syy__{i}__{b}"))
    row = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            n = F.col(f"n__{i}__{b}")
            sxx, syy, sxy = F.col(f"sxx__{i}__{b}"), F.col(f"syy__{i}__{b}"), F.col(f"sxy__{i}__{b}")
            corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            corr = F.when(corr > 1.0, F.lit(1.0)).when(corr < -1.0, F.lit(-1.0)).otherwise(corr)
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    n.cast("long").alias("n"), corr.alias("corr")))
            if a != b:
                entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                        n.cast("long").alias("n"), corr.alias("corr")))
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def wagered_never_deposited(active: DataFrame) -> DataFrame:
    """Accounts with summed deposit 0 and summed handle above 0."""
    per = active.groupBy("account_id").agg(F.sum("total_deposit").alias("_dep"),
                                           F.sum("total_handle").alias("total_handle"),
                                           F.count(F.lit(1)).alias("months"))
    return per.where((F.col("_dep") == 0) & (F.col("total_handle") > 0)) \
        .select("account_id", "total_handle", F.col("months").cast("long"))


def histograms(df: DataFrame, columns, bins: int = 50) -> DataFrame:
    """Equal-width histograms from min to max, the last bin closed; empty bins included.

    A constant column gives one bin holding all values.
    """
    long = long_values(df, columns).where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    width = (F.col("b") - F.col("a")) / bins
    binned = long.join(rng, "column_name").withColumn(
        "bin", F.when(F.col("a") == F.col("b"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("a")) / width).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("column_name", "a", "b", F.explode(F.when(
        F.col("a") == F.col("b"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    lower = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") + (F.col("bin") - 1) * width)
    upper = F.when(F.col("a") == F.col("b"), F.col("b")).when(F.col("bin") == bins, F.col("b")) \
        .otherwise(F.col("a") + F.col("bin") * width)
    return (grid.join(counts, ["column_name", "bin"], "left")
                .select("column_name", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def quantiles(df: DataFrame, columns, probs) -> DataFrame:
    """Exact linearly interpolated quantiles of each column; none for a column without values.

    ``df`` is read several times, so it should be a stored table.
    """
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    sizes = {c: n for c, n in values.agg(*[F.count(c).alias(c) for c in columns]).first().asDict().items() if n}
    shares = {p: Fraction(str(p)).limit_denominator(10**9) for p in probs}
    places = {(c, p): f * (n - 1) for c, n in sizes.items() for p, f in shares.items()}
    ranks = {c: sorted({r for p in probs for r in (floor(places[c, p]), ceil(places[c, p]))}) for c in sizes}
    at = {(c, r): v for c, r, v, _ in column_order_statistics(values, ranks, sizes)}
    rows = []
    for (c, p), place in places.items():
        low, high = at[c, floor(place)], at[c, ceil(place)]
        rows.append((c, float(p), low if low == high else low + (high - low) * float(place - floor(place))))
    return df.sparkSession.createDataFrame(rows, "column_name string, p double, value double")


def approx_quantiles(df: DataFrame, columns, probs, accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch: rank error at most n / accuracy, one pass, no sort."""
    long = long_values(df, columns).where(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select("column_name", F.col("n").cast("long"), F.explode(pairs).alias("_z")) \
        .select("column_name", "_z.p", "n", "_z.value")


def approx_monthly_active(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ estimate of distinct accounts per activity month."""
    return df.groupBy("activity_month").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.approx_count_distinct("account_id", rsd).alias("approx_accounts"))


def churn_rate_by_category(features: DataFrame, columns) -> DataFrame:
    """Accounts, quick churners and their rate per value of each categorical column (null its own value)."""
    long = features.select("quick_churn", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_cv")).select("_cv.*", "quick_churn")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("quick_churn").cast("long").alias("quick_churn")) \
        .select("column_name", "value", F.col("accounts").cast("long"), "quick_churn",
                (F.col("quick_churn") / F.col("accounts")).alias("rate"))


def account_value_summary(clean: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Lifetime money totals per account next to its churn labels."""
    per = clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("total_deposit").alias("deposit"),
        F.sum("total_handle").alias("handle"), F.sum("total_ngr").alias("ngr"))
    return per.join(lifetimes.select("account_id", "churned", "quick_churn"), "account_id") \
        .select("account_id", F.col("months").cast("long"), "deposit", "handle", "ngr", "churned", "quick_churn")


def monthly_activity_summary(clean: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Per calendar month: active, new and last-seen accounts and money totals."""
    per_month = clean.groupBy("activity_month").agg(
        F.count(F.lit(1)).alias("active_accounts"), F.sum("total_deposit").alias("deposit"),
        F.sum("total_handle").alias("handle"), F.sum("total_ngr").alias("ngr"))
    new = lifetimes.groupBy(F.col("first_month").alias("activity_month")).agg(F.count(F.lit(1)).alias("new_accounts"))
    last = lifetimes.groupBy(F.col("last_month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("last_seen_accounts"))
    return (per_month.join(new, "activity_month", "left").join(last, "activity_month", "left")
            .select("activity_month", F.col("active_accounts").cast("long"),
                    F.coalesce("new_accounts", F.lit(0)).cast("long").alias("new_accounts"),
                    F.coalesce("last_seen_accounts", F.lit(0)).cast("long").alias("last_seen_accounts"),
                    "deposit", "handle", "ngr"))


def churn_rates_by_segment(lifetimes: DataFrame, segments: DataFrame) -> DataFrame:
    """Accounts, churners and quick churners with rates per partner-state segment (null parts dropped)."""
    d = lifetimes.join(segments, "account_id").where(F.col("partner_id").isNotNull() & F.col("state").isNotNull())
    return d.groupBy("partner_id", "state").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("churned").cast("long").alias("churned"),
        F.sum("quick_churn").cast("long").alias("quick_churn")) \
        .select("partner_id", "state", F.col("accounts").cast("long"), "churned", "quick_churn",
                (F.col("churned") / F.col("accounts")).alias("churn_rate"),
                (F.col("quick_churn") / F.col("accounts")).alias("quick_churn_rate"))
