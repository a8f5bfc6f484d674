"""Kaplan-Meier survival, retention curves, as-of curve lookups, concordance and Brier scores.

Every estimator first aggregates accounts to one row per (group, duration) with a
partial + final aggregate; all running products and sums then run on that small
table, whose size is bounded by the number of distinct durations (calendar
months), never by the number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.ranking import cumulative_sums

Z_95 = 1.959964  # two-sided 95% normal quantile of the confidence band


def duration_counts(df: DataFrame, duration: str = "duration", event: str = "churned", by=()) -> DataFrame:
    """(by, duration, total, events, censored) per distinct duration."""
    by = list(by)
    return df.groupBy(*by, F.col(duration).alias("duration")).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).cast("long").alias("events"),
        F.sum(F.when(F.col(event) == 1, 0).otherwise(1)).cast("long").alias("censored"))


def kaplan_meier(df: DataFrame, duration: str = "duration", event: str = "churned", by=()) -> DataFrame:
    """Product-limit estimate at each observed duration.

    Returns (by, duration, at_risk, events, censored, survival_prob) where at_risk
    counts accounts with duration >= t (censored at t included) and
    S(t) = prod over u <= t of (1 - d_u / r_u).
    """
    by = list(by)
    counts = duration_counts(df, duration, event, by)
    w_desc = Window.partitionBy(*by).orderBy(F.col("duration").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    w_asc = Window.partitionBy(*by).orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("total").over(w_desc))
    factor = 1.0 - F.col("events") / F.col("at_risk")
    return at_risk.select(
        *by, F.col("duration").cast("int"), F.col("at_risk").cast("long"), "events", "censored",
        F.product(factor).over(w_asc).alias("survival_prob"))


def month_grid(groups: DataFrame | None, months: int = 60, spark=None) -> DataFrame:
    """One row per group and month 0..months (a fixed grid)."""
    seq = F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month")
    if groups is None:
        return spark.range(1).select(seq)
    return groups.select("*", seq)


def survival_curve(km: DataFrame, months: int = 60, by=(), with_counts: bool = False) -> DataFrame:
    """The step function of ``km`` on months 0..months: 1 before the first duration, flat after the last.

    With ``with_counts`` the at-risk count at each month (accounts with duration
    >= month) is added.
    """
    by = list(by)
    spark = km.sparkSession
    groups = km.select(*by).distinct() if by else None
    grid = month_grid(groups, months, spark)
    joined = grid.join(km.withColumnRenamed("duration", "month"), [*by, "month"], "left")
    w = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("survival_prob",
                            F.coalesce(F.last("survival_prob", ignorenulls=True).over(w), F.lit(1.0)))
    cols = [*by, F.col("month").cast("int").alias("month")]
    if with_counts:
        # Accounts with duration >= month: all accounts of the group minus those that ended earlier.
        ended = F.coalesce(F.sum(F.col("events") + F.col("censored")).over(
            Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        totals = km.groupBy(*by).agg(F.sum(F.col("events") + F.col("censored")).alias("_all"))
        out = out.fillna(0, ["events", "censored"]).withColumn("_ended", ended)
        if by:
            out = out.join(totals, by)
        else:
            out = out.withColumn("_all", F.lit(totals.first()["_all"] or 0))
        cols.append((F.col("_all") - F.col("_ended")).cast("long").alias("at_risk"))
    return out.select(*cols, "survival_prob")


def retention_curve(lifetimes: DataFrame, months: int = 60, z: float = Z_95,
                    duration: str = "duration", event: str = "churned") -> DataFrame:
    """Kaplan-Meier retention on months 0..months with counts and a log-log confidence band.

    V(t) is Greenwood's sum of d/(r(r - d)); the band is S^exp(-+z sqrt(V)/ln S),
    1 when S is 1 and null when S is 0 or V is undefined.
    """
    spark = lifetimes.sparkSession
    counts = duration_counts(lifetimes, duration, event)
    n_all = lifetimes.count()
    grid = month_grid(None, months, spark)
    g = (grid.join(counts.withColumnRenamed("duration", "month"), "month", "left")
             .fillna(0, ["total", "events", "censored"]))
    w_prev = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    w_cur = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("at_risk", F.lit(n_all) - F.coalesce(F.sum("total").over(w_prev), F.lit(0)))
    step = F.when(F.col("at_risk") > 0, 1.0 - F.col("events") / F.col("at_risk")).otherwise(F.lit(1.0))
    green = F.when(F.col("at_risk") > 0,
                   F.try_divide(F.col("events").cast("double"),
                                (F.col("at_risk") * (F.col("at_risk") - F.col("events"))).cast("double")))\
        .otherwise(F.lit(0.0))
    g = (g.withColumn("survival_prob", F.product(step).over(w_cur))
          .withColumn("_v", F.sum(green).over(w_cur)))
    s, v = F.col("survival_prob"), F.col("_v")
    log_s = F.log(s)
    spread = F.try_divide(z * F.sqrt(v), log_s)
    defined = (s > 0) & (s < 1) & v.isNotNull()
    lower = F.when(s == 1, F.lit(1.0)).when(defined, F.pow(s, F.exp(-spread)))
    upper = F.when(s == 1, F.lit(1.0)).when(defined, F.pow(s, F.exp(spread)))
    return g.select(F.col("month").cast("int"), F.col("at_risk").cast("long"),
                    F.col("events").cast("long"), F.col("censored").cast("long"),
                    "survival_prob", lower.alias("lower"), upper.alias("upper"))


def survival_lookup(df: DataFrame, km: DataFrame, duration: str = "duration") -> DataFrame:
    """As-of lookup: S at the largest curve duration <= each row's duration (1 before the first).

    The curve is expanded to a dense grid over 0..max duration, whose size is
    bounded by the number of calendar months, and broadcast for an equi-join.
    """
    top = km.agg(F.max("duration")).first()[0]
    top = max(int(top or 0), int(df.agg(F.max(duration)).first()[0] or 0))
    grid = survival_curve(km, top).select(F.col("month").alias("_d"), "survival_prob")
    return (df.join(F.broadcast(grid), df[duration] == grid["_d"], "left").drop("_d")
              .withColumn("survival_prob", F.coalesce("survival_prob", F.lit(1.0))))


def concordance_index(df: DataFrame, duration: str = "duration", score: str = "score",
                      event: str = "churned") -> DataFrame:
    """Harrell's C: a higher score means longer survival.

    A pair (i, j) is comparable when i had the event and T_i < T_j, or T_i = T_j
    with j censored; it scores 1 when score_i < score_j and 1/2 on a tie.  Rows
    are aggregated to (duration, score, event) cells; each cell is then repeated
    once per event duration it is compared against (durations are whole
    months, so at most one copy per month), and concordance is a running count
    over descending score within each event duration, taken over ranges of scores.  No account is ever
    paired with another account.
    """
    cells = df.groupBy(F.col(duration).cast("long").alias("_t"), F.col(score).cast("double").alias("_s"),
                       (F.col(event) == 1).alias("_e")).agg(F.count(F.lit(1)).alias("_c"))
    event_times = cells.where("_e").select(F.col("_t").alias("_u")).distinct()
    # Every cell j contributes to event time u when T_j > u, or T_j = u and j censored.
    spread = (cells.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_t"))).alias("_u"))
                   .join(event_times, "_u")
                   .where((F.col("_t") > F.col("_u")) | (~F.col("_e")))
                   .groupBy("_u", "_s").agg(F.sum("_c").alias("_w")))
    none = F.lit(0).cast("long")
    both = (spread.select("_u", "_s", "_w", none.alias("_ci"))
            .unionByName(cells.where("_e").select(F.col("_t").alias("_u"), "_s", none.alias("_w"), F.col("_c").alias("_ci")))
            .groupBy("_u", (-F.col("_s")).alias("_desc")).agg(F.sum("_w").alias("_w"), F.sum("_ci").alias("_ci")))
    # cum__w counts the comparable rows with this score or a greater one.
    per = cumulative_sums(both, "_desc", ["_w"], ["_u"])
    per = per.join(per.groupBy("_u").agg(F.sum("_w").alias("_tot")), "_u").where("_ci > 0")
    conc = F.col("_ci").cast("double") * (F.col("cum__w") - 0.5 * F.col("_w"))
    comp = F.col("_ci").cast("decimal(19,0)") * F.col("_tot").cast("decimal(19,0)")
    out = per.agg(F.sum(comp).cast("long").alias("comparable"), F.sum(conc).cast("double").alias("concordant"))
    return out.select(F.coalesce("comparable", F.lit(0)).cast("long").alias("comparable"),
                      F.coalesce("concordant", F.lit(0.0)).alias("concordant"),
                      F.try_divide(F.col("concordant"), F.col("comparable").cast("double")).alias("c_index"))


def brier_at_horizons(df: DataFrame, km: DataFrame, horizons=(1, 3, 6, 12), duration: str = "duration",
                      event: str = "churned") -> DataFrame:
    """Brier score of 1 - S(h) as the churn forecast at each horizon h.

    y = 1 when the event happened by h (accounts censored before h count as 0).
    """
    top = max(horizons)
    at = {r["month"]: r["survival_prob"]
          for r in survival_curve(km, top).where(F.col("month").isin(list(horizons))).collect()}
    # A handful of (horizon, S(h)) pairs: each account row is repeated once per horizon.
    pairs = F.array(*[F.struct(F.lit(int(h)).alias("horizon"), F.lit(float(at[h])).alias("_s"))
                      for h in horizons])
    y = ((F.col(event) == 1) & (F.col(duration) <= F.col("horizon"))).cast("double")
    err = F.pow(y - (1.0 - F.col("_s")), 2)
    return (df.select(duration, event, F.explode(pairs).alias("_h")).select(duration, event, "_h.*")
              .groupBy("horizon").agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("brier"))
              .select(F.col("horizon").cast("int"), F.col("n").cast("long"), "brier"))


def median_month(curve: DataFrame, by=()) -> DataFrame:
    """First month with survival <= 0.5 (null if none) and survival at month 12, per curve."""
    by = list(by)
    return curve.groupBy(*by).agg(
        F.min(F.when(F.col("survival_prob") <= 0.5, F.col("month"))).cast("int").alias("median_month"),
        F.max(F.when(F.col("month") == 12, F.col("survival_prob"))).alias("survival_12"))


def value_forecast(accounts: DataFrame, km: DataFrame, horizon: int = 12) -> DataFrame:
    """Expected revenue of each remaining account over the next ``horizon`` months.

    ``accounts`` has account_id, duration, churned and ngr.  expected_months sums the
    chance to stay for each month ahead, given the account stayed until now; the
    table of these sums has one row per month of the calendar, and is broadcast.
    An account without known revenue gets null.
    """
    left = accounts.where(F.col("churned") == 0)
    top = int(accounts.agg(F.max("duration")).first()[0] or 0)
    ahead = Window.orderBy("month").rowsBetween(1, horizon)
    months = survival_curve(km, top + horizon).select(
        F.col("month").alias("duration"), F.try_divide(F.sum("survival_prob").over(ahead), "survival_prob").alias("expected_months"))
    monthly = F.col("ngr") / (F.col("duration") + 1)
    return left.join(F.broadcast(months), "duration").select(
        "account_id", F.col("duration").cast("int").alias("duration"), monthly.alias("monthly_ngr"), "expected_months",
        (monthly * F.col("expected_months")).alias("value_12m"))
