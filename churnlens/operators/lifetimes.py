"""Account lifetimes, churn labels, first-month features and the stratified split."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import has_amount, month_index, signed_log1p
from churnlens.operators.ranking import row_ranks

NUMERIC_FEATURES = ["total_deposit_log", "total_handle_log", "abs_ngr_log", "has_deposit", "has_handle"]
CATEGORICAL_FEATURES = ["brand_id", "ben_login_id", "player_reg_product"]
SEGMENT = ["partner_id", "state"]


def snapshot_month(clean: DataFrame):
    """The latest activity month of the cleaned table (the as-of date of the labels)."""
    return clean.agg(F.max("activity_month")).first()[0]


def account_lifetimes(clean: DataFrame, snapshot=None, gap: int = 3, quick: int = 3) -> DataFrame:
    """One row per account: duration, first and last month, churned and quick_churn.

    duration is the largest tenure floored at 0; an account is churned when the
    snapshot is ``gap`` or more calendar months after its last active month, and
    a quick churner when churned within ``quick`` months.  Accounts active in the
    last months are censored (churned 0).
    """
    if snapshot is None:
        snapshot = snapshot_month(clean)
    per = clean.groupBy("account_id").agg(
        F.max("months_active").alias("_dur"),
        F.min("activity_month").alias("first_month"),
        F.max("activity_month").alias("last_month"))
    gap_months = month_index(F.lit(snapshot)) - month_index("last_month")
    churned = (gap_months >= gap).cast("int")
    dur = F.when(F.col("_dur") < 0, F.lit(0)).otherwise(F.col("_dur")).cast("int")
    return (per.select("account_id", dur.alias("duration"), "first_month", "last_month",
                       churned.alias("churned"))
               .withColumn("quick_churn", ((F.col("churned") == 1) & (F.col("duration") <= quick)).cast("int")))


def activity_spells(clean: DataFrame, gap: int = 3) -> DataFrame:
    """One row per account and spell: a run of active months without ``gap`` or more silent months in between.

    A spell has ended when a later one follows, or when the latest month of all
    rows is ``gap`` or more months after it.
    """
    by_month = Window.partitionBy("account_id").orderBy("activity_month")
    silent = month_index("activity_month") - month_index(F.lag("activity_month").over(by_month)) - 1
    starts = F.when(F.col("_silent") >= gap, 1).otherwise(0)
    spells = (clean.select("account_id", "activity_month", "total_deposit", "total_ngr", silent.cast("int").alias("_silent"))
                   .withColumn("spell", (F.sum(starts).over(by_month) + 1).cast("int"))
                   .groupBy("account_id", "spell")
                   .agg(F.min("activity_month").alias("start_month"), F.max("activity_month").alias("end_month"),
                        F.count(F.lit(1)).alias("active_months"), F.min_by("_silent", "activity_month").alias("silent_before"),
                        F.sum("total_deposit").alias("deposit"), F.sum("total_ngr").alias("ngr")))
    later = F.lead("spell").over(Window.partitionBy("account_id").orderBy("spell")).isNotNull()
    over = month_index(F.lit(snapshot_month(clean))) - month_index("end_month") >= gap
    return spells.withColumn("ended", (later | over).cast("int"))


def cohort_value_curves(clean: DataFrame) -> DataFrame:
    """Revenue per acquired account by first active month and months since, up to the latest month of all rows.

    ngr_per_account adds up the revenue of all months so far; months without
    activity have a row too.
    """
    first = clean.groupBy("account_id").agg(F.min("activity_month").alias("cohort"))
    since = (month_index("activity_month") - month_index("cohort")).cast("int")
    seen = (clean.join(first, "account_id").groupBy("cohort", since.alias("months_since"))
                 .agg(F.count(F.lit(1)).alias("active_accounts"), F.sum("total_ngr").alias("ngr")))
    months = F.sequence(F.lit(0), (month_index(F.lit(snapshot_month(clean))) - month_index("cohort")).cast("int"))
    grid = (first.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts"))
                 .select("cohort", F.explode(months).alias("months_since"), "accounts"))
    so_far = F.sum("ngr").over(Window.partitionBy("cohort").orderBy("months_since"))
    return (grid.join(seen, ["cohort", "months_since"], "left").fillna(0, ["active_accounts", "ngr"])
                .withColumn("ngr_per_account", so_far / F.col("accounts")))


def monthly_churn_panel(clean: DataFrame, gap: int = 3) -> DataFrame:
    """Each active month with the account's history up to it, and whether ``gap`` silent months followed.

    churn_next_3 is null where those months are not over yet.
    """
    at = month_index("activity_month")
    by_month = Window.partitionBy("account_id").orderBy(at)
    recent, earlier = by_month.rangeBetween(-2, 0), by_month.rangeBetween(-5, -3)
    silent = F.count(F.lit(1)).over(by_month.rangeBetween(1, gap)) == 0
    return clean.select(
        "account_id", "activity_month", "months_active", "activity_frequency",
        (at - F.lag(at).over(by_month)).cast("int").alias("months_since_previous"),
        F.count(F.lit(1)).over(by_month.rangeBetween(-5, 0)).cast("int").alias("active_months_6"),
        F.sum("total_deposit").over(recent).alias("deposit_3"), F.sum("total_handle").over(recent).alias("handle_3"),
        F.sum("total_ngr").over(recent).alias("ngr_3"),
        F.coalesce(F.sum("total_deposit").over(earlier), F.lit(0.0)).alias("deposit_prev_3"),
        F.when(at + gap <= month_index(F.lit(snapshot_month(clean))), silent.cast("int")).alias("churn_next_3"))


def first_rows(clean: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of each account's earliest row, via a partial ``min_by`` aggregate."""
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("activity_month"))
    return clean.groupBy("account_id").agg(first.alias("_f")).select("account_id", "_f.*")


def account_segments(clean: DataFrame) -> DataFrame:
    """partner_id and state of each account's earliest clean row, as stored."""
    return first_rows(clean, SEGMENT)


def first_month_features(clean: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """One early-warning feature row per account from its first cleaned month, with the label."""
    first = first_rows(clean, ["total_deposit", "total_handle", "total_ngr", *CATEGORICAL_FEATURES, *SEGMENT])
    feats = first.select(
        "account_id",
        F.log1p("total_deposit").alias("total_deposit_log"),
        F.log1p("total_handle").alias("total_handle_log"),
        signed_log1p("total_ngr").alias("abs_ngr_log"),
        has_amount("total_deposit").alias("has_deposit"),
        has_amount("total_handle").alias("has_handle"),
        *CATEGORICAL_FEATURES, *SEGMENT)
    return feats.join(lifetimes.select("account_id", "quick_churn", "churned"), "account_id")


def test_fold_sizes(sizes: dict, test: float = 0.2) -> dict:
    """Test-fold size per stratum: ceil(test * n) in total, shared by largest remainder."""
    f = Fraction(str(test)).limit_denominator(10**9)
    n = sum(sizes.values())
    total = -((-n * f.numerator) // f.denominator)
    base = {k: (v * f.numerator) // f.denominator for k, v in sizes.items()}
    rem = {k: (v * f.numerator) % f.denominator for k, v in sizes.items()}
    left = total - sum(base.values())
    for k in sorted(sizes, key=lambda k: (-rem[k], str(k)))[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, stratum: str = "churned", test: float = 0.2, seed: int = 42,
                     key: str = "account_id") -> DataFrame:
    """Exact stratified split: adds ``fold`` ('test' or 'train').

    Rows are ordered by a seeded 64-bit hash of the key within their stratum;
    the first rows of each stratum form the test fold, whose sizes follow
    :func:`test_fold_sizes`.  The number of strata is small (class labels), so
    their sizes are gathered to compute the quotas.
    """
    sizes = {r[stratum]: r["count"] for r in df.groupBy(stratum).count().collect()}
    quotas = test_fold_sizes(sizes, test)
    quota_col = F.lit(0)
    for k, q in quotas.items():
        quota_col = F.when(F.col(stratum).eqNullSafe(F.lit(k)), F.lit(q)).otherwise(quota_col)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    strat = "_stratum"
    ranked = row_ranks(hashed.withColumn(strat, F.coalesce(F.col(stratum).cast("string"), F.lit("<null>"))),
                       "_h", key, by=[strat])
    return (ranked.withColumn("fold", F.when(F.col("_rank") < quota_col, F.lit("test")).otherwise(F.lit("train")))
                  .drop("_h", "_rank", strat))
