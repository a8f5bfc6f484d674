"""Cleaning of raw player-months into one validated row per account and active month.

The order of the steps changes the answer, so :func:`clean_player_activity`
applies them in one fixed sequence: exact repeats go before key conflicts are
sought, conflicts are found before inactive rows go (an all-zero twin still
removes its account), logs are taken before capping, and caps and frequency
ranks are computed while negative-tenure rows are still present.

All steps go by account, so the rows are dealt out by account once and every step
works where they then lie: exact repeats, key conflicts and the windows of an account
need no further shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import (
    first_activity,
    month_index,
    nan_to_null,
    nonfinite_to_null,
    signed_log1p,
)
from churnlens.operators.ranking import column_order_statistics, ranked_counts, value_counts, values_at_ranks
from churnlens.session import materialize

AMOUNTS = ["total_deposit", "total_handle", "total_ngr"]
RAW_COLUMNS = [
    "account_id", "activity_month", "reg_date", "ftd_date", "qp_date", "brand_id",
    "ben_login_id", "player_reg_product", "total_deposit", "total_handle", "total_ngr",
    "partner_id", "state", "loaded_at",
]
CLEAN_EXTRA = [
    "activity_frequency", "months_active", "average_time_to_activity",
    "total_deposit_log", "total_handle_log", "total_ngr_log",
]


def _account():
    return Window.partitionBy("account_id")


def _account_by_month():
    return Window.partitionBy("account_id").orderBy("activity_month")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (nulls equal, NaN equals NaN).

    Equal rows are of one account.  Dealing the rows out by account first keeps the hash
    tables of distinct rows as small as a partition, and later steps by account need no new shuffle.
    """
    return df.repartition("account_id").dropDuplicates()


def null_nan_amounts(df: DataFrame) -> DataFrame:
    """NaN money amounts become null."""
    return df.select(*[nan_to_null(c).alias(c) if c in AMOUNTS else F.col(c) for c in df.columns])


def key_conflicts(distinct_rows: DataFrame, keys=("account_id", "activity_month")) -> DataFrame:
    """Keys that still have two or more rows after exact repeats are removed.

    Returns (keys, n_rows, n_brands): rows of the key and distinct non-null brands.
    """
    return (distinct_rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("brand_id").alias("n_brands"))
            .where(F.col("n_rows") >= 2))


def drop_conflicted_accounts(distinct_rows: DataFrame) -> DataFrame:
    """Remove every row of any account with a key conflict in any month; rows without an account stay."""
    in_month = F.count(F.lit(1)).over(Window.partitionBy("account_id", "activity_month"))
    return (distinct_rows.withColumn("_in_month", in_month).withColumn("_most", F.max("_in_month").over(_account()))
                         .where((F.col("_most") == 1) | F.col("account_id").isNull()).drop("_in_month", "_most"))


def active_rows(df: DataFrame) -> DataFrame:
    """Missing deposit and handle become 0 and rows where no money moved are dropped.

    Revenue keeps nulls (NaN becomes null); it never decides whether a row is active.
    """
    dep = F.coalesce(nan_to_null("total_deposit"), F.lit(0.0))
    han = F.coalesce(nan_to_null("total_handle"), F.lit(0.0))
    filled = df.select(*[
        dep.alias(c) if c == "total_deposit" else
        han.alias(c) if c == "total_handle" else
        nan_to_null(c).alias(c) if c == "total_ngr" else F.col(c)
        for c in df.columns])
    return filled.where(~((F.col("total_deposit") == 0) & (F.col("total_handle") == 0)))


def first_event_months(df: DataFrame) -> DataFrame:
    """Add the account's first deposit, first wager and first activity months to every row."""
    month = F.col("activity_month")
    return (df.withColumn("first_deposit_month", F.min(F.when(F.col("total_deposit") > 0, month)).over(_account()))
              .withColumn("first_wager_month", F.min(F.when(F.col("total_handle") > 0, month)).over(_account()))
              .withColumn("first_activity_month", F.min(month).over(_account())))


def activity_frequency(df: DataFrame) -> DataFrame:
    """Add the running count of distinct active months of the account, from 1."""
    return df.withColumn("activity_frequency", F.dense_rank().over(_account_by_month()).cast("int"))


def months_since_previous(df: DataFrame) -> DataFrame:
    """Add the calendar-month gap to the account's previous active month; 0 on the first."""
    prev = F.lag("activity_month").over(_account_by_month())
    gap = month_index("activity_month") - month_index(prev)
    return df.withColumn("months_since_previous", F.coalesce(gap, F.lit(0)).cast("int"))


def player_activity_features(active: DataFrame) -> DataFrame:
    """Per player-month activity features used by cleaning and profiling."""
    out = months_since_previous(activity_frequency(first_event_months(active)))
    return out.select("account_id", "activity_month", "first_deposit_month", "first_wager_month",
                      "first_activity_month", "activity_frequency", "months_since_previous")


def impute_first_dates(df: DataFrame) -> DataFrame:
    """Null first-deposit / first-bet dates take the first month with deposit / handle.

    Adds ``ftd_imputed`` and ``qp_imputed`` flags; a date stays null when the
    account never deposited (or wagered).
    """
    month = F.col("activity_month")
    fdm = F.min(F.when(F.col("total_deposit") > 0, month)).over(_account())
    fwm = F.min(F.when(F.col("total_handle") > 0, month)).over(_account())
    return (df.withColumn("_fdm", fdm).withColumn("_fwm", fwm)
              .withColumn("ftd_imputed", F.col("ftd_date").isNull() & F.col("_fdm").isNotNull())
              .withColumn("qp_imputed", F.col("qp_date").isNull() & F.col("_fwm").isNotNull())
              .withColumn("ftd_date", F.coalesce("ftd_date", "_fdm"))
              .withColumn("qp_date", F.coalesce("qp_date", "_fwm"))
              .drop("_fdm", "_fwm"))


def first_date_imputation(active: DataFrame) -> DataFrame:
    """Imputed first dates with flags, one row per active row."""
    return impute_first_dates(active).select(
        "account_id", "activity_month", "ftd_date", "qp_date", "ftd_imputed", "qp_imputed")


def missing_first_deposit(active: DataFrame) -> DataFrame:
    """Rows of registered accounts without a first-deposit date, with the month that could fill it.

    first_deposit_month is null where the account never deposited.
    """
    month = F.min(F.when(F.col("total_deposit") > 0, F.col("activity_month"))).over(_account())
    return (drop_pre_registration(active.withColumn("first_deposit_month", month))
            .where(F.col("ftd_date").isNull())
            .select("account_id", "activity_month", "qp_date", "total_deposit", "total_handle", "first_deposit_month"))


def months_active(df: DataFrame) -> DataFrame:
    """Add tenure: calendar months from the earlier of first deposit and first bet."""
    first = first_activity("ftd_date", "qp_date")
    return df.withColumn("months_active", (month_index("activity_month") - month_index(first)).cast("int"))


def negative_tenure_rows(imputed: DataFrame) -> DataFrame:
    """Rows whose activity month precedes the first deposit or bet, or that have no first date."""
    return (months_active(imputed)
            .where(F.col("months_active").isNull() | (F.col("months_active") < 0))
            .select("account_id", "activity_month", "ftd_date", "qp_date", "months_active"))


def pre_registration_accounts(active: DataFrame) -> DataFrame:
    """Accounts whose activity starts in a month before registration, or with no registration."""
    per = active.groupBy("account_id").agg(F.min("activity_month").alias("first_month"),
                                           F.min("reg_date").alias("reg_date"))
    late = month_index("reg_date") > month_index("first_month")
    return (per.where(F.col("reg_date").isNull() | late)
               .select("account_id", "first_month", "reg_date",
                       F.when(F.col("reg_date").isNull(), F.lit("no_registration"))
                        .otherwise(F.lit("activity_before_registration")).alias("reason")))


def drop_pre_registration(df: DataFrame) -> DataFrame:
    """Keep rows registered no later than the account's first active month (null drops)."""
    m0 = F.min("activity_month").over(_account())
    return (df.withColumn("_m0", m0)
              .where(F.col("reg_date").isNotNull() & (month_index("reg_date") <= month_index("_m0")))
              .drop("_m0"))


def add_logs(df: DataFrame) -> DataFrame:
    """ln(1 + deposit), ln(1 + handle) and the signed log of revenue."""
    return (df.withColumn("total_deposit_log", F.log1p("total_deposit"))
              .withColumn("total_handle_log", F.log1p("total_handle"))
              .withColumn("total_ngr_log", signed_log1p("total_ngr")))


def winsorize_caps(df: DataFrame, columns=("total_deposit", "total_handle"), upper: float = 0.01) -> DataFrame:
    """Upper caps at the order statistic x(n - floor(upper * n)) of each column, and values above them.

    Returns (column_name, n, cap, n_capped).  Nothing is interpolated, so the
    default leaves columns with fewer than 100 values unchanged.  ``df`` is read
    several times, so it should be a stored table.
    """
    f = Fraction(str(upper)).limit_denominator(10**9)
    sizes = df.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    ranks = {c: [n - n * f.numerator // f.denominator - 1] for c, n in sizes.items() if n}
    caps = [(c, sizes[c], cap, sizes[c] - upto) for c, _, cap, upto in column_order_statistics(df, ranks, sizes)]
    return df.sparkSession.createDataFrame(caps, "column_name string, n long, cap double, n_capped long")


def winsorize(df: DataFrame, columns=tuple(AMOUNTS), lower: float = 0.01, upper: float = 0.01) -> DataFrame:
    """Limit each column to its order statistics x(floor(lower * n) + 1) and x(n - floor(upper * n)).

    Infinite values and NaN become null first, and nulls stay null.  Only the two
    limits of each column are gathered.
    """
    low, high = (Fraction(str(p)).limit_denominator(10**9) for p in (lower, upper))
    finite = df.withColumns({c: nonfinite_to_null(c) for c in columns})
    long = (finite.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_cv"))
                  .select("_cv.*").where(F.col("value").isNotNull()))
    counts = value_counts(long, "value", ["column_name"])
    n = F.col("_n")
    ranks = [F.floor(n * low.numerator / low.denominator), n - F.floor(n * high.numerator / high.denominator) - 1]
    ends = (counts.groupBy("column_name").agg(F.sum("_c").alias("_n"))
                  .select("column_name", F.posexplode(F.array(*[r.cast("long") for r in ranks])).alias("_k", "_rank")))
    found = values_at_ranks(ranked_counts(counts, "value", ["column_name"]), "value", ends, ["column_name"], "_k")
    limits = found.groupBy("column_name").agg(F.min("_value"), F.max("_value")).collect()
    return finite.withColumns({
        c: F.when(F.col(c) < least, F.lit(least)).when(F.col(c) > most, F.lit(most)).otherwise(F.col(c))
        for c, least, most in limits})


def apply_caps(df: DataFrame, caps: dict[str, float]) -> DataFrame:
    """Cap columns at the given values; nulls stay null (``least`` would turn them into the cap)."""
    out = df
    for c, cap in caps.items():
        if cap is not None:
            out = out.withColumn(c, F.when(F.col(c) > F.lit(cap), F.lit(cap)).otherwise(F.col(c)))
    return out


def caps_dict(caps: DataFrame) -> dict[str, float]:
    """Collect the (at most a few) caps of :func:`winsorize_caps` as literals for :func:`apply_caps`."""
    return {r["column_name"]: r["cap"] for r in caps.select("column_name", "cap").collect()}


@dataclass
class CleaningStages:
    """The intermediate tables of the cleaning job, in order."""

    raw: DataFrame
    exact_duplicates: DataFrame
    key_conflicts: DataFrame
    inactive: DataFrame
    pre_registration: DataFrame
    uncapped: DataFrame
    clean: DataFrame
    caps: dict


def cleaning_stages(raw: DataFrame, upper: float = 0.01, caps: dict | None = None) -> CleaningStages:
    """Run the cleaning steps and keep every stage.

    ``caps`` may be given to reuse caps learned elsewhere; otherwise they are
    computed on the rows just before capping, which are stored for it, so that the
    steps before run once.
    """
    s1 = drop_exact_duplicates(null_nan_amounts(raw.select(*RAW_COLUMNS)))
    s2 = drop_conflicted_accounts(s1)
    s4 = active_rows(s2)
    month = F.col("activity_month")
    s5 = (s4.withColumn("_m0", F.min(month).over(_account()))
            .withColumn("activity_frequency", F.dense_rank().over(_account_by_month()).cast("int"))
            .withColumn("_fdm", F.min(F.when(F.col("total_deposit") > 0, month)).over(_account()))
            .withColumn("_fwm", F.min(F.when(F.col("total_handle") > 0, month)).over(_account()))
            .withColumn("ftd_date", F.coalesce("ftd_date", "_fdm"))
            .withColumn("qp_date", F.coalesce("qp_date", "_fwm")))
    s6 = (s5.where(F.col("reg_date").isNotNull() & (month_index("reg_date") <= month_index("_m0")))
            .drop("_m0", "_fdm", "_fwm"))
    s7 = months_active(s6).withColumn(
        "average_time_to_activity",
        F.try_divide(F.col("months_active").cast("double"), F.col("activity_frequency").cast("double")))
    s8 = add_logs(s7)
    if caps is None:
        s8 = materialize(s8)
        caps = caps_dict(winsorize_caps(s8, upper=upper))
    s9 = apply_caps(s8, caps)
    s10 = s9.where(F.col("months_active").isNotNull() & (F.col("months_active") >= 0))
    clean = s10.select(*RAW_COLUMNS, *CLEAN_EXTRA)
    return CleaningStages(raw, s1, s2, s4, s6, s8, clean, caps)


def clean_player_activity(raw: DataFrame, upper: float = 0.01, caps: dict | None = None) -> DataFrame:
    """The whole cleaning job as one plan; returns the clean player-months."""
    return cleaning_stages(raw, upper, caps).clean


def cleaning_funnel(stages: CleaningStages) -> DataFrame:
    """Rows, accounts and null-revenue rows left after each cleaning stage."""
    ordered = [
        ("raw", stages.raw), ("exact_duplicates", stages.exact_duplicates),
        ("key_conflicts", stages.key_conflicts), ("inactive", stages.inactive),
        ("pre_registration", stages.pre_registration), ("negative_tenure", stages.clean),
    ]
    parts = []
    for i, (name, df) in enumerate(ordered, start=1):
        ngr = F.col("total_ngr")
        parts.append(df.agg(
            F.lit(i).alias("stage_order"), F.lit(name).alias("stage"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("account_id").alias("accounts"),
            F.count_if(ngr.isNull() | F.isnan(ngr)).alias("null_revenue")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("stage_order").cast("int"), "stage", F.col("rows").cast("long"),
                      F.col("accounts").cast("long"), F.col("null_revenue").cast("long"))
