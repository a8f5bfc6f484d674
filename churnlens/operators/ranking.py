"""Exact ranks, running totals and quantiles without single-task windows.

A window ordered over a whole table (or a whole hot group) runs in one task, and
Spark's exact ``percentile`` keeps all of a group's values in one buffer.  Both
break at scale.  Every exact order statistic in churnlens goes through ranges
instead:

1. the rows are written once, range-partitioned by group and order value, each
   with the number of its range;
2. the totals of each range form a small table, whose running sums say what lies
   before a range;
3. a window inside each range adds the rest.

A hot group is thereby spread over many tasks.  Equal values share a range, so
inclusive totals count all peers.  How many ranges there are follows from
``spark.sql.shuffle.partitions`` and the size of the data, as in any shuffle.

Order statistics use a second pass: with the count of values up to each distinct
value known, the value at rank ``r`` is found by a running total over the union
of value rows and weightless probe rows, followed by an equi-join.  No step
joins a row to more than one other row, and nothing is collected.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import materialize


def literal_bucket(edge_values, order_col, lo=0, hi=None):
    """Binary search over literal sorted edges as nested CASE expressions (codegen friendly)."""
    if hi is None:
        hi = len(edge_values)
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(order_col > F.lit(edge_values[mid]),
                  literal_bucket(edge_values, order_col, mid + 1, hi)) \
            .otherwise(literal_bucket(edge_values, order_col, lo, mid))


def _running(df: DataFrame, by: list[str], order: list[str], sums: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add running values over each group in ``order``.

    ``sums`` maps a new column to the total of a range and the running value inside
    the range, which may use a window over the group columns and ``_range``.
    """
    ranges = materialize(df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*by, "_range").agg(*[total.alias(f"_before_{c}") for c, (total, _) in sums.items()])
    before = totals.select(*by, "_range", *[F.coalesce(F.sum(f"_before_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}")
                                            for c in sums])
    inside = ranges.select("*", *[running.alias(f"_inside_{c}") for c, (_, running) in sums.items()])
    # One group has a row for each range, so the table is small; with groups, adaptive execution picks the join.
    return (inside.join(before if by else F.broadcast(before), [*by, "_range"])
                  .select(*df.columns, *[(F.col(f"_before_{c}") + F.col(f"_inside_{c}")).alias(c) for c in sums]))


def cumulative_sums(df: DataFrame, order: str, weights: list[str], by=(), prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><w>``: the sum of ``w`` over rows of the same group whose ``order`` is <= this row's.

    ``order`` must be a non-null numeric column.  Group columns in ``by`` must be
    non-null.  The result keeps every input column.
    """
    by = list(by)
    upto = Window.partitionBy(*by, "_range").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return _running(df, by, [order], {prefix + w: (F.sum(w), F.sum(w).over(upto)) for w in weights})


def value_counts(df: DataFrame, value: str, by=(), weight: str | None = None) -> DataFrame:
    """(by, value, _c): rows (or summed ``weight``) per distinct non-null value.

    This pre-aggregation collapses a hot value to one row before any ordering.
    """
    by = list(by)
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    return (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(agg.cast("long").alias("_c")))


def ranked_counts(counts: DataFrame, value: str, by=()) -> DataFrame:
    """Add ``_le`` (values <= this one) and ``_lt`` (values < this one) to a value-count table."""
    out = cumulative_sums(counts, value, ["_c"], by)
    return out.withColumnRenamed("cum__c", "_le").withColumn("_lt", F.col("_le") - F.col("_c"))


def values_at_ranks(ranked: DataFrame, value: str, targets: DataFrame, by=(), key: str = "_k") -> DataFrame:
    """Look up order statistics.

    ``ranked`` comes from :func:`ranked_counts`; ``targets`` has the group columns,
    a key column and ``_rank`` (0-based, below the group size).  Returns
    (by, key, ``_value``): the value whose rank range [_lt, _le) holds ``_rank``.
    """
    by = list(by)
    value_rows = ranked.select(*by, F.col("_lt").cast("long").alias("_pos"),
                               F.col("_c").cast("long").alias("_w"),
                               F.lit(None).cast("long").alias(key))
    probe_rows = targets.select(*by, F.col("_rank").cast("long").alias("_pos"),
                                F.lit(0).cast("long").alias("_w"),
                                F.col(key).cast("long").alias(key))
    found = (cumulative_sums(value_rows.unionByName(probe_rows), "_pos", ["_w"], by)
             .where(F.col(key).isNotNull())
             .select(*by, key, F.col("cum__w").alias("_le")))
    return (found.join(ranked.select(*by, "_le", F.col(value).alias("_value")), [*by, "_le"])
                 .select(*by, key, "_value"))


def _fraction(p) -> Fraction:
    return Fraction(str(p)).limit_denominator(10**9)


def interpolated_quantiles(df: DataFrame, value: str, probs, by=(), weight: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles (position p*(n-1) among sorted values), exact.

    Returns (by, p, n, quantile).  Positions are computed in integers so that
    rounding cannot move a position across a value.  Groups with no non-null
    value give no rows.
    """
    by = list(by)
    counts = value_counts(df, value, by, weight)
    return quantiles_from_counts(counts, value, probs, by)


def quantiles_from_counts(counts: DataFrame, value: str, probs, by=()) -> DataFrame:
    """:func:`interpolated_quantiles` over a (by, value, _c) count table."""
    by = list(by)
    ranked = ranked_counts(counts, value, by)
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    specs = []
    for k, p in enumerate(probs):
        f = _fraction(p)
        specs.append(F.struct(F.lit(k).alias("_pk"), F.lit(float(p)).alias("p"),
                              F.lit(f.numerator).cast("long").alias("_num"),
                              F.lit(f.denominator).cast("long").alias("_den")))
    t = sizes.select(*by, "_n", F.explode(F.array(*specs)).alias("_s")).select(*by, "_n", "_s.*")
    t = (t.withColumn("_pn", F.col("_num") * (F.col("_n") - 1))
          .withColumn("_lo", F.floor(F.col("_pn") / F.col("_den")).cast("long"))
          .withColumn("_rem", F.col("_pn") - F.col("_lo") * F.col("_den"))
          .withColumn("_hi", F.when(F.col("_rem") > 0, F.col("_lo") + 1).otherwise(F.col("_lo")))
          .withColumn("_frac", F.col("_rem").cast("double") / F.col("_den").cast("double")))
    targets = (t.select(*by, (F.col("_pk") * 2).alias("_k"), F.col("_lo").alias("_rank"))
               .unionByName(t.select(*by, (F.col("_pk") * 2 + 1).alias("_k"), F.col("_hi").alias("_rank"))))
    found = values_at_ranks(ranked, value, targets, by, "_k")
    lo = found.where(F.col("_k") % 2 == 0).select(*by, (F.col("_k") / 2).cast("int").alias("_pk"),
                                                   F.col("_value").alias("_vlo"))
    hi = found.where(F.col("_k") % 2 == 1).select(*by, ((F.col("_k") - 1) / 2).cast("int").alias("_pk"),
                                                   F.col("_value").alias("_vhi"))
    return (t.join(lo, [*by, "_pk"]).join(hi, [*by, "_pk"])
             .select(*by, "p", F.col("_n").alias("n"),
                     F.when(F.col("_vlo") == F.col("_vhi"), F.col("_vlo"))
                      .otherwise(F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
                      .alias("quantile")))


def order_statistic(df: DataFrame, value: str, rank_expr, by=()) -> DataFrame:
    """The value at 0-based rank ``rank_expr(n)`` of each group; returns (by, n, value).

    ``rank_expr`` maps the group-size column to a rank column.
    """
    by = list(by)
    counts = value_counts(df, value, by)
    ranked = ranked_counts(counts, value, by)
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("n"))
    targets = sizes.select(*by, F.lit(0).cast("long").alias("_k"), rank_expr(F.col("n")).alias("_rank"))
    found = values_at_ranks(ranked, value, targets, by, "_k")
    if not by:
        # One group: its size is a single scalar, so no join key is needed.
        n = sizes.first()
        return found.select(F.lit(n["n"] if n else 0).cast("long").alias("n"), F.col("_value").alias(value))
    return sizes.join(found, by).select(*by, "n", F.col("_value").alias(value))


def row_ranks(df: DataFrame, order: str, tiebreak: str, by=()) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row in its group ordered by (order, tiebreak).

    Rows with equal ``order`` may lie in several ranges, so a value that many rows
    share is ranked by many tasks.  Group columns in ``by`` must be non-null.
    """
    by = list(by)
    place = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(order, tiebreak))
    return _running(df, by, [order, tiebreak], {"_rank": (F.count(F.lit(1)), place - 1)})


#: Rank error of the sketches that narrow down an order statistic, as a share of the rows.
SKETCH_ERROR = 1e-4


def column_order_statistics(df: DataFrame, ranks: dict[str, list[int]], sizes: dict[str, int]) -> list[tuple[str, int, float, int]]:
    """(column, rank, value, values up to it) for 0-based ranks of whole columns with ``sizes`` non-null values.

    A sketch gives two values that the wanted one lies between.  Only values between
    them are then counted one by one, so nearly nothing is shuffled.  Where the sketch missed,
    the search is repeated in a wider range.  ``df`` is read twice or more.
    """
    wanted, found, width = [(c, r) for c, rs in ranks.items() for r in rs], [], 2 * SKETCH_ERROR
    while wanted:
        shares = [[min(max(r / sizes[c] + side, 0.0), 1.0) for side in (-width, width)] for c, r in wanted]
        ends = df.agg(*[F.percentile_approx(F.col(c).cast("double"), share, int(1 / SKETCH_ERROR)).alias(f"_{k}")
                        for k, ((c, _), share) in enumerate(zip(wanted, shares, strict=True))]).first()
        value = [F.col(c).cast("double") for c, _ in wanted]
        # Values below a range count as one row without a value, those above it not at all.
        place = [F.when(v < low, F.struct(F.lit(k).alias("_k"), F.lit(None).cast("double").alias("_value")))
                  .when(v <= high, F.struct(F.lit(k).alias("_k"), v.alias("_value"))) for k, (v, (low, high)) in enumerate(zip(value, ends, strict=True))]
        counts = (df.select(F.explode(F.array(*place)).alias("_p")).where("_p IS NOT NULL").groupBy("_p._k", "_p._value").agg(F.count(F.lit(1)).alias("_c"))
                    .withColumn("_le", F.sum("_c").over(Window.partitionBy("_k").orderBy(F.col("_value").asc_nulls_first()))))
        rank = F.get(F.array(*[F.lit(r).cast("long") for _, r in wanted]), F.col("_k"))
        hits = {row["_k"]: row for row in counts.where((F.col("_le") > rank) & (F.col("_le") - F.col("_c") <= rank) & F.col("_value").isNotNull()).collect()}
        found += [(*wanted[k], row["_value"], row["_le"]) for k, row in hits.items()]
        wanted, width = [w for k, w in enumerate(wanted) if k not in hits], width * 100
    return found
