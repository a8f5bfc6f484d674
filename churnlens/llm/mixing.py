"""Mix sources to target weights along a curriculum that shifts during training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import counted, read
from churnlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A document is taken at most this many times.
MOST_REPEATS = 3
#: Parts into which a source is cut, by a hash of the document, for running sums of sizes.
PARTS = 4096


def cycling_schedules(docs: DataFrame) -> DataFrame:
    """A schedule for each source: average weights 1, 2, 3, repeating by name, null last.

    Sources at odd places start at half their weight and end at one and a half of
    it; those at even places the other way round.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = ((F.col("_place") - 1) % 3 + 1).cast("double")
    rising = F.col("_place") % 2 == 1
    return (docs.select("source").distinct().select("source", place.alias("_place"))
                .select("source", (weight * F.when(rising, 0.5).otherwise(1.5)).alias("start_weight"),
                        (weight * F.when(rising, 1.5).otherwise(0.5)).alias("end_weight")))


def source_targets(sizes: DataFrame, schedules: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source, by the integral of its weight schedule.

    The targets add up to all words there are.  A source gives at most ``most``
    times its size; what is above goes to the others by weight.  That is the level
    L at which min(most * size, L * weight) adds up, found in order of size by
    weight.  The table has one row per source.
    """
    order = [F.col("_cap") / F.col("_weight"), F.col("source")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = (sizes.join(schedules, sizes["source"].eqNullSafe(schedules["source"]))
                 .select(sizes["source"], "source_size", "start_weight", "end_weight",
                         ((F.col("start_weight") + F.col("end_weight")) / 2).alias("_weight"),
                         (F.col("source_size") * most).cast("double").alias("_cap")))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    rows = rows.select("*", level.alias("_level")).withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_weight"))
    final = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    return (rows.select("*", final.alias("_final"))
                .select("source", "source_size", "start_weight", "end_weight",
                        F.when(F.col("_final").isNull(), F.col("_cap"))
                         .otherwise(F.least("_cap", F.col("_final") * F.col("_weight"))).alias("target")))


def training_time(share: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source has been asked for a share of its words: its cumulative demand, inverted."""
    area = share * (start + end) / 2
    return F.least(F.lit(1.0), F.coalesce(2 * area / (start + F.sqrt(start * start + 2 * (end - start) * area)), F.lit(0.0)))


def plan_mixture(docs: DataFrame, schedules: DataFrame | None = None, most: int = MOST_REPEATS) -> DataFrame:
    """How many words the mixture takes of each document, and when its source reaches it.

    ``schedules`` has source, start_weight and end_weight, both above 0; the weight
    moves in a straight line in between.  Without it, sources get
    :func:`cycling_schedules`.  Returns one row per input row: doc_id, source, size,
    source_size, target, taken, start_weight, end_weight and offset, the words of
    the source that come before it.

    Each source's documents have a fixed random order, by a hash of the id.  The
    mixture goes through it again and again until the target is met; the document
    at which it stops gives its first words only.

    Null texts have size 0 and null sources are one source.  Documents without
    words are taken 0 times.  Rows with the same id come one after another; equal rows share their words evenly, to within one.
    """
    spread = F.xxhash64(F.lit("order"), F.col("doc_id"))
    sized = materialize(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
                            .select("*", spread.alias("_hash"), F.shiftrightunsigned(spread, 52).cast("int").alias("_part")))
    schedules = counted(cycling_schedules(sized) if schedules is None else schedules, row_bytes=100)
    parts = sized.groupBy("source", "_part").agg(F.sum("size").alias("_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_size").alias("source_size")), schedules, most)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_source"), F.col("_part").alias("_of"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base"))
    parts = counted(parts, row_bytes=60)
    inside = Window.partitionBy("source", "_part").orderBy("_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = sized.select("*", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("_inside"))
    rows = rows.join(parts, rows["source"].eqNullSafe(parts["_source"]) & (rows["_part"] == parts["_of"])).drop("_source")
    targets = counted(targets.withColumnRenamed("source", "_source"), row_bytes=100)
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["_source"]))
    offset = F.col("_base") + F.col("_inside")
    words = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), words - rounds * F.col("source_size") - offset))
    return rows.select("doc_id", "source", "size", "source_size", "target", (rounds * F.col("size") + rest).cast("long").alias("taken"),
                       "start_weight", "end_weight", offset.alias("offset"))


def training_order(plan: DataFrame, *more: str) -> DataFrame:
    """The mixture as a training manifest: one row for each time a document is read, sorted by position.

    Returns doc_id, source, repeat (from 0), words (how many of its words are read),
    position (from 0 to 1) and the columns ``more`` of the plan.  Documents that the mixture doesn't take have no row.
    """
    repeat = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
    rows = plan.where("taken > 0").select("*", repeat.alias("repeat"))
    share = (F.col("repeat") * F.col("source_size") + F.col("offset")) / F.col("target")
    return (rows.select("doc_id", "source", "repeat", F.least(F.col("size"), F.col("taken") - F.col("repeat") * F.col("size")).alias("words"),
                        training_time(F.least(share, F.lit(1.0)), F.col("start_weight"), F.col("end_weight")).alias("position"), *more)
                .orderBy("position", "doc_id", "repeat"))


def first_reads(plan: DataFrame) -> DataFrame:
    """All documents of a plan in the order in which training first reads them, then those that it doesn't take, without a position."""
    plan = materialize(plan)
    columns = ["doc_id", "size", "source_size", "target", "taken", "source", "offset"]
    read_once = training_order(plan, *(c for c in columns if c not in ("doc_id", "source"))).where("repeat = 0")
    left = plan.where("taken = 0").select(*columns, F.lit(None).cast("double").alias("position"))
    return read_once.select(*columns, "position").unionByName(left)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mixture of all documents takes of each and when, with sources weighing 1, 2, 3 in turn."""
    return first_reads(plan_mixture(read(spark, data_dir, "documents")))
