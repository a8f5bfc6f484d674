"""Chat training examples: each reply of the assistant with all that was said before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns are written as ``<turn ROLE>TEXT</turn>`` and a line feed.
OPEN, CLOSE = "<turn ", "</turn>\n"
#: Characters that could be read as marks, and what stands for them inside roles and texts.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape(text: Column) -> Column:
    for mark, name in ESCAPES.items():
        text = F.replace(text, F.lit(mark), F.lit(name))
    return text


def unescape(text: Column) -> Column:
    for mark, name in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(name), F.lit(mark))
    return text


def chat_examples(turns: DataFrame, target: str = "assistant") -> DataFrame:
    """Expand conversations into training examples, one for each turn of the role ``target``.

    ``turns`` has conv_id, turn, role and text.  An example's text is all earlier
    turns and then the target turn, whose own text alone is trained on: loss_start
    (from 0) and loss_chars tell where it lies.  Returns conv_id, example (from 1),
    text, loss_start and loss_chars.  Where a conversation doesn't end with a target
    turn, a last example with loss_chars 0 has all of it, so that no turn is lost.

    Null roles and texts are empty; null turns come first; equal turn numbers are
    ordered by role and text, and repeated rows are repeated turns.  Null
    conversation ids make one conversation.  Other columns aren't read.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(OPEN), escape(role), F.lit(">"))
    rows = turns.select("conv_id", F.struct(F.col("turn"), role.alias("role"), text.alias("order"), head.alias("head"), escape(text).alias("body")).alias("_t"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("_t")).alias("_t"))
    places = F.filter(F.sequence(F.lit(1), F.size("_t")), lambda i: (F.get(F.col("_t"), i - 1)["role"] == target) | (i == F.size("_t")))
    whole = F.transform("_t", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE)))
    last = F.get(F.col("_t"), F.col("_at") - 1)
    before = F.array_join(F.slice("_whole", 1, F.col("_at") - 1), "")
    return (talks.select("conv_id", "_t", whole.alias("_whole"), F.posexplode(places).alias("_n", "_at"))
                 .select("conv_id", (F.col("_n") + 1).alias("example"), before.alias("_before"), last.alias("_last"))
                 .select("conv_id", "example", F.concat("_before", "_last.head", "_last.body", F.lit(CLOSE)).alias("text"),
                         (F.length("_before") + F.length("_last.head")).alias("loss_start"),
                         F.when(F.col("_last.role") == target, F.length("_last.body")).otherwise(0).alias("loss_chars")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples, to check that nothing was lost or trained twice.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text and line feed
    of each turn), loss_chars and loss_sha256 (over all text that is trained on, in order) and
    formatted_chars (of all examples).
    """
    trained = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    talks = (examples.groupBy("conv_id")
                     .agg(F.max_by("text", "example").alias("_text"), F.sum(F.length("text")).alias("formatted_chars"),
                          F.array_sort(F.collect_list(F.struct("example", trained.alias("said")))).alias("_said")))
    turns = F.transform(F.slice(F.split("_text", CLOSE, -1), 1, F.size(F.split("_text", CLOSE, -1)) - 1), lambda t: F.concat(
        unescape(F.substring_index(F.substring(t, F.lit(len(OPEN) + 1), F.length(t)), ">", 1)), F.lit("\n"),
        unescape(F.substring(t, F.length(F.substring_index(t, ">", 1)) + 2, F.length(t))), F.lit("\n")))
    return (talks.select("conv_id", "formatted_chars", turns.alias("_turns"), F.array_join(F.transform("_said", lambda s: s["said"]), "").alias("_loss"))
                 .select("conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
                         F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"), "formatted_chars"))
