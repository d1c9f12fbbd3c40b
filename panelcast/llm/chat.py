"""Chat formatting of conversation logs that hold growing snapshots.

A service may log a conversation again after every answer, so one log record is
often the beginning of a longer one.  Each turn gets a rolling hash of all turns up
to it.  A conversation whose last hash occurs inside a longer conversation is a
snapshot of that one and goes; of equal conversations the smallest id stays.  The
rest is rendered as one text per conversation.

Turns are ordered by turn number; exact repeats of a row count once.  NULL roles and
texts are values of their own when conversations are compared; a NULL text is
rendered as an empty one and a NULL role as ``user``.  An empty table gives no rows.

Nothing tells which turns without a ``conv_id`` belong together.  Each of them is a text
of its own with a NULL ``conv_id``, and they are not compared with any conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``position``, ``n_turns`` and a two-part hash of all turns up to each one."""
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("position", F.row_number().over(by_turn))
    # Hashes include the position, so their running XOR depends on the order.
    part = [F.xxhash64(F.lit(seed), "position", F.isnull("role"), "role", F.isnull("text"), "text") for seed in ("a", "b")]
    up_to = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({"ha": part[0], "hb": part[1]}).select(
        "*", F.bit_xor("ha").over(up_to).alias("prefix_a"), F.bit_xor("hb").over(up_to).alias("prefix_b"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are neither repeats nor beginnings of others, with ``n_equal``."""
    hashes = prefix_hashes(turns.where("conv_id IS NOT NULL")).select("conv_id", "position", "n_turns", "prefix_a", "prefix_b")
    whole = hashes.where("position = n_turns").groupBy("prefix_a", "prefix_b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_equal"))
    begun = hashes.where("position < n_turns").select("prefix_a", "prefix_b").distinct()
    return whole.join(begun, ["prefix_a", "prefix_b"], "left_anti").select("conv_id", "n_equal")


def _plain(text: Column) -> Column:
    """Text in which the turn markers are broken up, so that it cannot end its own turn."""
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("|", " | ")))
    return text


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One rendered text per maximal conversation, with its number of turns and of equal records."""
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    kept = rows.join(maximal_conversations(turns), "conv_id")
    rendered = F.concat(
        F.lit(TURN_START), _plain(F.coalesce("role", F.lit("user"))), F.lit("\n"),
        _plain(F.coalesce("text", F.lit(""))), F.lit(TURN_END), F.lit("\n"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", rendered.alias("rendered"))))
    whole = kept.groupBy("conv_id", "n_equal").agg(ordered.alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"), "n_equal", F.array_join("turns.rendered", "").alias("chat"))
    return whole.unionByName(rows.where("conv_id IS NULL").select(
        "conv_id", F.lit(1).alias("n_turns"), F.lit(1).cast("long").alias("n_equal"), rendered.alias("chat")))


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal conversation of the log as one chat-formatted text."""
    return formatted_conversations(spark.read.parquet(f"{root}/conversations.parquet"))
