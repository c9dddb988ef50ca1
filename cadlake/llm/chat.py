"""Logged conversations, without the snapshots that longer ones repeat.

A chat service logs a conversation anew after each turn, so most logs are the
beginning of a longer one. Each conversation gets a hash of every prefix of its
turns; one whose whole hash is a prefix hash of a longer conversation goes. The
rest is rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadlake.llm import jobs

START, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per kept conversation: ``conv_id``, ``n_turns`` and its rendered ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by number, role and text; a turn that is logged twice counts once.
    Of equal conversations the one with the smallest id stays. A null text is
    an empty turn, a null role is "unknown". Turns without a conversation id
    belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = jobs.stored(turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
                        .agg(F.array_sort(F.collect_set(turn)).alias("turns")), "conversations")
    # The hash of a prefix combines those of its turns with their places.
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = (whole.select("conv_id", F.size("turns").alias("n"), F.posexplode("turns").alias("place", "t"))
                .select("conv_id", "n", (F.col("place") + 1).alias("length"), "place",
                        F.xxhash64("place", "t.role", "t.text").alias("a"), F.xxhash64("t.text", "t.role", "place").alias("b"))
                .select("conv_id", "n", "length", F.bit_xor("a").over(upto).alias("a"), F.bit_xor("b").over(upto).alias("b")))
    prefixes = jobs.stored(prefixes, "prefixes")
    continued = prefixes.filter("length < n").select("length", "a", "b").distinct()
    kept = (prefixes.filter("length = n").groupBy("length", "a", "b").agg(F.min("conv_id").alias("conv_id"))
            .join(continued, ["length", "a", "b"], "left_anti").select("conv_id"))
    # Marks inside a turn's text would end the turn early.
    safe = lambda text: F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")
    rendered = F.transform("turns", lambda t: F.concat(F.lit(START), t.role, F.lit("\n"), safe(t.text), F.lit(END + "\n")))
    return whole.join(kept, "conv_id", "left_semi").select("conv_id", F.size("turns").alias("n_turns"),
                                                           F.array_join(rendered, "").alias("text"))


def corpus_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The maximal conversations of the ``conversations`` table below ``root``."""
    return maximal_conversations(jobs.table(spark, root, "conversations"))
