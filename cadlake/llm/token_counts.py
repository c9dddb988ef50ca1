"""Exact token counts of a corpus for every context length.

Documents are encoded once, with a public byte-pair vocabulary, and counted by
length. Sums over that histogram then answer, for every context limit, how
many documents fit, how many tokens they hold, and how many tokens remain when
longer documents are cut off at the limit.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadlake.llm import jobs
from cadlake.llm.vocabularies import BytePairs

# Lengths per block; blocks are summed first, so that no task holds all lengths.
BLOCK = 4096


def token_length(spark: SparkSession, ranks_file: str):
    """A function of a text column: its number of tokens (null: 0).

    ``ranks_file`` lists base64 tokens with their ranks. The session's driver
    reads it; tasks get the 50,000 or so entries from there. Long texts are
    encoded in parts.
    """
    shared = spark.sparkContext.broadcast(BytePairs(ranks_file))

    @F.arrow_udf("bigint")
    def length(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.count(x.as_py() or "") for x in column], pa.int64())

    return length


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Documents of each length, with the totals for that length as context limit.

    Returns a row for each length that occurs: ``docs`` of just that length;
    ``docs_within`` and ``tokens_within`` the limit; ``docs_beyond`` it;
    ``tokens_cut``, the tokens that remain when longer ones are cut off;
    ``quantile``, the share of documents within. An empty table has no rows.
    """
    counts = jobs.stored(docs.select(length.alias("length")).groupBy("length").agg(F.count("*").alias("docs")),
                         "length-histogram").withColumn("block", F.floor(F.col("length") / BLOCK))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum(F.col("docs") * F.col("length")).alias("t"))
              .select("block", F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("docs_before"),
                      F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
                      F.sum("d").over(every).alias("total")))
    upto = Window.partitionBy("block").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    within = counts.join(blocks, "block").select(
        "length", "docs", "total", (F.col("docs_before") + F.sum("docs").over(upto)).alias("docs_within"),
        (F.col("tokens_before") + F.sum(F.col("docs") * F.col("length")).over(upto)).alias("tokens_within"))
    beyond = F.col("total") - F.col("docs_within")
    return within.select("length", "docs", "docs_within", "tokens_within", beyond.alias("docs_beyond"),
                         (F.col("tokens_within") + beyond * F.col("length")).alias("tokens_cut"),
                         (F.col("docs_within") / F.col("total")).alias("quantile"))


def tokens_at(histogram: DataFrame, limit: int) -> int:
    """Tokens of the corpus with every document cut off at ``limit`` tokens."""
    below = histogram.filter(F.col("length") <= limit).agg(F.max_by("tokens_within", "length"), F.max_by("docs_beyond", "length")).first()
    if below[0] is None:
        return limit * (histogram.agg(F.sum("docs")).first()[0] or 0)
    return below[0] + limit * below[1]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    return histogram.filter(F.col("quantile") >= share).agg(F.min("length")).first()[0]


def corpus_lengths(spark: SparkSession, root: str) -> DataFrame:
    """The length histogram of all documents below ``root``, in tokens of the
    50k byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    docs = jobs.table(jobs.python_ready(spark.range(0)), root, "documents")
    length = token_length(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return length_histogram(docs, length("text"))
