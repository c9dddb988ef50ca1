"""Batches of similar length with as little padding as possible.

Documents are cut into pieces of at most the model's context. A dynamic
program over the corpus-wide histogram of piece lengths chooses the bucket
boundaries that minimise padding. Inside each bucket, pieces in random but
repeatable order fill batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadlake.llm import jobs

CONTEXT = 4096
BUCKETS = 12
BATCH_TOKENS = 1 << 17

# Pieces that one task numbers; larger buckets are numbered in slices.
SLICE_ROWS = 50_000


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The padded lengths, ``buckets`` at most, that minimise padding in total.

    ``lengths`` are distinct and ascending. Takes time in proportion to their
    number squared, which the context length bounds.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # best[j]: padded size of the first j lengths in k buckets; cut[k][j]: where the last bucket starts.
    best, cuts = np.where(np.arange(n + 1) == 0, 0.0, np.inf), []
    for _ in range(min(buckets, n)):
        following, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            sizes = best[:j] + lengths[j - 1] * (before[j] - before[:j])
            cut[j] = np.argmin(sizes)
            following[j] = sizes[cut[j]]
        best = following
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        ends.append(int(lengths[j - 1]))
        j = cut[j]
    return ends[::-1]


def pack(docs: DataFrame, length: Column, id_column: str = "doc_id", context: int = CONTEXT,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, content: Column | None = None) -> DataFrame:
    """One row per piece: document, ``piece``, ``start`` and ``n_tokens`` in it,
    ``padded`` length (the bucket), ``batch`` in the bucket and ``slot`` in the batch.

    ``length`` is the number of tokens of a row; null and 0 make no piece.
    A batch holds ``batch_tokens / padded`` pieces, one at least; only the last
    of a bucket can be short. Repeated rows are packed each for itself.

    ``content`` is a binary column with one byte for each token (the end mark
    has none); with it, each piece carries its own part as ``content``.
    """
    whole = [] if content is None else [content.alias("content")]
    part = [] if content is None else [F.expr(f"substring(content, piece * {context} + 1, {context})").alias("content")]
    carried = [] if content is None else ["content"]
    cut = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / context).cast("int") - 1))
    pieces = jobs.stored(
        docs.select(F.col(id_column).alias("id"), length.cast("long").alias("n"), *whole).filter("n > 0")
        .select("id", "n", cut.alias("piece"), *carried)
        .select("id", "piece", (F.col("piece").cast("long") * context).alias("start"),
                F.least(F.lit(context), F.col("n") - F.col("piece").cast("long") * context).cast("int").alias("n_tokens"),
                F.xxhash64("id", "piece").alias("order"), *part), "pieces")
    # At most one row for each length up to the context.
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").toArrow()
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    ends = bucket_boundaries(lengths, counts, buckets)
    padded = F.lit(context)
    for end in reversed(ends):
        padded = F.when(F.col("n_tokens") <= end, end).otherwise(padded)
    slices = max(1, -(-int(counts.sum()) // SLICE_ROWS))
    sliced = pieces.withColumn("padded", padded).withColumn("slice", F.pmod(F.shiftright("order", 20), F.lit(slices)))
    earlier = Window.partitionBy("padded").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy("padded", "slice").agg(F.count("*").alias("rows"))
               .select("padded", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("padded", "slice").orderBy("order", "id", "piece")) - 1
    size = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded")))
    return (sliced.withColumn("place", place).join(offsets, ["padded", "slice"])
            .withColumn("place", F.col("place") + F.col("before"))
            .select(F.col("id").alias(id_column), "piece", "start", "n_tokens", "padded",
                    F.floor(F.col("place") / size).alias("batch"), F.pmod("place", size).cast("int").alias("slot"), *carried))


def byte_tokens(text_column: str = "text") -> Column:
    """The length of a text for a byte-level model: its UTF-8 bytes and an end mark."""
    return F.coalesce(F.octet_length(text_column), F.lit(0)) + 1


def byte_content(text_column: str = "text") -> Column:
    """What ``byte_tokens`` counts, without the end mark. A null text is an empty one."""
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary")


def corpus_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of all documents below ``root`` for a byte-level model."""
    return pack(jobs.table(spark, root, "documents"), byte_tokens())
