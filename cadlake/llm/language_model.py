"""Scores every document by a byte-level language model learnt from the corpus.

The model is context-tree weighting (``context_tree``): for every byte it
mixes the estimates of all context depths, which gives each text's code
length. Beside it stands a unigram word model, as a base to compare with.

Both learn from all documents outside the held-out fold, and both grow with
the corpus: every context and every word has its own entry. Counting passes
over the corpus once, and Spark sums the counts. The contexts are then spread
by their nearest bytes, and each part of the tree is weighed by itself.
Entries that make up a certain share of the corpus, so that their number is
bounded, are sent to the tasks that score; the others are joined by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import bytesview, context_tree, jobs

FOLDS = 10

# Words, and bytes with their context, that make up at least this share of the
# corpus are sent to every task (at most so many, 12 bytes each); rarer ones
# are joined.
WORD_RESOLUTION = 1 << 22
CONTEXT_RESOLUTION = 1 << 23

# Words are known by hashes with this bit set. Keys of contexts are smaller.
WORD_BIT = 1 << 62

# Bytes of text that are worked on together; the work arrays take about 75 times that.
PIECE = 1 << 19

# Bits for the place of a text among those worked on together. A context's key fits beside it.
TEXT_BITS = (bytesview.CHUNK_TEXTS - 1).bit_length()

# Distinct keys a task gathers before it passes them on.
HELD_KEYS = 1 << 22


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(np.concatenate([n for _, n in parts])[order], first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and of bytes with their context.

    Held-out texts only name the contexts that need a prediction: they count 0.
    """
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def passed_on() -> Iterator[pa.RecordBatch]:
        keys, counts = _merged(parts)
        parts.clear()
        for k in range(0, len(keys), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(keys[k:k + (1 << 17)]),
                                              pa.array(counts[k:k + (1 << 17)].astype(np.int64))], ["key", "n"])

    for batch in batches:
        for held_out in (False, True):
            for texts in bytesview.chunks(batch.filter(pc.equal(batch.column(1), held_out)).column(0), size=PIECE):
                keys, counts = context_tree.distinct(context_tree.pair_keys(texts)[0])
                parts.append((keys, counts * (not held_out)))
                if not held_out:
                    parts.append(context_tree.distinct(_word_keys(texts.words(bytesview.SPACED))))
                if sum(len(k) for k, _ in parts) > HELD_KEYS:
                    parts[:] = [_merged(parts)]
                    if len(parts[0][0]) > HELD_KEYS // 2:
                        yield from passed_on()
    if parts:
        yield from passed_on()


def _word_keys(words: bytesview.Words) -> np.ndarray:
    return words.hashes().view(np.int64) | WORD_BIT


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and counts, cut only where the nearest bytes of the context change."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, counts = (column.to_numpy() for column in batch.columns)
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1] >> context_tree.BELOW_SPLIT << context_tree.BELOW_SPLIT))
        if held and (last or held[-1][0][-1] >> context_tree.BELOW_SPLIT != keys[0] >> context_tree.BELOW_SPLIT):
            held.append((keys[:last], counts[:last]))
            yield tuple(np.concatenate(column) for column in zip(*held))
            held = []
        elif last:
            yield keys[:last], counts[:last]
        held.append((keys[last:], counts[last:]))
    if held:
        yield tuple(np.concatenate(column) for column in zip(*held))


def _predictions(pairs: DataFrame) -> DataFrame:
    """``pairs`` (key, n) with ``log``, the log10 probability of each byte after its context.

    Only the nodes above the split meet on the driver; the alphabet bounds their number.
    """
    part = F.shiftright("key", context_tree.BELOW_SPLIT)
    spread = pairs.select("key", "n").repartition(part).sortWithinPartitions("key")

    def upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _whole_parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in context_tree.sums_below(keys, counts)],
                                             ["node", "zeros", "ones", "below"])

    nodes = spread.mapInArrow(upwards, "node long, zeros double, ones double, below double").toArrow()
    above = pairs.sparkSession.sparkContext.broadcast(
        context_tree.mix_above(*(nodes[c].to_numpy() for c in ("node", "zeros", "ones", "below"))))

    def downwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _whole_parts(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(counts), pa.array(context_tree.byte_logs(keys, counts, above.value).astype(np.float32))],
                ["key", "n", "log"])

    return jobs.stored(spread.mapInArrow(downwards, "key long, n long, log float"), "predictions")


class _Frequent:
    """The logs of frequent keys, for sums over each text."""

    def __init__(self, rows: pa.Table):
        order = np.argsort(rows["key"].to_numpy())
        self.keys, self.logs = rows["key"].to_numpy()[order], rows["log"].to_numpy()[order].astype(np.float32)

    def in_order(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logs of sorted keys (0 for others), and which of them are found. Equal keys are looked up once."""
        if not len(self.keys) or not len(keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        new = np.diff(keys, prepend=keys[0] - 1) != 0
        own = keys[new]
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        found, place = self.keys[at] == own, np.cumsum(new) - 1
        return np.where(found, self.logs[at], 0).astype(np.float64)[place], found[place]

    def sums(self, keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text, the sum of the logs found and their number; then the places of all others."""
        if not len(self.keys):
            return np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1, np.int64), np.arange(len(keys))
        order, at = np.argsort(keys), np.empty(len(keys), np.int64)
        at[order] = np.minimum(np.searchsorted(self.keys, keys[order]), len(self.keys) - 1)  # quicker in order
        found = self.keys[at] == keys
        logs = np.concatenate([[0], np.cumsum(np.where(found, self.logs[at], 0), dtype=np.float64)])
        return np.diff(logs[bounds]), np.diff(np.concatenate([[0], np.cumsum(found)])[bounds]), np.flatnonzero(~found)


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its log10 probability under both models.

    Returns the id, ``held_out`` (the models didn't learn from this row),
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigram words), ``score`` (the bytes of
    the words, by context-tree weighting) and ``bits_per_byte``.

    A null text is an empty one: only its end is scored. Rows without an id
    are held out. Repeated rows are scored, and learnt from, each for itself.
    Without any rows to learn from, all bytes are equally likely.
    """
    spark = jobs.python_ready(docs)
    held_out = (jobs.fold(id_column, FOLDS) == 0).alias("held_out")
    counts = jobs.stored(docs.select(text_column, held_out).mapInArrow(_count, "key long, n long")
                         .groupBy("key").agg(F.sum("n").alias("n")), "corpus-counts")
    is_word = F.col("key").bitwiseAND(F.lit(WORD_BIT)) != 0
    words = counts.filter(is_word).withColumn("log", F.log10(F.col("n") + 0.1))
    ends = docs.filter(~held_out).count()
    n_words, distinct, n_bytes = counts.agg(F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)), F.count_if(is_word),
                                            F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0))).first()
    total, distinct = n_words + ends, distinct + (ends > 0)
    contexts = _predictions(counts.filter(~is_word))
    frequent_word = F.col("n") * WORD_RESOLUTION >= total
    frequent_context = (F.col("n") > 0) & (F.col("n") * CONTEXT_RESOLUTION >= n_bytes)
    model = spark.sparkContext.broadcast((_Frequent(contexts.filter(frequent_context).select("key", "log").toArrow()),
                                          _Frequent(words.filter(frequent_word).select("key", "log").toArrow())))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context_logs, word_logs = model.value
        for batch in batches:
            for texts in bytesview.chunks(batch.column(3), size=PIECE):
                keys, bounds = context_tree.pair_keys(texts)
                # Each text has each of its contexts once, with how often it occurs there.
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                pairs, times = context_tree.distinct(keys << TEXT_BITS | owner)
                keys, text = pairs >> TEXT_BITS, pairs & (1 << TEXT_BITS) - 1
                logs, frequent = context_logs.in_order(keys)
                score = np.bincount(text, logs * times, len(texts))
                rare = np.flatnonzero(~frequent)
                rare = rare[np.argsort(text[rare], kind="stable")]
                found = texts.words(bytesview.SPACED)
                hashes = _word_keys(found)
                sums, known, others = word_logs.sums(hashes, found.bounds)
                part = batch.slice(texts.first, len(texts))
                context_at = np.searchsorted(text[rare], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(found.counts() + 1), pa.array(known),
                     pa.array(sums), pa.array(score), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(context_at, pa.array(keys[rare])),
                     pa.ListArray.from_arrays(context_at, pa.array(times[rare].astype(np.int32))),
                     pa.ListArray.from_arrays(np.searchsorted(others, found.bounds).astype(np.int32), pa.array(hashes[others]))],
                    ["row", "id", "held_out", "n_tokens", "known", "word_logs", "score", "coded", "contexts", "times", "words"])

    id_type = docs.schema[id_column].dataType.simpleString()
    scored = jobs.stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), held_out,
                    F.col(text_column).alias("text"))
        .mapInArrow(scores, f"row long, id {id_type}, held_out boolean, n_tokens long, known long, word_logs double, score double, "
                            "coded long, contexts array<long>, times array<int>, words array<long>"), "scored")
    rare_contexts = (scored.select("row", F.explode(F.arrays_zip("contexts", "times")).alias("rare"))
                     .select("row", F.col("rare.contexts").alias("key"), F.col("rare.times").alias("times"))
                     .join(contexts.filter(~frequent_context).select("key", "log"), "key")
                     .groupBy("row").agg(F.sum(F.col("log").cast("double") * F.col("times")).alias("rare_score")))
    rare_words = (scored.select("row", F.explode("words").alias("key"))
                  .join(words.filter(~frequent_word).select("key", "log"), "key", "left")
                  .groupBy("row").agg(F.sum(F.coalesce("log", F.log10(F.lit(0.1)))).alias("rare_logs"),
                                      F.count("log").alias("rare_known")))
    norm = float(np.log10(total + 0.1 * (distinct + 1)))
    score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return (scored.drop("contexts", "times", "words").join(rare_contexts, "row", "left").join(rare_words, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.lit(float(np.log10(ends + 0.1)))
         - F.col("n_tokens") * F.lit(norm)).alias("base_score"),
        score.alias("score"), (-score / F.lit(float(np.log10(2))) / F.col("coded")).alias("bits_per_byte")))


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scores of all documents of the corpus below ``root``."""
    return score_documents(jobs.table(spark, root, "documents"))
