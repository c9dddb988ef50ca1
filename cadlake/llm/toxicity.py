"""A toxicity classifier from confirmed toxic examples and unlabelled text.

Few documents have labels, and only "toxic" is a label to rely on. The
classifiers are therefore learnt with the non-negative positive-unlabelled
risk: the loss of unlabelled texts as negatives, corrected by the share of
toxic texts among them (the class prior), and kept from falling below zero.

A text is the set of its telling words and word stems, ``FEATURES`` at most:
those that are in more of the toxic texts than chance allows, and by the class
prior in toxic texts mostly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cadlake.llm import bytesview, jobs

FOLDS = 5
FEATURES = 2048
STEM = 8

# Documents that the classifiers learn from, at most: toxic ones, and
# unlabelled ones; each set is a random sample of all that there are.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 20_000, 40_000

# Classifiers, each with its own half of the sample; scores are their mean.
CLASSIFIERS = 4


def _terms(words: bytesview.Words) -> np.ndarray:
    """Two terms for each word, as hashes: the word, and its stem (the first ``STEM`` bytes of a longer one)."""
    stems = words.texts.range_hashes(words.starts, np.minimum(words.ends, words.starts + STEM))
    stems[words.ends - words.starts > STEM] ^= np.uint64(1)
    return np.stack([words.hashes(), stems], axis=1).ravel()


@F.arrow_udf(ArrayType(LongType()))
def _word_set(column: pa.Array) -> pa.Array:
    """The distinct terms of each text."""
    out = []
    for texts in bytesview.chunks(column):
        words = texts.words(bytesview.ALPHANUMERIC)
        terms = _terms(words).view(np.int64)
        out += [np.unique(terms[2 * a:2 * b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    return pa.array(out, pa.list_(pa.int64()))


def fit(row: np.ndarray, column: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400) -> np.ndarray:
    """Weights of a logistic classifier with non-negative PU risk; the last is the bias.

    ``row`` and ``column`` are the set entries of the 0/1 feature matrix.
    """
    n, width = len(toxic), FEATURES + 1
    row, column = np.concatenate([row, np.arange(n)]), np.concatenate([column, np.full(n, FEATURES)])
    weights, mean, square = np.zeros(width), np.zeros(width), np.zeros(width)
    weights[-1] = np.log(prior / (1 - prior))
    in_toxic, in_rest = toxic / max(toxic.sum(), 1), ~toxic / max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights[column], n)
        p = 1 / (1 + np.exp(-z))
        as_negative = np.logaddexp(0, z)
        if as_negative @ in_rest >= prior * (as_negative @ in_toxic):
            slope = prior * in_toxic * (p - 1) + in_rest * p - prior * in_toxic * p
        else:  # the corrected negative risk is below zero: step back from it
            slope = prior * in_toxic * p - in_rest * p
        gradient = np.bincount(column, slope[row], width)
        gradient[:-1] += 1e-5 * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


class Classifiers:
    """Feature words and, for each classifier, their weights."""

    def __init__(self, features: np.ndarray, weights: np.ndarray):
        self.features, self.weights = features, weights
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[features.view(np.uint64) >> np.uint64(48)] = True

    def entries(self, words: bytesview.Words) -> tuple[np.ndarray, np.ndarray]:
        """Text and feature of each distinct telling term of each text."""
        hashes = _terms(words)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        hashes = hashes[at].view(np.int64)
        feature = np.minimum(np.searchsorted(self.features, hashes), max(len(self.features) - 1, 0))
        real = self.features[feature] == hashes if len(self.features) else np.zeros(0, bool)
        pairs = np.unique(words.owners()[at[real] // 2] * FEATURES + feature[real])
        return pairs // FEATURES, pairs % FEATURES

    def scores(self, texts: bytesview.Texts) -> np.ndarray:
        row, column = self.entries(texts.words(bytesview.ALPHANUMERIC))
        z = [np.bincount(row, w[column], len(texts)) + w[-1] for w in self.weights]
        return np.mean(1 / (1 + np.exp(-np.clip(z, -500, 500))), axis=0)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> Classifiers:
    """Learn from ``docs`` whose fold isn't 0; ``labels`` has the ids of labelled ones.

    The words to go by are chosen from counts over all these texts; only the
    weights are fitted on a sample. Only label 1 marks examples. The class prior is the share of label 1 among
    the labelled rows. Rows without an id or text teach nothing. Without any
    toxic example every text scores the prior.
    """
    spark = jobs.python_ready(docs)
    known = (labels.filter((jobs.fold(id_column, FOLDS) != 0) & F.col(label_column).isNotNull())
             .groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label_column).cast("int")).alias("toxic")))
    positives, total = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    prior = min(max(positives / max(total, 1), 1e-3), 0.5)
    texts = docs.filter(jobs.fold(id_column, FOLDS) != 0).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    rows = texts.count()
    order = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    # Stored, the ids have a known size: Spark sends few of them to every task, and the texts stay where they are.
    toxic_ids = jobs.stored(known.filter("toxic = 1").select("id"), "toxic-ids")
    every_toxic = texts.join(toxic_ids, "id", "left_semi")
    toxic = every_toxic.filter(order < TOXIC_SAMPLE / max(positives, 1)).select(F.lit(True).alias("toxic"), "text")
    rest = texts.filter(order < UNLABELLED_SAMPLE / max(rows, 1)).select(F.lit(False).alias("toxic"), "text")
    sample = jobs.stored(toxic.unionByName(rest).select(F.monotonically_increasing_id().alias("row"), "toxic",
                                                        _word_set("text").alias("words")), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        bias = np.zeros((1, FEATURES + 1))
        bias[0, -1] = np.log(prior / (1 - prior))
        return Classifiers(np.zeros(0, np.int64), bias)
    counts = jobs.stored(
        every_toxic.select(F.lit(True).alias("toxic"), F.explode(_word_set("text")).alias("word"))
        .unionByName(texts.select(F.lit(False).alias("toxic"), F.explode(_word_set("text")).alias("word")))
        .groupBy("word").agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")), "toxic-words")
    sizes = {True: every_toxic.count(), False: rows}
    # Words that are commoner in toxic texts than chance allows: the Chernoff
    # bound on the probability, over all words, that an even word looks so.
    share = sizes[True] / (sizes[True] + sizes[False])
    both = F.col("a") + F.col("b")
    chance = (F.col("a") * F.log(F.col("a") / both / share)
              + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / both / (1 - share))).otherwise(0.0))
    mostly_toxic = prior * F.col("a") / sizes[True] > 0.5 * F.col("b") / sizes[False]
    telling = counts.filter(mostly_toxic & (F.col("a") > share * both) & (chance > float(np.log(100 * max(counts.count(), 1)))))
    features = np.sort(telling.orderBy(chance.desc(), "word").limit(FEATURES).toArrow()["word"].to_numpy())
    places = spark.sparkContext.broadcast(features)

    @F.arrow_udf("array<int>")
    def chosen(column: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(np.isin(places.value, x.values.to_numpy())) for x in column], pa.list_(pa.int32()))

    learnt = spark.sparkContext.broadcast(
        sample.select("toxic", chosen("words").alias("features")).toArrow().combine_chunks())

    def fit_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = learnt.value
        lists = table["features"].combine_chunks()
        offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        labels = table["toxic"].to_numpy()
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                keep = np.random.default_rng(seed).random(len(labels)) < 0.5
                row = np.repeat(np.cumsum(keep) - 1, np.diff(offsets))
                inside = np.repeat(keep, np.diff(offsets))
                weights = fit(row[inside], flat[inside], labels[keep], prior)
                yield pa.RecordBatch.from_arrays([pa.array([seed]), pa.array([weights.tolist()])], ["id", "weights"])

    fitted = (spark.range(0, CLASSIFIERS, 1, CLASSIFIERS).mapInArrow(fit_one, "id long, weights array<double>")
              .orderBy("id").toArrow())
    return Classifiers(features, np.array(fitted["weights"].to_pylist()))


def toxicity(spark: SparkSession, model: Classifiers):
    """A function of a text column: the probability that the text is toxic (null: as an empty text)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.scores(texts) for texts in bytesview.chunks(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score


def score_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``held_out`` (nothing was learnt from it), score and prediction."""
    score = toxicity(docs.sparkSession, train(docs, labels, id_column, text_column))
    return (docs.select(F.col(id_column).alias("id"), (jobs.fold(id_column, FOLDS) == 0).alias("held_out"),
                        score(F.col(text_column)).alias("score"))
            .select(F.col("id").alias(id_column), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't predicted toxic, with all their columns."""
    score = toxicity(docs.sparkSession, train(docs, labels, id_column, text_column))
    return docs.filter(score(F.col(text_column)) < 0.5)


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root``, learnt from its ``labels``."""
    return score_documents(jobs.table(spark, root, "documents"), jobs.table(spark, root, "labels"))
