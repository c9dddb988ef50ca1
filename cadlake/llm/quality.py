"""Quality rules whose cutoffs can't reject more than a few good documents.

A document is rejected where any of its signals (such as signs per word) is
above a cutoff. The cutoffs of all signals form steps from lenient to strict,
and labelled documents decide, per language, which step is used: one is
allowed when the exact binomial test shows that its cutoffs together reject at
most the permitted share of good documents. The tests share one error level
over all languages; within one, the steps are tested from lenient to strict,
up to the first that fails, which needs no further correction. Of the allowed
steps the most lenient one that rejects the most bad documents is used; where
none is proven safe, or none rejects any, the rules are off. With four
languages, some 110 good labelled documents are enough to prove a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import jobs

# Good documents that all rules together may reject, and the chance of being wrong about it.
FALSE_REJECTION = 0.04
ERROR = 0.05

# Signals (columns of ``signals``, per word) and their cutoffs at each step, from lenient to strict.
CUTOFFS = {
    "n_symbols": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "word_chars": (12.0, 11.0, 10.0, 9.0, 8.0, 7.0),
    "n_dup_lines": (0.3, 0.2, 0.15, 0.1, 0.05, 0.02),
    "n_repeat_words": (0.45, 0.4, 0.35, 0.3, 0.2, 0.1),
}

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS, MAX_REPEATED = 50, 0.5


def signals(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum: str = "lang") -> DataFrame:
    """Id, stratum and word statistics of each row of ``docs`` (a null text has no words).

    ``n_repeat_words`` counts the words inside any three-word window that
    occurs twice or more in the text.
    """
    # Each explode() of one element keeps the step before it from being computed again for every use.
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split("text", SPACE), "")
    rest = lambda array, n: F.slice(array, n, F.greatest(F.size(array) - (n - 1), F.lit(0)))
    # Windows are compared by 64-bit hashes, within one text only.
    hashed = lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))
    windows = F.zip_with(F.zip_with("hashes", rest("hashes", 2), hashed), rest("hashes", 3), hashed)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    twice = F.filter(F.zip_with("placed", rest("placed", 2), lambda a, b: F.when(a.w == b.w, F.array(a.i, b.i))),
                     lambda pair: pair.isNotNull())
    covered = F.array_distinct(F.flatten(F.transform(F.flatten("twice"), lambda i: F.sequence(i, i + 2))))
    return (docs.select(F.col(id_column).alias("id"), F.col(stratum).cast("string").alias("stratum"), text.alias("text"))
            .select("id", "stratum", "text", F.explode(F.array(words)).alias("words"))
            .select("id", "stratum", F.size("words").cast("long").alias("n_words"),
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    lines.alias("lines"), F.explode(F.array(F.transform("words", lambda w: F.xxhash64(w)))).alias("hashes"))
            .select("id", "stratum", "n_words", "word_chars", "n_symbols", F.explode(F.array(F.struct(
                "lines", F.slice(windows, F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))).alias("windows")))).alias("parts"))
            .select("id", "stratum", "n_words", "word_chars", "n_symbols",
                    (F.size("parts.lines") - F.size(F.array_distinct("parts.lines"))).cast("long").alias("n_dup_lines"),
                    # Most texts repeat no window, which is quicker to see than where they are.
                    F.when(F.size(F.array_distinct("parts.windows")) < F.size("parts.windows"), F.col("parts.windows"))
                    .otherwise(F.array().cast("array<bigint>")).alias("windows"))
            .select("*", F.explode(F.array(placed)).alias("placed")).drop("windows")
            .select("*", F.explode(F.array(twice)).alias("twice")).drop("placed")
            .withColumn("n_repeat_words", F.size(covered).cast("long")).drop("twice"))


def base_failed():
    """Texts that fail whatever the cutoffs: few words, or mostly repeated ones."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def most_rejections(good, share: float, error: float):
    """The largest number of ``good`` documents rejected at which a binomial
    test at level ``error`` still shows a rejection rate under ``share`` (-1: none).

    Sums the exact binomial probabilities of 0, 1, 2, ... rejections.
    """
    odds = F.log(F.lit(share / (1 - share)))
    start = F.struct((good * F.log(F.lit(1 - share))).alias("log_p"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("most"))

    def step(state, k):
        total = state["sum"] + F.exp(state["log_p"])
        following = state["log_p"] + F.log(F.greatest(good - k, F.lit(1)) / (k + 1)) + odds
        return F.struct(following.alias("log_p"), total.alias("sum"),
                        F.when(total <= error, k).otherwise(state["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(good * share)), start, step, lambda state: state["most"])


def cutoffs(measured: DataFrame, labels: DataFrame, label_id: str = "doc_id", label: str = "quality",
            false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """One row per stratum with its cutoff for each signal (null: the rules are off).

    ``labels`` has 1 for good and 0 for bad documents. Rows that fail
    ``base_failed`` are left out: the cutoffs are for the others.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(label_id).alias("id")).agg(F.min(label).alias("good"))
    judged = measured.filter(~base_failed()).join(known, "id")
    counts, steps = [F.count_if(F.col("good") == 1).alias("good")], list(zip(*CUTOFFS.values()))
    for i, limits in enumerate(steps):
        above = F.lit(False)
        for signal, limit in zip(CUTOFFS, limits):
            above |= F.col(signal) / F.col("n_words") > limit
        counts += [F.count_if(above & (F.col("good") == 1)).alias(f"good_{i}"),
                   F.count_if(above & (F.col("good") == 0)).alias(f"bad_{i}")]
    strata = jobs.stored(judged.groupBy("stratum").agg(*counts), "rejections")
    most = most_rejections(F.col("good"), false_rejection, error / max(strata.count(), 1))
    # Stricter steps reject no fewer, so all before the first failure are those within the limit.
    options = F.array(*(F.when((F.col(f"good_{i}") <= F.col("most")) & (F.col(f"bad_{i}") > 0),
                               F.struct(F.col(f"bad_{i}").alias("bad"), F.lit(-i).alias("lenient"),
                                        *(F.lit(limit).alias(f"max_{signal}") for signal, limit in zip(CUTOFFS, limits))))
                        for i, limits in enumerate(steps)))
    return (strata.withColumn("most", most).select("stratum", F.array_max(options).alias("chosen"))
            .select("stratum", *(F.col(f"chosen.max_{signal}") for signal in CUTOFFS)))


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          stratum: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its statistics, ``base_failed`` and ``kept``.

    Rows without a stratum, and those of strata without labels, only have to
    pass the base rules. Labels of repeated ids count once, as bad if any is.
    """
    measured = jobs.stored(signals(docs, id_column, text_column, stratum), "quality-signals")
    limits = cutoffs(measured, labels)
    passes = F.lit(True)
    for signal in CUTOFFS:
        passes &= F.coalesce(F.col(signal) / F.col("n_words") <= F.col(f"max_{signal}"), F.lit(True))
    return measured.join(limits, "stratum", "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & passes).alias("kept"))


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root``, judged by cutoffs from its ``labels``."""
    return judge(jobs.table(spark, root, "documents"), jobs.table(spark, root, "labels"))
