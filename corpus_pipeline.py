"""From raw documents to training batches, in five stages.

Each stage works on all that the one before it kept. All but the last return
the columns of ``documents``; the last returns the batches with their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadlake.llm import decontamination, jobs, near_duplicates, packing, pseudonyms, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds toxic go."""
    return toxicity.without_toxic(docs, jobs.table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, at least 80 % alike, stays."""
    return near_duplicates.without_near_duplicates(docs, alike=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a test item go."""
    return decontamination.without_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal values get pseudonyms of the same format."""
    return pseudonyms.pseudonymised(docs, pseudonyms.secret_key(spark))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents fill batches of similar length, which carry the cleaned text."""
    return packing.pack(docs, packing.byte_tokens(), content=packing.byte_content())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", replace_personal_values),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; each result is stored for the next.

    A stored result is deleted once the next one is there, so texts with
    personal values don't outlast the run.
    """
    docs, before = jobs.table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        kept = jobs.stored(stage(spark, docs, sf_dir), name)
        if before:
            jobs.discard(docs, before)
        docs, before = kept, name
    return STAGES[-1][1](spark, docs, sf_dir)
