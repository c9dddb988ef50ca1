"""The published set: the final table with its summaries and a sample, as one release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadlake.config import DEFAULT_RULES, FINAL_CONTRACT, Rules
from cadlake.operators import diagnostics
from cadlake.operators.gold import assert_contract
from cadlake.sinks import releases, writers

SUMMARIES = ("summary_by_city", "distribution_by_activity", "distribution_by_state")


def export_assets(final: DataFrame, root: str, codec: str = "zstd", sample_rows: int = 100,
                  contract: T.StructType = FINAL_CONTRACT, release: str = "final", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the final table, its city, activity and state summaries and a
    CSV sample as a release under ``root``; returns (asset, row_count) read back
    from the written files.

    On a schema mismatch nothing is written. If a check or a write fails, the
    job fails too, and readers keep the last good release with its summaries.
    The table is written once and the summaries are computed from that copy.
    """
    assert_contract(final, contract)
    spark = final.sparkSession

    def summaries(folder: str) -> None:
        table = spark.read.parquet(f"{folder}/base")
        writers.write_parquet(diagnostics.summary_by_city(table), f"{folder}/summary_by_city", codec)
        writers.write_parquet(diagnostics.distribution_by_activity(table, top=4), f"{folder}/distribution_by_activity", codec)
        writers.write_parquet(diagnostics.distribution_by_state(table), f"{folder}/distribution_by_state", codec)
        writers.write_sample(table, f"{folder}/sample", sample_rows)

    done = releases.publish(final, root, release, rules, contract, then=summaries)
    if done.outcome != "published":
        raise ValueError(f"release {release} was {done.outcome}: {done.broken_checks or done.detail}")

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("asset"), "row_count")

    out = counted("base", spark.read.parquet(f"{done.folder}/base"))
    for name in SUMMARIES:
        out = out.unionByName(counted(name, spark.read.parquet(f"{done.folder}/{name}")))
    return out.unionByName(counted("sample", writers.read_sample(spark, f"{done.folder}/sample", final.columns)))


def published_folder(spark: SparkSession, root: str) -> str:
    """Where the current release lies: ``base``, the summaries and ``sample``."""
    return releases.current(spark, root).folder
