"""Sides of joins that many rows meet, stored before they are used.

A side derived from small tables (the geography master, the list of short
members) is usually tiny, but the plan doesn't show it. Written and read
back, it has a known size: Spark broadcasts it if it is small, and shuffles
both sides if it isn't. Every call writes anew, so changed source files are
seen at the next call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadlake.session import scratch_path


def stored_side(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the checkpoint folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
