"""What the corpus jobs share: reading tables, stored intermediates, folds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.session import scratch_path, ship_package


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    What reads it twice doesn't compute it twice, and an executor that is lost
    takes none of it along.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame, name: str) -> None:
    """Deletes the folder that ``stored`` has written for ``df`` in this run."""
    spark = df.sparkSession
    for file in df.inputFiles()[:1]:
        folder = file.rsplit("/", 1)[0]
        if f"/scratch/{name}-" in folder:
            path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(folder))
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row, from its id as text (no id: that of an empty text)."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def python_ready(df: DataFrame) -> SparkSession:
    """The session of ``df``, with this package importable in Python tasks."""
    ship_package(df.sparkSession)
    return df.sparkSession
