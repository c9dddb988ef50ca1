"""Writers for published tables."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str, codec: str = "zstd", fallback: str | None = None,
                  mode: str = "overwrite") -> str:
    """Write compressed Parquet; where the location fails, write to ``fallback`` instead.
    Returns the location actually written.

    An error in the data, such as a failed check or cast, is raised at once: it
    would fail at the fallback too. PySpark has exceptions of its own for
    these; storage errors come as plain Java errors.
    """
    try:
        df.write.mode(mode).option("compression", codec).parquet(path)
        return path
    except Py4JJavaError as exc:
        if fallback is None:
            raise
        log.warning("writing %s failed (%s); writing to %s", path, exc, fallback)
        df.write.mode(mode).option("compression", codec).parquet(fallback)
        return fallback


def with_month_partitions(df: DataFrame, column: str = "mes_competencia") -> DataFrame:
    """Add string ``ano`` and zero-padded ``mes`` taken from a YYYY-MM column."""
    return df.withColumns({
        "ano": F.substring(F.col(column), 1, 4),
        "mes": F.lpad(F.substring(F.col(column), 6, 2), 2, "0"),
    })


def write_partitioned(df: DataFrame, root: str, column: str = "mes_competencia", codec: str = "zstd",
                      months: list[str] | None = None) -> str:
    """Publish under ``ano=YYYY/mes=MM``; only the months present in ``df``, and
    those named in ``months`` (``YYYY-MM``), are replaced; every other month stays.

    A named month without rows becomes empty. Rows are gathered by month, and
    Spark splits large months over several tasks.
    """
    out = with_month_partitions(df, column)
    before = _stored_files(df, root) if months else set()
    (out.hint("rebalance", "ano", "mes").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", codec)
     .partitionBy("ano", "mes").parquet(root))
    # A file of an earlier run that is still there: this run has no rows for its month.
    left = before & _stored_files(df, root) if before else set()
    for month in months or []:
        folder = f"ano={month[:4]}/mes={month[5:]}"
        if any(f"/{folder}/" in file for file in left):
            df.limit(0).write.mode("overwrite").option("compression", codec).parquet(f"{root}/{folder}")
    return root


def _stored_files(df: DataFrame, root: str) -> set[str]:
    """The files of a month-partitioned table (none before its first write)."""
    try:
        return set(read_partitioned(df.sparkSession, root, df.schema).inputFiles())
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a month-partitioned table with ``ano`` and ``mes`` as strings."""
    full = T.StructType(schema.fields + [T.StructField("ano", T.StringType()), T.StructField("mes", T.StringType())])
    return spark.read.schema(full).parquet(root)


def write_sample(df: DataFrame, path: str, n: int = 100, key: str = "CNPJ_COMPLETO", sep: str = ",",
                 bom: bool = False, form: str = "csv") -> str:
    """The first ``n`` rows by key as one file: UTF-8 CSV with a header, or Parquet.
    ``bom`` prefixes the header with U+FEFF for spreadsheet tools."""
    sample = df.orderBy(F.col(key).asc_nulls_last()).limit(n)
    if form == "parquet":
        return write_parquet(sample.coalesce(1), path)
    if bom:
        first = sample.columns[0]
        sample = sample.withColumnRenamed(first, "﻿" + first)
    (sample.coalesce(1).write.mode("overwrite")
     .options(header=True, sep=sep, encoding="UTF-8", nullValue="", emptyValue="")
     .csv(path))
    return path


def read_sample(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Read a written sample back with every column as a string. CSV has no
    NULL, so an empty field (a NULL when written) reads back as ''."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.schema(schema).options(header=True, sep=sep, encoding="UTF-8").csv(path)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
