"""Named Parquet tables under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REGISTER_TABLES = ("estab_lines", "landing_files", "mun_lookup", "ibge_areas", "geo_exceptions")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the scan stays lazy so filters and column
    pruning reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a published Parquet table."""
    return spark.read.parquet(path)


def query_published(spark: SparkSession, path: str, sql: str, view: str = "gold") -> DataFrame:
    """Ad hoc SQL over a published table, registered as the temporary view
    ``view`` (for example ``SELECT * FROM gold WHERE UF = 'SP'``)."""
    spark.read.parquet(path).createOrReplaceTempView(view)
    return spark.sql(sql)
