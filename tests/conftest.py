"""Shared fixtures: one local Spark session and DuckDB views per table folder.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` (and ``odd``) comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

REGISTER_TABLES = ("estab_lines", "landing_files", "mun_lookup", "ibge_areas", "geo_exceptions")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_root(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cadlake-test-checkpoints-")
    session = (SparkSession.builder.master("local[*]")
               .appName("cadlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


_duck = {}


def duck(folder: str):
    """A DuckDB connection with the register tables of ``folder`` as views."""
    import duckdb

    if folder not in _duck:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in REGISTER_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_root(folder)}/{t}.parquet')")
        _duck[folder] = con
    return _duck[folder]
