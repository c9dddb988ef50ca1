"""Schema checks and reports on hand-written rows, made up for the tests."""

from __future__ import annotations

import pytest

from cadlake.config import FINAL_CONTRACT
from cadlake.operators import diagnostics
from cadlake.plans import queries as q
from tests.conftest import tables_root


def test_sample_holds_rows_without_a_name(spark):
    rows = [(f"{k:08}", "SP", "0001", name) for k, name in enumerate(["A", None, " ", "B", "", None])]
    table = spark.createDataFrame(rows, "CNPJ_COMPLETO string, UF string, COD_MUN_RFB string, NOME_MUNICIPIO string")
    assert [int(r.CNPJ_COMPLETO) for r in diagnostics.sample_missing(table).collect()] == [1, 2, 4, 5]
    assert [int(r.CNPJ_COMPLETO) for r in diagnostics.sample_missing(table, 2).collect()] == [1, 2]


def test_published_columns_are_those_of_the_contract(spark):
    rows = q.inspect_published_schema(spark, tables_root("sf0.001")).collect()
    assert [(r.position, r.column_name, r.data_type) for r in rows] == [
        (k, f.name, f.dataType.simpleString()) for k, f in enumerate(FINAL_CONTRACT.fields, 1)]
