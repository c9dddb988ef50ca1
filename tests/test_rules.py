"""Format rules of raw records and the law tying the two final tables.

The records are made up for the test.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from cadlake.plans import queries as q
from tests.conftest import tables_root

RECORD_SCHEMA = ("file_path STRING, member_name STRING, line_no BIGINT, cnpj_basico STRING, "
                 "situacao_cadastral STRING, cnae_principal STRING, uf STRING, cod_mun_rfb STRING")


def test_latest_table_has_the_same_keys_and_never_an_earlier_month(spark):
    root = tables_root("sf0.01")
    assert os.path.isdir(root)
    first = q.dedup_first_final(spark, root).select("CNPJ_COMPLETO", F.col("MES_COMPETENCIA").alias("first"))
    latest = q.dedup_latest_final(spark, root).select("CNPJ_COMPLETO", F.col("MES_COMPETENCIA").alias("latest"))
    joined = first.join(latest, "CNPJ_COMPLETO", "full_outer")
    assert joined.where(F.col("first").isNull() | F.col("latest").isNull()).count() == 0
    assert joined.where(F.col("latest") < F.col("first")).count() == 0
    assert latest.count() == latest.select("CNPJ_COMPLETO").distinct().count()


def test_repair_takes_single_candidates_and_prefers_exact_ones(spark):
    from cadlake.operators import repair

    areas = spark.createDataFrame([(1, "São João"), (2, "Outra"), (3, "Terceira")], "cd_mun int, nm_mun string")
    found = spark.createDataFrame([
        ("0001", "SAO JOAO", "SP", 1, "SP", "found"), ("0001", "SAO JOAO", "RJ", 2, "MG", "fuzzy"),
        ("0002", "OUTRA", "SP", 2, "MG", "fuzzy"), ("0002", "OUTRA", "SP", 3, "RS", "fuzzy"),
        ("0003", "TERCEIRA", "RS", 3, "RS", "fuzzy"), ("0004", "NADA", "RS", None, None, "no match"),
    ], "COD_MUN_RFB string, NOME_MUN_RFB string, UF string, cd_mun int, nm_uf_sigla string, status string")
    got = {tuple(r) for r in repair.exceptions_from_suggestions(found, areas).collect()}
    assert got == {("0001", "SP", 1, "SP", "SAO JOAO"), ("0003", "RS", 3, "RS", "TERCEIRA")}
