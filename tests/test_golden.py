"""Fifteen hand-written register rows with known outcomes for filtering,
enrichment, deduplication and failure causes.

All rows, codes and names are made up for the test; only their shapes
follow the register.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import types as T

from cadlake.config import LINES_SCHEMA
from cadlake.plans import queries as q

# (key, status, primary, secondary, state, code, month)
GOLDEN = [
    ("00000001", "02", "5211701", None, "SP", "2001", "01"),
    ("00000001", "02", "5211701", None, "SP", "2001", "02"),
    ("00000002", '"02"', "4781400", "4930202,5250801", " mg ", "2002", "01"),
    ("00000003", "02", "5320202", "5310501,5320201", "RJ", "5875", "01"),
    ("00000004", "02", "4930201", None, "PA", "529", "01"),
    ("00000005", "02", "5250803", "4781400", "RS", "1002", "01"),
    ("00000005", "02", "5250803", None, "PI", "1001", "01"),
    ("00000006", "02", "5211799", None, "EX", "9707", "01"),
    ("00000007", "02", "5211702", None, "MG", "3869", "01"),
    ("00000008", "02", "5250804", None, "SP", "9999", "01"),
    ("00000009", "02", "4729699", "4732600, 5250802", "SP", "2001", "01"),
    ("00000010", "04", "5211701", None, "SP", "2001", "01"),
    ("00000011", "02", "4781400", "15211701,52117010", "SP", "2001", "01"),
    (None, "02", "5211701", None, "SP", "2001", "01"),
    ("00000012", "02", "4781400", None, "SP", "2001", "01"),
]

LOOKUP = [("2001", "SAO PAULO"), ("2002", "BELO HORIZONTE"), ("5875", "PARATI"), ("529", "SANTA ISABEL DO PARA"),
          ("1001", "BOM JESUS"), ("1002", "BOM JESUS"), ("3869", "MALHADA DE PEDRAS"), ("9707", "EXTERIOR")]
AUTHORITY = [(3550308, "São Paulo", "SP", 35, "Estado SP", 1500.0), (3106200, "Belo Horizonte", "MG", 31, "Estado MG", 330.0),
             (3300001, "Paraty", "RJ", 33, "Estado RJ", 900.0), (1500001, "Santa Izabel do Pará", "PA", 15, "Estado PA", 700.0),
             (2200001, "Bom Jesus", "PI", 22, "Estado PI", 5400.0), (4300001, "Bom Jesus", "RS", 43, "Estado RS", 2600.0),
             (2900001, "Malhada de Pedras", "BA", 29, "Estado BA", 550.0)]
EXCEPTIONS = [("5875", "RJ", 3300001, "RJ", "PARATY")]


def _line(key, status, primary, secondary, state, code) -> bytes:
    fields = ['""'] * 30
    fields[0] = "" if key is None else f'"{key}"'
    fields[5] = f'"{status}"' if not status.startswith('"') else status
    fields[11] = f'"{primary}"'
    fields[12] = "" if secondary is None else f'"{secondary}"'
    fields[19] = f'"{state}"'
    fields[20] = f'"{code}"'
    return ";".join(fields).encode("latin-1")


@pytest.fixture(scope="module")
def golden_root(spark):
    root = tempfile.mkdtemp(prefix="cadlake-golden-")
    lines = [(f"ano=2025/mes={m}/Estabelecimentos000.zip", "K0000.Y0.ESTABELE", i + 1, _line(*row[:6]))
             for i, row in enumerate(GOLDEN) for m in [row[6]]]
    spark.createDataFrame(lines, LINES_SCHEMA).write.parquet(os.path.join(root, "estab_lines.parquet"))
    spark.createDataFrame(LOOKUP, "cod_mun_rfb STRING, nome_mun_rfb STRING").write.parquet(
        os.path.join(root, "mun_lookup.parquet"))
    spark.createDataFrame(AUTHORITY, "cd_mun INT, nm_mun STRING, nm_uf_sigla STRING, cd_uf INT, nm_uf STRING, "
                                     "ar_mun_2025 DOUBLE").write.parquet(os.path.join(root, "ibge_areas.parquet"))
    spark.createDataFrame(EXCEPTIONS, "cod_mun_rfb STRING, uf_rfb STRING, codigo_ibge_7 INT, uf_ibge STRING, "
                                      "nome_municipio_ibge STRING").write.parquet(os.path.join(root, "geo_exceptions.parquet"))
    landed = [(f"ano=2025/mes={m}/Estabelecimentos000.zip", datetime.datetime(2025, int(m) + 1, 15)) for m in ("01", "02")]
    spark.createDataFrame(landed, T.StructType([T.StructField("file_path", T.StringType()),
                                                T.StructField("landed_at", T.TimestampType())])).write.parquet(
        os.path.join(root, "landing_files.parquet"))
    return root


def test_silver_keeps_eleven_rows(spark, golden_root):
    rows = q.build_silver(spark, golden_root).collect()
    assert len(rows) == 11
    assert {r.uf for r in rows if r.cnpj_basico == "00000002"} == {"MG"}
    assert {r.cod_mun_rfb for r in rows if r.cnpj_basico == "00000004"} == {"0529"}


def test_regex_match_misses_code_after_comma_space(spark, golden_root):
    keys = {r.line_no for r in q.match_codes_regex(spark, golden_root).collect()}
    tokens = {r.line_no for r in q.match_codes_tokens(spark, golden_root).collect()}
    assert 11 in tokens and 11 not in keys
    assert 13 not in tokens and 13 not in keys
    assert len(tokens) == 13 and len(keys) == 12


def test_master_has_ten_rows_and_the_exception_wins(spark, golden_root):
    master = q.build_geo_master(spark, golden_root).collect()
    assert len(master) == 10
    parati = [r for r in master if r.cod_mun_rfb == "5875"]
    assert [(r.uf_ibge, r.codigo_ibge_7, r.area_km2) for r in parati] == [("RJ", 3300001, 900.0)]
    abroad = [r for r in master if r.cod_mun_rfb == "9707"]
    assert [(r.uf_ibge, r.codigo_ibge_7) for r in abroad] == [("EX", None)]


def test_enrichment(spark, golden_root):
    gold = {(r.cnpj_basico, r.uf, r.mes_competencia): r for r in q.enrich_gold(spark, golden_root).collect()}
    assert len(gold) == 11
    assert gold[("00000001", "SP", "2025-01")].codigo_ibge_7 == 3550308
    assert gold[("00000002", "MG", "2025-01")].nome_municipio_rfb == "BELO HORIZONTE"
    assert gold[("00000003", "RJ", "2025-01")].codigo_ibge_7 == 3300001
    assert gold[("00000004", "PA", "2025-01")].nome_municipio_rfb is None
    assert gold[("00000005", "RS", "2025-01")].codigo_ibge_7 == 4300001
    assert gold[("00000005", "PI", "2025-01")].codigo_ibge_7 == 2200001
    assert (gold[("00000006", "EX", "2025-01")].nome_municipio_rfb, gold[("00000006", "EX", "2025-01")].codigo_ibge_7) == ("EXTERIOR", None)
    assert gold[("00000007", "MG", "2025-01")].codigo_ibge_7 is None
    assert gold[("00000008", "SP", "2025-01")].codigo_ibge_7 is None


def test_final_keeps_first_row_per_company(spark, golden_root):
    final = {r.CNPJ_COMPLETO: r for r in q.dedup_first_final(spark, golden_root).collect()}
    assert len(final) == 9
    assert final["00000001"].MES_COMPETENCIA == "2025-01"
    assert (final["00000005"].UF, final["00000005"].CODIGO_IBGE_7) == ("PI", 2200001)
    latest = {r.CNPJ_COMPLETO: r for r in q.dedup_latest_final(spark, golden_root).collect()}
    assert latest["00000001"].MES_COMPETENCIA == "2025-02"


def test_counts_and_causes(spark, golden_root):
    ov = q.match_overlap(spark, golden_root).first()
    assert (ov.total, ov.primary_matches, ov.secondary_matches, ov.both_matches, ov.consistent) == (11, 9, 3, 1, True)
    nulls = q.null_overlap(spark, golden_root).first()
    assert (nulls.missing_name, nulls.missing_code) == (3, 4)
    causes = {r.cause: r.rows for r in q.classify_join_failures(spark, golden_root).collect()}
    assert causes == {"exterior": 1, "unknown_code": 1, "name_mismatch": 1, "state_mismatch": 1}
    assert sum(causes.values()) == q.filter_missing_geography(spark, golden_root).count()
    assert q.duplicate_groups(spark, golden_root).first().groups == 1


def test_repair_loop_adds_unambiguous_exceptions(spark, golden_root):
    rounds = q.exception_repair_round(spark, golden_root).orderBy("round").collect()
    missing = [r.missing_after for r in rounds]
    assert missing == sorted(missing, reverse=True)
    assert rounds[-1].exceptions_added == 0
