"""Exception table checks and the month-partitioned publish laws.

Codes, names and rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cadlake.config import GOLD_COLUMNS
from cadlake.operators import geography
from cadlake.sinks import writers
from tests.helpers import bag

EXC_SCHEMA = "cod_mun_rfb STRING, uf_rfb STRING, codigo_ibge_7 INT, uf_ibge STRING, nome_municipio_ibge STRING"
GOLD_SCHEMA = ("cnpj_basico STRING, cnae_principal STRING, cnae_secundario STRING, uf STRING, cod_mun_rfb STRING, "
               "nome_municipio_rfb STRING, codigo_ibge_7 INT, mes_competencia STRING")


def test_repeated_padded_exception_code_stops_the_job(spark):
    src = spark.createDataFrame([("529", "PA", 1, "PA", "X"), ("0529", "PA", 2, "PA", "Y")], EXC_SCHEMA)
    with pytest.raises(Exception, match="repeats code 0529"):
        geography.load_exceptions(spark, src).collect()


def test_no_exception_source_gives_empty_table_with_schema(spark):
    exc = geography.load_exceptions(spark, None)
    assert exc.count() == 0
    assert [f.name for f in exc.schema.fields] == ["cod_mun_rfb", "uf_rfb", "codigo_ibge_7", "uf_ibge",
                                                    "nome_municipio_ibge"]


def _gold(spark, rows):
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_rewriting_one_month_replaces_only_that_month(spark):
    root = tempfile.mkdtemp(prefix="cadlake-partitioned-") + "/gold"
    jan = [("00000001", "5211701", None, "SP", "2001", "SAO PAULO", 3550308, "2025-01")]
    feb = [("00000002", "5211701", None, "SP", "2001", "SAO PAULO", 3550308, "2025-02"),
           ("00000002", "5211701", None, "SP", "2001", "SAO PAULO", 3550308, "2025-02")]
    writers.write_partitioned(_gold(spark, jan + feb), root)
    feb_again = [("00000003", "5250801", None, "MG", "2002", "BELO HORIZONTE", 3106200, "2025-02")]
    writers.write_partitioned(_gold(spark, feb_again), root)
    writers.write_partitioned(_gold(spark, feb_again), root)
    schema = _gold(spark, jan).schema
    got = writers.read_partitioned(spark, root, schema).select(*GOLD_COLUMNS, "ano", "mes").collect()
    want = [r + ("2025", r[-1][5:]) for r in jan + feb_again]
    assert bag(got) == bag(want)


def test_query_published_and_text_code_form(spark):
    from cadlake.operators import gold
    from cadlake.sources.tables import query_published

    path = tempfile.mkdtemp(prefix="cadlake-published-") + "/final"
    g = _gold(spark, [("00000001", "5211701", None, "SP", "2001", "SAO PAULO", 3550308, "2025-01"),
                      ("00000002", "5211701", None, "MG", "2002", "BELO HORIZONTE", 3106200, "2025-01")])
    gold.project_gold(g).write.parquet(path)
    rows = query_published(spark, path, "SELECT CNPJ_COMPLETO FROM gold WHERE UF = 'SP'").collect()
    assert [r.CNPJ_COMPLETO for r in rows] == ["00000001"]
    text = gold.project_gold(g, form="text_code")
    assert dict(text.dtypes)["CODIGO_IBGE"] == "string"


def test_union_batches_keeps_text_and_duplicates(spark):
    from cadlake.operators.gold import union_batches

    a = spark.createDataFrame([("0529", 1)], "code STRING, n INT")
    b = spark.createDataFrame([(529, 1), (529, 1)], "code INT, n INT")
    out = union_batches([a, b])
    assert dict(out.dtypes) == {"code": "string", "n": "string"}
    assert sorted(r.code for r in out.collect()) == ["0529", "529", "529"]


def test_override_sentinel_gives_one_abroad_row(spark):
    master = spark.createDataFrame(
        [("9707", "EXTERIOR", "SP", 1, 1.0), ("9707", "EXTERIOR", "RJ", 2, 2.0), ("2001", "SAO PAULO", "SP", 3550308, 9.0)],
        "cod_mun_rfb STRING, nome_mun_rfb STRING, uf_ibge STRING, codigo_ibge_7 INT, area_km2 DOUBLE")
    out = sorted(tuple(r) for r in geography.override_sentinel(master).collect())
    assert out == [("2001", "SAO PAULO", "SP", 3550308, 9.0), ("9707", "EXTERIOR", "EX", None, None)]


def test_fallback_is_used_when_the_location_fails(spark):
    root = tempfile.mkdtemp(prefix="cadlake-fallback-")
    with open(f"{root}/file", "w") as out:
        out.write("no folder")
    used = writers.write_parquet(spark.range(3), f"{root}/file/table", fallback=f"{root}/other")
    assert used == f"{root}/other" and spark.read.parquet(used).count() == 3
    with pytest.raises(Py4JJavaError):
        writers.write_parquet(spark.range(3), f"{root}/file/table")


def test_an_error_in_the_data_is_not_tried_again_at_the_fallback(spark):
    root = tempfile.mkdtemp(prefix="cadlake-fallback-")
    checked = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("bad row"))).alias("id"))
    with pytest.raises(PySparkException, match="bad row"):
        writers.write_parquet(checked, f"{root}/table", fallback=f"{root}/other")
    assert not os.path.exists(f"{root}/other")
