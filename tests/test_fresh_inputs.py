"""Files that change between two calls, damaged archives, and month runs.

All register rows and archives here are made up for the test.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadlake.functions.columns import name_key
from cadlake.plans import ingest
from cadlake.plans import queries as q
from cadlake.sinks import assets, writers
from tests.conftest import tables_root


def _record(key: str) -> str:
    fields = ['""'] * 30
    fields[0], fields[5], fields[11], fields[19], fields[20] = f'"{key}"', '"02"', '"5211701"', '"SP"', '"2001"'
    return ";".join(fields)


def _archive(root: str, path: str, *keys: str) -> str:
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w") as z:
        z.writestr("M.ESTABELE", "\n".join(map(_record, keys)))
    return target


def test_second_call_sees_a_replaced_exception_table(spark):
    root = os.path.join(tempfile.mkdtemp(), "tables")
    shutil.copytree(tables_root("sf0.001"), root)
    path = os.path.join(root, "geo_exceptions.parquet")
    os.chmod(root, 0o755)
    table = pq.read_table(path)
    missing = lambda: q.enrich_gold(spark, root).filter("codigo_ibge_7 is null").count()
    before = missing()
    os.chmod(path, 0o644)
    pq.write_table(table.slice(0, 0), path)
    without = missing()
    os.chmod(path, 0o644)
    pq.write_table(table, path)
    assert without >= before and missing() == before


def test_damaged_archive_is_one_reject_and_the_rest_is_read(spark):
    root = tempfile.mkdtemp()
    _archive(root, "ano=2025/mes=01/good.zip", "00000001")
    bad = _archive(root, "ano=2025/mes=01/bad.zip", "00000002", "00000003")
    data = open(bad, "rb").read().replace(b"00000003", b"00000009", 1)  # the checksum no longer fits
    with open(bad, "wb") as out:
        out.write(data)
    found = ingest.ingest_archives(spark, root)
    assert [r.cnpj_basico for r in found.records.collect()] == ["00000001"]
    assert [(r.file_path, r.reason) for r in found.unreadable.collect()] == [("ano=2025/mes=01/bad.zip", "unreadable")]


def test_storage_error_fails_the_task(spark):
    from cadlake.sources import archives

    listing = spark.createDataFrame([("/no/such/archive.zip", "ano=2025/mes=01/archive.zip", 9)], "path string, file_path string, length long")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        archives.read_archives(spark, "", listing).lines.count()


def test_month_run_opens_only_its_month_and_keeps_the_others(spark):
    root, lines = tempfile.mkdtemp(), os.path.join(tempfile.mkdtemp(), "lines")
    january = _archive(root, "ano=2025/mes=01/a.zip", "00000001")
    _archive(root, "ano=2025/mes=02/a.zip", "00000002")
    ingest.ingest_archives(spark, root, lines_path=lines)
    with open(january, "wb") as out:
        out.write(b"never opened")
    found = ingest.ingest_archives(spark, root, lines_path=lines, year=2025, month=2)
    assert [r.cnpj_basico for r in found.records.collect()] == ["00000002"] and found.unreadable.count() == 0
    assert spark.read.parquet(f"{lines}/kind=lines").count() == 2


def test_month_without_rows_becomes_empty(spark):
    root = os.path.join(tempfile.mkdtemp(), "gold")
    rows = spark.createDataFrame([("2025-01", 1), ("2025-02", 2)], "mes_competencia string, v int")
    writers.write_partitioned(rows, root)
    writers.write_partitioned(rows.filter("v > 2"), root, months=["2025-01"])
    assert [r.v for r in writers.read_partitioned(spark, root, rows.schema).collect()] == [2]


def test_name_key_ignores_accents_in_either_form(spark):
    rows = spark.createDataFrame([("São Paulo",), ("São Paulo",)], "n string")
    assert [r[0] for r in rows.select(name_key("n")).collect()] == ["SAO PAULO"] * 2


def test_every_archive_is_accounted_for(spark):
    root, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _archive(root, "ano=2025/mes=01/good.zip", "00000001", "00000001")
    bad = _archive(root, "2025-02/bad.zip", "00000002")
    data = open(bad, "rb").read().replace(b"00000002", b"00000009", 1)  # the checksum no longer fits
    with open(bad, "wb") as o:
        o.write(data)
    with open(os.path.join(root, "note.zip"), "wb") as o:
        o.write(b"not an archive")
    landing = spark.createDataFrame([], "file_path string, landed_at timestamp")
    account = ingest.reconcile_landing(spark, root, landing, out)
    assert sorted(account.drop("landed_at").collect()) == sorted([
        ("2025-02/bad.zip", "2025-02", "damaged", 0, 0, 0), ("ano=2025/mes=01/good.zip", "2025-01", "read", 2, 0, 2),
        ("note.zip", None, "unreadable", 0, 0, 0)], key=lambda r: r[0])
    assert spark.read.parquet(f"{out}/records").count() == 2
    assert spark.read.parquet(f"{out}/rejected_archives").count() == 2


def test_months_are_published_on_their_own(spark):
    root, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    january = _archive(root, "ano=2025/mes=01/a.zip", "00000001", "00000001", "00000002")
    _archive(root, "ano=2025/mes=02/a.zip", "00000001")
    tables = [spark.read.parquet(os.path.join(tables_root("sf0.001"), f"{t}.parquet"))
              for t in ("mun_lookup", "ibge_areas", "geo_exceptions")]
    run = lambda months: sorted((r.CNPJ_COMPLETO, r.MES_COMPETENCIA)
                                for r in ingest.publish_months(spark, root, *tables, out, 2025, months).collect())
    assert run([1, 2]) == [("00000001", "2025-01"), ("00000001", "2025-02"), ("00000002", "2025-01")]
    assert spark.read.parquet(f"{out}/sample/ano=2025/mes=01").count() == 2
    os.remove(january)  # January has become empty; February isn't opened again
    assert run([1]) == [("00000001", "2025-02")]


def test_months_share_the_cluster(spark, monkeypatch):
    root = tempfile.mkdtemp()
    _archive(root, "ano=2025/mes=01/a.zip", "00000001")
    _archive(root, "ano=2025/mes=02/a.zip", "00000002")
    tables = [spark.read.parquet(os.path.join(tables_root("sf0.001"), f"{t}.parquet"))
              for t in ("mun_lookup", "ibge_areas", "geo_exceptions")]
    both, write = threading.Barrier(2, timeout=60), writers.write_sample
    # Neither month can end before the other one has come as far.
    monkeypatch.setattr(writers, "write_sample", lambda *a, **b: (both.wait(), write(*a, **b)))
    found = ingest.publish_months(spark, root, *tables, tempfile.mkdtemp(), 2025, [1, 2]).collect()
    assert sorted((r.CNPJ_COMPLETO, r.MES_COMPETENCIA) for r in found) == [("00000001", "2025-01"), ("00000002", "2025-02")]


def test_repair_replaces_an_exception_without_code_and_then_stops(spark):
    root = tempfile.mkdtemp()
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    save("estab_lines", [("ano=2025/mes=01/a.zip", "M", 1, _record("00000001").encode())],
         "file_path string, member_name string, line_no bigint, raw_line binary")
    save("mun_lookup", [("2001", "VILA NOVA DO SUL")], "cod_mun_rfb string, nome_mun_rfb string")
    save("ibge_areas", [(3500001, "Vila Nova do Sul Velho", "SP", 35, "São Paulo", 1.0)],
         "cd_mun int, nm_mun string, nm_uf_sigla string, cd_uf int, nm_uf string, ar_mun_2025 double")
    save("geo_exceptions", [("2001", "SP", None, None, None)],
         "cod_mun_rfb string, uf_rfb string, codigo_ibge_7 int, uf_ibge string, nome_municipio_ibge string")
    assert [tuple(r) for r in q.exception_repair_round(spark, root).collect()] == [(1, 1, 0), (2, 0, 0)]


def test_production_run_of_one_month(spark):
    root, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _archive(root, "ano=2025/mes=01/a.zip", "00000009")
    _archive(root, "ano=2025/mes=02/a.zip", "00000001", "00000001", "00000002")
    with zipfile.ZipFile(os.path.join(root, "ano=2025/mes=02/short.zip"), "w") as z:
        z.writestr("S.ESTABELE", ";".join(['"x"'] * 29))
    with open(os.path.join(root, "ano=2025/mes=02/note.zip"), "wb") as o:
        o.write(b"not an archive")
    tables = [spark.read.parquet(os.path.join(tables_root("sf0.001"), f"{t}.parquet"))
              for t in ("mun_lookup", "ibge_areas", "geo_exceptions")]
    final = ingest.register_year_run(spark, root, *tables, out, 2025, 2)
    assert sorted((r.CNPJ_COMPLETO, r.UF, r.MES_COMPETENCIA) for r in final.collect()) == [
        ("00000001", "SP", "2025-02"), ("00000002", "SP", "2025-02")]
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    assert {r.stage: r.rows for r in read("stage_counts").collect()} == {"raw": 3, "silver": 3, "gold": 3, "final": 2}
    assert [r.file_path for r in read("rejects/unreadable_archives").collect()] == ["ano=2025/mes=02/note.zip"]
    assert [(r.member_name, r.n_fields) for r in read("rejects/short_members").collect()] == [("S.ESTABELE", 29)]
    folder = assets.published_folder(spark, f"{out}/final")
    assert [r.companies for r in spark.read.parquet(f"{folder}/summary_by_city").collect()] == [2]
    assert writers.read_sample(spark, f"{folder}/sample", final.columns).count() == 2
