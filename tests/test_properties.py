"""Laws of deduplication and merging on generated rows (keys, codes and
names are made up for the test)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadlake.config import GOLD_COLUMNS
from cadlake.operators import gold
from tests.helpers import bag

GOLD_SCHEMA = ("cnpj_basico STRING, cnae_principal STRING, cnae_secundario STRING, uf STRING, cod_mun_rfb STRING, "
               "nome_municipio_rfb STRING, codigo_ibge_7 INT, mes_competencia STRING")

def _maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


def _row():
    return st.tuples(st.sampled_from(["00000001", "00000002", "00000003"]), _maybe(["5211701", "5250801"]),
                     _maybe(["", "5211701", "4930201,5250801"]), _maybe(["SP", "MG"]), _maybe(["0001", "2002"]),
                     st.none(), st.none(), _maybe(["2025-01", "2025-02", "2025-03"]))


def _with_geography(rows):
    # Name and code depend only on (code, state), as enrichment guarantees.
    out = []
    for r in rows:
        name = None if r[3] is None or r[4] is None else f"CITY {r[4]} {r[3]}"
        code = None if name is None else 1000000 + int(r[4])
        out.append(r[:5] + (name, code) + r[7:])
    return out


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(_row(), min_size=0, max_size=25), st.integers(1, 5))
def test_dedup_is_idempotent_and_partition_independent(spark, rows, parts):
    df = spark.createDataFrame(_with_geography(rows), GOLD_SCHEMA)
    once = gold.dedup_first(df)
    assert bag(gold.dedup_first(once).collect()) == bag(once.collect())
    assert bag(gold.dedup_first(df.repartition(parts)).collect()) == bag(once.collect())
    assert once.count() == len({r[0] for r in rows})


@SETTINGS
@given(st.lists(_row(), min_size=1, max_size=25))
def test_merge_in_any_order_equals_batch(spark, rows):
    df = spark.createDataFrame(_with_geography(rows), GOLD_SCHEMA)
    batch = bag(gold.dedup_first(df).collect())
    months = sorted({r[7] for r in rows}, key=lambda m: (m is None, m))
    for order in (months, list(reversed(months))):
        current = None
        for m in order:
            part = df.where(df.mes_competencia.isNull()) if m is None else df.where(df.mes_competencia == m)
            current = gold.merge_first(current, part)
            current = gold.merge_first(current, part)
        assert bag(current.select(*GOLD_COLUMNS).collect()) == batch
