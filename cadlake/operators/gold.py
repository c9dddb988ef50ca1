"""Gold: the published seven-column contract and one row per company.

Deduplication is a keyed aggregation, not a window: each task first keeps its
best row per key (map-side partial aggregation) and only those candidates
cross the shuffle, so a company holding a large share of the rows costs one
small partial result per task instead of one huge sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.config import FINAL_CONTRACT, GOLD_COLUMNS

# Order that picks a company's first row: month, then state, code, primary and
# secondary activity, all ascending with NULLs last.
FIRST_ROW_ORDER = ("mes_competencia", "uf", "cod_mun_rfb", "cnae_principal", "cnae_secundario")


def project_gold(gold: DataFrame, diagnostic: bool = False, form: str = "contract", year: int | None = None) -> DataFrame:
    """Rename and cast enriched Gold to the contract; the diagnostic variant
    keeps the register's municipality code after UF. ``form="text_code"``
    publishes the official code as text named ``CODIGO_IBGE`` instead. With a
    ``year``, a bare month number becomes ``YYYY-MM``."""
    cols = [
        F.col("cnpj_basico").cast("string").alias("CNPJ_COMPLETO"),
        F.col("cnae_principal").cast("string").alias("CNAE_PRINCIPAL"),
        F.col("cnae_secundario").cast("string").alias("CNAE_SECUNDARIO"),
        F.col("uf").cast("string").alias("UF"),
    ]
    if diagnostic:
        cols.append(F.col("cod_mun_rfb").cast("string").alias("COD_MUN_RFB"))
    code = (F.col("codigo_ibge_7").cast("string").alias("CODIGO_IBGE") if form == "text_code"
            else F.col("codigo_ibge_7").cast("int").alias("CODIGO_IBGE_7"))
    cols += [
        F.col("nome_municipio_rfb").cast("string").alias("NOME_MUNICIPIO"),
        code,
        _month_label("mes_competencia", year).alias("MES_COMPETENCIA"),
    ]
    return gold.select(*cols)


def _month_label(c: str, year: int | None) -> Column:
    label = F.col(c).cast("string")
    if year is None:
        return label
    return F.when(label.rlike(r"^[0-9]{1,2}\z"), F.concat(F.lit(f"{year:04d}-"), F.lpad(label, 2, "0"))).otherwise(label)


def dedup_first(gold: DataFrame, key: str = "cnpj_basico", order: tuple[str, ...] = FIRST_ROW_ORDER) -> DataFrame:
    """One Gold row per key: the first by ``order`` (ascending, NULLs last).

    Rows tied on the whole order are identical in the output columns, so the
    result does not depend on partitioning, and it is idempotent.
    """
    payload = [c for c in gold.columns if c != key and c not in order]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    ranked = F.struct(*fields, *[F.col(c).alias(c) for c in payload])
    best = gold.groupBy(key).agg(F.min(ranked).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col("_best").getField(c).alias(c) for c in gold.columns])


def dedup_latest(gold: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """One Gold row per key: its latest month, then the first of that month by
    state, code, primary and secondary activity (ascending, NULLs last).

    ``row_number() == 1`` lets Spark insert a per-task group limit before the
    shuffle, so at most one candidate per key and task is exchanged.
    """
    w = Window.partitionBy(key).orderBy(
        F.col("mes_competencia").desc_nulls_last(), F.col("uf").asc_nulls_last(),
        F.col("cod_mun_rfb").asc_nulls_last(), F.col("cnae_principal").asc_nulls_last(),
        F.col("cnae_secundario").asc_nulls_last())
    return gold.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def final_table(gold: DataFrame, strategy: str = "first", check: bool = True, year: int | None = None) -> DataFrame:
    """Deduplicate enriched Gold and project it to the seven-column contract."""
    keyed = gold.where(F.col("cnpj_basico").isNotNull())
    deduped = dedup_first(keyed) if strategy == "first" else dedup_latest(keyed)
    out = project_gold(deduped, year=year)
    if check:
        assert_contract(out)
    return out


def assert_contract(df: DataFrame, contract=FINAL_CONTRACT) -> None:
    """Fail when names, order or types differ from the contract (nullability
    ignored). Only the schema is inspected; no job runs."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in contract.fields]
    if got != want:
        raise ValueError(f"schema mismatch with the contract: got {got}, expected {want}")


def merge_first(current: DataFrame | None, incoming: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """Merge Gold rows into a keyed table of each key's first row so far.

    ``current`` holds Gold-shaped rows (one per key); the result keeps, per
    key, the row ``dedup_first`` would pick among everything seen. ``min`` is
    associative, commutative and idempotent, so months can be merged in any
    order and merging one twice changes nothing.
    """
    rows = incoming.select(*GOLD_COLUMNS)
    if current is not None:
        rows = current.select(*GOLD_COLUMNS).unionByName(rows)
    return dedup_first(rows.where(F.col(key).isNotNull()), key)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate record sets whose inferred types differ: every column is
    cast to text (leading zeros kept by the source), columns are matched by
    name and duplicates stay. One multi-path scan is preferable when the
    inputs share a reader."""
    out = None
    for df in frames:
        text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        out = text if out is None else out.unionByName(text, allowMissingColumns=True)
    return out
