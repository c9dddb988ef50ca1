"""Multi-step jobs: the production run, the geography root-cause report, the
exception repair loop, month reruns and keyed merges of the final table.

Intermediate results that several steps reuse are materialised once, as a
checkpoint or a written table under the session's checkpoint folder, so the
line table is parsed once per job and lineage stays short.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadlake.config import DEFAULT_RULES, GOLD_COLUMNS, SILVER_COLUMNS, Rules
from cadlake.operators import diagnostics, geography, gold, repair, silver
from cadlake.operators.joins import stored_side
from cadlake.plans.layers import RegisterLayers
from cadlake.session import checkpoint_root
from cadlake.sinks import assets, writers
from cadlake.sources import lines as line_src

log = logging.getLogger(__name__)

REPORT_SCHEMA = "section STRING, key STRING, metric STRING, value DOUBLE"


def _long(df: DataFrame, section: str, key_cols: list[str], metrics: list[str]) -> DataFrame:
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]) if key_cols else F.lit("")
    wide = df.select(key.alias("key"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot("key", metrics, "metric", "value").select(F.lit(section).alias("section"), "key", "metric", "value")


def geography_report(layers: RegisterLayers) -> DataFrame:
    """Root-cause report on Gold rows without geography, as one long table of
    (section, key, metric, value): null overlap, counts by state, key
    profiles, causes, failing codes, known-but-unmapped and orphan codes, and
    a repeatable sample of failing rows (their columns joined in ``key``).

    Gold is stored once; every section reads its columns from there.
    """
    g = stored_side(layers.gold, "gold")
    contract = gold.project_gold(g, diagnostic=True)
    overlap = diagnostics.null_overlap(g)
    parts = [
        _long(overlap, "overlap", [], overlap.columns),
        _long(diagnostics.nulls_by_group(g), "by_state", ["uf"], ["total", "missing_name", "missing_code"]),
        _long(diagnostics.missing_rows_by_group(contract), "missing_rows_by_state", ["UF"], ["rows"]),
        _long(diagnostics.key_profile(layers.table("mun_lookup")), "key_profile_lookup", [],
              ["total", "blank", "short", "min_len", "max_len"]),
        _long(diagnostics.key_profile(g), "key_profile_gold", [], ["total", "blank", "short", "min_len", "max_len"]),
        _long(diagnostics.classify_join_failures(contract, layers.lookup, layers.master), "causes", ["cause"], ["rows"]),
        _long(diagnostics.top_failed_codes(contract, layers.lookup, layers.master, None), "failing_codes",
              ["COD_MUN_RFB", "UF", "cause"], ["rows"]),
        _long(diagnostics.known_but_unmapped(contract, layers.lookup, layers.master, None), "known_but_unmapped",
              ["COD_MUN_RFB", "NOME_MUN_RFB", "UF"], ["rows"]),
        _long(diagnostics.orphan_codes(contract, layers.lookup, None), "orphan_codes", ["COD_MUN_RFB", "UF"], ["rows"]),
        _long(diagnostics.sample_missing_sorted(contract, 100).withColumn("row", F.lit(1)), "sample_missing",
              ["CNPJ_COMPLETO", "UF", "COD_MUN_RFB", "NOME_MUNICIPIO", "CODIGO_IBGE_7", "MES_COMPETENCIA"], ["row"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def funnel_counts(layers: RegisterLayers) -> DataFrame:
    """Rows at raw, Silver, Gold and final, with retention.

    Raw records are counted without splitting their lines. Silver, a small part
    of them, is stored once, counted, enriched and counted again.
    """
    def rows(df: DataFrame, **stages) -> DataFrame:
        counted = df.agg(*[c.alias(name) for name, c in stages.items()])
        return counted.select(F.inline(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).alias("rows")) for n in stages])))

    lines = line_src.drop_short_members(line_src.prune_months(layers.lines, layers.year, layers.month), layers.rules.layout.min_fields)
    every = F.count(F.lit(1))
    kept = stored_side(layers.silver, "silver")
    stages = (rows(line_src.scan_period(lines, layers.year, layers.month), raw=every).unionByName(rows(kept, silver=every))
              .unionByName(rows(geography.enrich_geography(kept, layers.master), gold=every, final=F.count_distinct("cnpj_basico"))))
    order = F.array_position(F.array(*[F.lit(n) for n in ("raw", "silver", "gold", "final")]), F.col("stage"))
    before = F.lag("rows").over(Window.orderBy(order))
    return stages.select("stage", "rows", F.when(F.col("stage") == "raw", F.lit(1.0)).when(
        before != 0, F.col("rows") / before).alias("retention"))


def _code_state_counts(silver_df: DataFrame) -> DataFrame:
    """Silver rows per (code, state): enrichment depends on nothing else, so
    comparing master tables needs only this pre-aggregate (bounded by codes
    times states), never the rows themselves."""
    return silver_df.groupBy("cod_mun_rfb", "uf").agg(F.count(F.lit(1)).alias("n"))


def _resolve(counts: DataFrame, master: DataFrame, tag: str) -> DataFrame:
    m = geography.master_by_code_and_state(master).select(
        F.col("cod_mun_rfb").alias(f"_c{tag}"), F.col("uf_ibge").alias(f"_u{tag}"),
        F.col("nome_mun_rfb").alias(f"name{tag}"), F.col("codigo_ibge_7").alias(f"code{tag}"))
    cond = (F.col("cod_mun_rfb") == F.col(f"_c{tag}")) & (F.col("uf") == F.col(f"_u{tag}"))
    return counts.join(stored_side(m, "geography-master"), cond, "left").drop(f"_c{tag}", f"_u{tag}")


def _null_both_rows(tag: str):
    return F.coalesce(F.sum(F.when(F.col(f"name{tag}").isNull() & F.col(f"code{tag}").isNull(), F.col("n"))), F.lit(0))


def exception_coverage(layers: RegisterLayers) -> DataFrame:
    """Rows recovered by each exception (official code present with the
    exception table, absent without it), plus a TOTAL row: rows missing both
    name and code without exceptions minus those missing with them."""
    without = layers.with_exceptions(None)
    counts = _code_state_counts(layers.silver)
    both = _resolve(_resolve(counts, layers.master, "1"), without.master, "0")
    per_code = (both.where(F.col("code1").isNotNull() & F.col("code0").isNull())
                .groupBy("cod_mun_rfb").agg(F.sum("n").alias("recovered")))
    exc = layers.exceptions.select("cod_mun_rfb", "uf_rfb")
    rows = (exc.join(per_code, "cod_mun_rfb", "left")
            .select("cod_mun_rfb", "uf_rfb", F.coalesce("recovered", F.lit(0)).cast("long").alias("recovered")))
    total = both.agg((_null_both_rows("0") - _null_both_rows("1")).cast("long").alias("recovered")).select(
        F.lit("TOTAL").alias("cod_mun_rfb"), F.lit(None).cast("string").alias("uf_rfb"), "recovered")
    return rows.unionByName(total)


def repair_rounds(layers: RegisterLayers) -> DataFrame:
    """Run the repair loop until a round adds no exception.

    A round takes every lookup code whose Gold rows still lack an official
    code, suggests matches (exact by state and name, then by name prefix in
    any state) and adds each code with exactly one candidate as an exception,
    in place of an older one for that code. Codes and states are all that
    matching needs, so rounds work on their counts, not on the records.
    Each round's exception table is checkpointed, so lineage does not grow
    with the rounds. Rows: (round, exceptions_added, missing_after).
    """
    spark = layers.spark
    checkpoint_root(spark)
    counts = _code_state_counts(layers.silver).checkpoint()
    pairs = counts.select("cod_mun_rfb", "uf", *[F.lit(None).cast("string").alias(c) for c in SILVER_COLUMNS
                                                 if c not in ("cod_mun_rfb", "uf")])
    exc = layers.exceptions.checkpoint()
    results = []
    n = 0
    while True:
        n += 1
        current = layers.with_exceptions(exc)
        contract = gold.project_gold(geography.enrich_geography(pairs, current.master), diagnostic=True)
        problems = diagnostics.known_but_unmapped(contract, current.lookup, current.master, None)
        exact = repair.suggest_exact(problems, current.authority)
        found = repair.suggest_fuzzy(exact, current.authority)
        new = (repair.exceptions_from_suggestions(found, current.authority)
               .where(F.col("cod_mun_rfb") != layers.rules.abroad_code)).checkpoint()
        added = new.count()
        exc = exc.join(new, "cod_mun_rfb", "left_anti").unionByName(new).checkpoint()
        resolved = _resolve(counts, layers.with_exceptions(exc).master, "1")
        missing = resolved.agg(_null_both_rows("1").alias("m")).first()["m"]
        results.append((n, added, int(missing)))
        log.info("repair round %d: %d exceptions added, %d rows still missing", n, added, missing)
        if added == 0:
            break
    return spark.createDataFrame(results, "round INT, exceptions_added BIGINT, missing_after BIGINT")


def gold_schema(gold_df: DataFrame) -> T.StructType:
    return T.StructType([f for f in gold_df.schema.fields if f.name in GOLD_COLUMNS])


def rerun_month(layers: RegisterLayers, month: int, gold_root: str, final_root: str) -> DataFrame:
    """Store Gold for the year by month, rebuild one month alone in place and
    rebuild the final table whole from the stored Gold."""
    g = layers.gold
    writers.write_partitioned(g, gold_root)
    again = RegisterLayers(layers.spark, layers.root, layers.year, month, layers.rules, layers.use_exceptions)
    writers.write_partitioned(again.gold, gold_root)
    stored = writers.read_partitioned(layers.spark, gold_root, gold_schema(g)).select(*GOLD_COLUMNS)
    final = gold.final_table(stored)
    writers.write_parquet(final, final_root)
    return layers.spark.read.parquet(final_root)


def publish_establishments(layers: RegisterLayers, out: str) -> DataFrame:
    """Publish each establishment's first Gold row under its full number.

    Company key, branch number and check digits make the 14 digits; a record
    where one is missing or malformed is set aside in ``malformed``, whole. The
    schema is checked before ``final`` is written. Gold is stored once, since
    both tables read it.
    """
    parts = {"cnpj_basico": 8, "cnpj_ordem": 4, "cnpj_dv": 2}
    rows = silver.build_silver(layers.lines, layers.year, layers.month, layers.rules, extra=("cnpj_ordem", "cnpj_dv"))
    enriched = stored_side(geography.enrich_geography(rows, layers.master), "establishment-gold")
    whole = F.lit(True)
    for name, digits in parts.items():
        whole = whole & F.coalesce(F.col(name).rlike(rf"^[0-9]{{{digits}}}\z"), F.lit(False))
    writers.write_parquet(enriched.where(~whole), f"{out}/malformed")
    numbered = enriched.where(whole).withColumn("cnpj_basico", F.concat(*parts)).select(*GOLD_COLUMNS)
    return layers.spark.read.parquet(writers.write_parquet(gold.final_table(numbered), f"{out}/final"))


@dataclass
class RunConfig:
    """A production run: where the tables are, what period, where to publish."""

    output_root: str
    year: int = 2025
    month: int | None = None
    rules: Rules = field(default_factory=lambda: DEFAULT_RULES)
    codec: str = "zstd"
    sample_rows: int = 100


def run_pipeline(spark: SparkSession, lines: DataFrame, lookup: DataFrame, areas: DataFrame,
                 exceptions: DataFrame | None, config: RunConfig, rejects: DataFrame | None = None,
                 short_members: DataFrame | None = None) -> dict:
    """Archives (as lines) in; Gold stored by month, the final table, its
    summaries, a sample, rejects, stage counts and warnings out.

    Returns a manifest of what was written. Only the chosen period's Gold
    partitions are replaced. ``rejects`` and ``short_members`` are what the
    ingest skipped and warned of; with the latter, ``lines`` hold none of their
    lines. The final table is rebuilt whole from stored Gold,
    since a company's first row can move between months. It replaces the last
    release only if all its checks pass.
    """
    out = config.output_root
    rules = config.rules
    manifest: dict = {"warnings": []}
    found = short_members if short_members is not None else line_src.short_members(lines, rules.layout.min_fields)
    short = spark.read.parquet(writers.write_parquet(found, f"{out}/rejects/short_members", config.codec))
    skipped = short.count() if short_members is not None else line_src.warn_short_members(short)
    if skipped:
        manifest["warnings"].append(f"{skipped} members skipped for too few fields")
    if rejects is not None:
        writers.write_parquet(rejects, f"{out}/rejects/unreadable_archives", config.codec)

    lkp = geography.read_code_lookup(lookup, rules.code_width)
    auth = geography.conform_authority(areas)
    exc = geography.load_exceptions(spark, exceptions, rules.code_width)
    master = geography.build_geo_master(lkp, auth, exc, rules)

    raw = Observation("raw")
    silver_df = silver.build_silver(lines, config.year, config.month, rules, observation=raw, gate_members=short_members is None)
    gold_df = geography.enrich_geography(silver_df, master)
    gold_root = writers.write_partitioned(gold_df, f"{out}/gold", months=[
        f"{config.year:04d}-{m:02d}" for m in ([config.month] if config.month else range(1, 13))])
    raw_rows = raw.get.get("raw_rows", 0)
    stored_gold = writers.read_partitioned(spark, gold_root, gold_schema(gold_df)).select(*GOLD_COLUMNS)
    prefix = f"{config.year:04d}-" if config.month is None else f"{config.year:04d}-{config.month:02d}"
    stored_gold = stored_gold.where(F.col("mes_competencia").startswith(prefix))
    gold_rows = stored_gold.count()
    if gold_rows == 0:
        log.warning("Silver is empty for %s; continuing with its full schema", prefix)
        manifest["warnings"].append("Silver is empty")
    missing = geography.warn_missing_codes(stored_gold, rules)
    if missing:
        manifest["warnings"].append(f"{missing} rows outside exempt states lack an official code")

    final = gold.final_table(stored_gold)
    written = assets.export_assets(final, f"{out}/final", config.codec, config.sample_rows, release=prefix, rules=rules)
    manifest["assets"] = {r.asset: r.row_count for r in written.collect()}
    # Silver and Gold hold the same rows (enrichment never adds or drops one).
    counts = [("raw", raw_rows), ("silver", gold_rows), ("gold", gold_rows), ("final", manifest["assets"]["base"])]
    funnel = spark.createDataFrame(counts, "stage STRING, rows BIGINT").withColumn(
        "retention", F.when(F.col("stage") == "raw", F.lit(1.0)).otherwise(
            F.col("rows") / F.nullif(F.lag("rows").over(Window.orderBy(F.expr(
                "array_position(array('raw','silver','gold','final'), stage)"))), F.lit(0))).cast("double"))
    writers.write_parquet(funnel, f"{out}/stage_counts", config.codec)
    manifest["stage_counts"] = dict(counts)
    manifest["final_path"] = f"{assets.published_folder(spark, f'{out}/final')}/base"
    log.info("run finished: %s", manifest)
    return manifest
