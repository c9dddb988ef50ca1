"""Published queries over a folder of register tables.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame (functions that publish
files write them first and return what was written, read back).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.config import GOLD_COLUMNS
from cadlake.operators import analytics, companies, diagnostics, geography, gold, repair, silver
from cadlake.operators.checks import report_when_observed
from cadlake.operators.joins import stored_side
from cadlake.plans.layers import RegisterLayers
from cadlake.session import scratch_path
from cadlake.sinks import assets, writers
from cadlake.sources import lines as line_src

YEAR = 2025


def _layers(spark: SparkSession, root: str, month: int | None = None) -> RegisterLayers:
    return RegisterLayers(spark, root, year=YEAR, month=month)


# Layers -------------------------------------------------------------------

def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver for the year: six cleaned columns of active, keyed records with a
    target activity code. Warns (never fails) when it comes out empty."""
    return report_when_observed(
        _layers(spark, root).silver, "silver_rows", {"rows": F.count(F.lit(1))},
        lambda v: "Silver is empty; its full schema is kept" if v.get("rows", 0) == 0 else None)


def build_geo_master(spark: SparkSession, root: str) -> DataFrame:
    """Register codes with official state, code and area."""
    return _layers(spark, root).master


def enrich_gold(spark: SparkSession, root: str) -> DataFrame:
    """Silver with municipality name and official code; same row count.
    Warns with the number of rows outside EX left without an official code."""
    outside = F.count_if(F.col("codigo_ibge_7").isNull() & ~F.coalesce(F.col("uf") == "EX", F.lit(False)))
    return report_when_observed(
        _layers(spark, root).gold, "gold_missing_codes", {"missing": outside},
        lambda v: f"{v['missing']} enriched rows outside EX have no official code" if v.get("missing") else None)


def dedup_first_final(spark: SparkSession, root: str) -> DataFrame:
    """The final table: each company's first Gold row, in the contract (the
    schema gate fails on a mismatch). Logs the rows before and after."""
    L = _layers(spark, root)
    gold_rows = report_when_observed(L.gold, "rows_before_dedup", {"rows": F.count(F.lit(1))},
                                   lambda v: f"deduplication input: {v.get('rows', 0)} enriched rows", logging.INFO)
    final = gold.final_table(gold_rows, "first")
    return report_when_observed(final, "rows_after_dedup", {"rows": F.count(F.lit(1))},
                              lambda v: f"deduplication output: {v.get('rows', 0)} companies", logging.INFO)


def dedup_latest_final(spark: SparkSession, root: str) -> DataFrame:
    """Alternative final table: each company's latest monthly row."""
    return _layers(spark, root).final_latest


def project_gold_contract(spark: SparkSession, root: str) -> DataFrame:
    """Gold in contract form, keeping the register code (diagnostic form)."""
    return _layers(spark, root).gold_contract


# Sources and parsing --------------------------------------------------------

def decode_text_auto(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines decoded as UTF-8 when valid, else ISO-8859-1."""
    return line_src.decode_lines(_layers(spark, root).lines, "auto")


def parse_positional(spark: SparkSession, root: str) -> DataFrame:
    """Field count and raw text of the used positions of every line."""
    return line_src.parse_positional(_layers(spark, root).lines)


def gate_min_columns(spark: SparkSession, root: str) -> DataFrame:
    """Members with fewer than 30 fields per record (skipped whole, with a warning each)."""
    short = stored_side(line_src.short_members(_layers(spark, root).lines, with_line_counts=True), "short-members")
    line_src.warn_short_members(short)
    return short


def scan_period(spark: SparkSession, root: str) -> DataFrame:
    """Lines of March 2025 by the month named in the archive path."""
    return line_src.scan_period(_layers(spark, root).lines, YEAR, 3)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """All archives and months as one all-string record set, duplicates kept."""
    return _layers(spark, root).records.select("file_path", "mes_competencia", "cnpj_basico", "cod_mun_rfb")


def read_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The register's municipality lookup, conformed."""
    return _layers(spark, root).lookup


def conform_authority(spark: SparkSession, root: str) -> DataFrame:
    """The official municipalities with their accent-free name key."""
    return _layers(spark, root).authority


def load_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """The exception table with padded, validated codes."""
    return _layers(spark, root).exceptions


def inspect_published_schema(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of the final table as published to Parquet."""
    path = writers.write_parquet(_layers(spark, root).final, scratch_path(spark, "final"))
    fields = spark.read.parquet(path).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING")


# Silver steps -----------------------------------------------------------------

def clean_strings(spark: SparkSession, root: str) -> DataFrame:
    """Record fields with quotes removed and outer white space stripped."""
    return silver.clean_strings(_layers(spark, root).lines)


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records with upper-case state and zero-filled code."""
    return silver.normalize_keys(silver.clean_strings(_layers(spark, root).lines)).select(
        *line_src.LINE_KEY, "uf", "cod_mun_rfb")


def filter_active_status(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records whose status is exactly 02."""
    return silver.filter_status(silver.clean_strings(_layers(spark, root).lines)).select(
        *line_src.LINE_KEY, "situacao_cadastral")


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records with a company key."""
    return silver.drop_null_keys(silver.clean_strings(_layers(spark, root).lines)).select(
        *line_src.LINE_KEY, "cnpj_basico")


def match_codes_regex(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records matching the comma-anchored code pattern."""
    return silver.match_codes_regex(silver.clean_strings(_layers(spark, root).lines)).select(
        *line_src.LINE_KEY, "cnae_principal", "cnae_secundario")


def match_codes_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records whose primary code or a secondary token is a target."""
    return silver.match_codes_tokens(silver.clean_strings(_layers(spark, root).lines), with_matched_on=True).select(
        *line_src.LINE_KEY, "matched_on")


# Geography --------------------------------------------------------------------

def join_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with the register's municipality name."""
    L = _layers(spark, root)
    return geography.join_code_lookup(L.silver, L.lookup).select(
        "cnpj_basico", "cod_mun_rfb", "uf", "mes_competencia", "nome_mun_rfb")


def join_normalized_name(spark: SparkSession, root: str) -> DataFrame:
    """Lookup rows paired with official municipalities of equal name key."""
    L = _layers(spark, root)
    return geography.join_normalized_name(L.lookup, L.authority)


def geo_master_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """(code, official state) pairs the master holds more than once."""
    return geography.master_duplicates(_layers(spark, root).master)


def state_conflict_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Official state and code for records whose state contradicts their
    municipality code, stored as a table by code and recorded state."""
    L = _layers(spark, root)
    path = writers.write_parquet(geography.state_conflicts(L.silver, L.master), scratch_path(spark, "state-corrections"))
    return spark.read.parquet(path)


# Summaries --------------------------------------------------------------------

def companies_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Final companies per (state, municipality, official code)."""
    return diagnostics.summary_by_city(_layers(spark, root).final)


def summary_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The published city summary."""
    return diagnostics.summary_by_city(_layers(spark, root).final)


def distribution_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Companies and share per primary activity, top four plus Others."""
    return diagnostics.distribution_by_activity(_layers(spark, root).final, top=4)


def distribution_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Companies and share per state."""
    return diagnostics.distribution_by_state(_layers(spark, root).final)


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows and retention at raw, Silver, Gold and final; records are parsed once."""
    from cadlake.plans.pipeline import funnel_counts
    return funnel_counts(_layers(spark, root))


def query_gold_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Final rows of São Paulo state."""
    return diagnostics.rows_of_state(_layers(spark, root).final, "SP")


def company_density_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Companies per km² of each official municipality with an area."""
    L = _layers(spark, root)
    return analytics.company_density_by_area(L.final, L.authority)


# Diagnostics ------------------------------------------------------------------

def match_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Primary, secondary and both activity matches in Gold."""
    return diagnostics.match_overlap(_layers(spark, root).gold)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """(company, month) groups with more than one Gold row."""
    return diagnostics.duplicate_groups(_layers(spark, root).gold)


def period_check(spark: SparkSession, root: str) -> DataFrame:
    """January 2025's Gold holds exactly that month."""
    return diagnostics.period_check(_layers(spark, root, month=1).gold, f"{YEAR}-01")


def null_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Missing name and code, together and alone."""
    return diagnostics.null_overlap(_layers(spark, root).gold)


def nulls_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: rows and missing name and code, where any is missing."""
    return diagnostics.nulls_by_group(_layers(spark, root).gold)


def missing_rows_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: rows missing name or code."""
    return diagnostics.missing_rows_by_group(_layers(spark, root).gold_contract)


def filter_missing_geography(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows missing name or code."""
    return diagnostics.filter_missing(_layers(spark, root).gold_contract).select(
        "CNPJ_COMPLETO", "UF", "COD_MUN_RFB", "NOME_MUNICIPIO", "CODIGO_IBGE_7", "MES_COMPETENCIA")


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows of January 2025, however the month is spelled."""
    return diagnostics.filter_period(_layers(spark, root).gold_contract, YEAR, 1).select(
        "CNPJ_COMPLETO", "MES_COMPETENCIA")


def orphan_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes used in Gold but absent from the lookup, top 50."""
    L = _layers(spark, root)
    return diagnostics.orphan_codes(L.gold_contract, L.lookup, 50)


def known_but_unmapped(spark: SparkSession, root: str) -> DataFrame:
    """Lookup codes whose Gold rows lack an official code, top 100."""
    L = _layers(spark, root)
    return diagnostics.known_but_unmapped(L.gold_contract, L.lookup, L.master, 100)


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Blanks, short values and length range of the lookup's codes as stored."""
    return diagnostics.key_profile(_layers(spark, root).table("mun_lookup"))


def classify_join_failures(spark: SparkSession, root: str) -> DataFrame:
    """Missing-geography rows by first cause."""
    L = _layers(spark, root)
    return diagnostics.classify_join_failures(L.gold_contract, L.lookup, L.master)


def top_failed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Causes per (code, state), top 100."""
    L = _layers(spark, root)
    return diagnostics.top_failed_codes(L.gold_contract, L.lookup, L.master, 100)


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """NULLs and fill rate per column of the final table."""
    return diagnostics.column_completeness(_layers(spark, root).final)


def dedup_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after deduplication."""
    return diagnostics.dedup_impact(_layers(spark, root).gold)


def head_tail(spark: SparkSession, root: str) -> DataFrame:
    """First and last five final rows by key."""
    return diagnostics.head_tail(_layers(spark, root).final)


def sample_missing_sorted(spark: SparkSession, root: str) -> DataFrame:
    """First 100 Gold rows missing geography, repeatable order."""
    return diagnostics.sample_missing_sorted(_layers(spark, root).gold_contract, 100)


def sample_missing(spark: SparkSession, root: str) -> DataFrame:
    """Up to 25 Gold rows whose municipality name is missing."""
    return diagnostics.sample_missing(_layers(spark, root).gold_contract, 25)


def diagnose_geography(spark: SparkSession, root: str) -> DataFrame:
    """The root-cause report on missing geography as one long table of
    (section, key, metric, value) rows: overlap, by state, key profile,
    causes, failing codes and known-but-unmapped codes."""
    from cadlake.plans.pipeline import geography_report
    return geography_report(_layers(spark, root))


# Repair loop ------------------------------------------------------------------

def suggest_exact(spark: SparkSession, root: str) -> DataFrame:
    """Official code suggestions by state and space-free upper-case name."""
    L = _layers(spark, root)
    problems = diagnostics.known_but_unmapped(L.gold_contract, L.lookup, L.master, 100)
    return repair.suggest_exact(problems, L.authority).select("COD_MUN_RFB", "UF", "cd_mun", "status")


def suggest_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Official names containing the first eight characters of a missed name."""
    L = _layers(spark, root)
    problems = diagnostics.known_but_unmapped(L.gold_contract, L.lookup, L.master, 100)
    exact = repair.suggest_exact(problems, L.authority)
    return repair.suggest_fuzzy(exact, L.authority).select("COD_MUN_RFB", "UF", "cd_mun", "nm_uf_sigla", "status")


def exception_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows recovered by each exception, and the total recovered."""
    from cadlake.plans.pipeline import exception_coverage as coverage
    return coverage(_layers(spark, root))


def exception_repair_round(spark: SparkSession, root: str) -> DataFrame:
    """Repair rounds until none adds an exception: added and missing after."""
    from cadlake.plans.pipeline import repair_rounds
    return repair_rounds(_layers(spark, root))


# Quality ------------------------------------------------------------------------


# Analytics ----------------------------------------------------------------------

def monthly_entries_exits(spark: SparkSession, root: str) -> DataFrame:
    """Companies present, entering and leaving Silver month over month."""
    return analytics.monthly_entries_exits(_layers(spark, root).silver, YEAR)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes of establishments between consecutive months."""
    L = _layers(spark, root)
    recs = line_src.select_period(line_src.parse_records(
        L.lines, L.rules.layout, fields=("cnpj_basico", "cnpj_ordem", "cnpj_dv", "situacao_cadastral"),
        keep_line_key=False), YEAR)
    return analytics.status_transitions(recs)


def _year_records(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    L = _layers(spark, root)
    return line_src.select_period(line_src.parse_records(L.lines, L.rules.layout, fields, keep_line_key=False), YEAR)


def activity_entries_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Companies entering and leaving each target activity month over month:
    which logistics segments grow."""
    L = _layers(spark, root)
    return analytics.activity_entries_by_code(L.silver, L.rules.codes, YEAR)


def activity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often and how strongly each target activity goes with other ones."""
    L = _layers(spark, root)
    return analytics.activity_pairs(L.silver, L.rules.codes)


def status_reason_profile(spark: SparkSession, root: str) -> DataFrame:
    """Status and reason of the records that the active filter drops, by month."""
    return analytics.status_reason_profile(_year_records(
        spark, root, "cnpj_basico", "cnpj_ordem", "cnpj_dv", "situacao_cadastral", "motivo_situacao"))


def establishment_history(spark: SparkSession, root: str) -> DataFrame:
    """The year's monthly dumps as versions of each establishment."""
    return analytics.establishment_history(silver.normalize_keys(_year_records(
        spark, root, "cnpj_basico", "cnpj_ordem", "cnpj_dv", *analytics.VERSION_FIELDS)))


def company_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For every company, whether it is in the final table and, if not, which rule kept it out."""
    return companies.company_outcomes(_layers(spark, root).lines, YEAR)


def openings_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Establishments of each target activity by year of opening."""
    return companies.openings_by_activity(_year_records(
        spark, root, *companies.ESTABLISHMENT, "situacao_cadastral", "cnae_principal", "data_inicio"))


def branch_network(spark: SparkSession, root: str) -> DataFrame:
    """Cities linked by companies: head office in one, branches in the other."""
    fields = ("situacao_cadastral", "matriz_filial", "cnae_principal", "cnae_secundario", "uf", "cod_mun_rfb")
    records = silver.normalize_keys(_year_records(spark, root, *companies.ESTABLISHMENT, *fields))
    return companies.branch_network(geography.enrich_geography(companies.latest_state(records, fields), _layers(spark, root).master))


def _establishment_records(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return line_src.select_period(line_src.parse_records(
        L.lines, L.rules.layout, fields=("cnpj_basico", "cnpj_ordem", "situacao_cadastral"),
        keep_line_key=False), YEAR)


def approx_branch_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles (and 99th percentile) of establishments per company."""
    return analytics.approx_branch_quantiles(_establishment_records(spark, root))


def branches_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Companies with the most establishments, top 100."""
    return analytics.branches_per_company(_establishment_records(spark, root), 100)


def approx_companies_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct companies per state across Silver."""
    return analytics.approx_companies_by_state(_layers(spark, root).silver)


def activity_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows and companies per state, month and primary activity."""
    return analytics.activity_by_state_month(_layers(spark, root).silver)


# Publishing -----------------------------------------------------------------------

def write_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 final rows written as CSV with a header, read back."""
    final = _layers(spark, root).final
    path = writers.write_sample(final, scratch_path(spark, "sample"), 100)
    return writers.read_sample(spark, path, final.columns)


def write_parquet_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Write the final table as ZSTD Parquet with a fallback location; report
    the location used and the rows written there."""
    final = _layers(spark, root).final
    primary, fallback = scratch_path(spark, "final"), scratch_path(spark, "final-fallback")
    used = writers.write_parquet(final, primary, "zstd", fallback)
    return spark.read.parquet(used).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(used).alias("location"), F.lit(used == fallback).alias("fell_back"), "rows")


def export_assets(spark: SparkSession, root: str) -> DataFrame:
    """Publish the final table, three summaries and a sample; rows per asset."""
    return assets.export_assets(_layers(spark, root).final, scratch_path(spark, "export"))


def final_by_establishment(spark: SparkSession, root: str) -> DataFrame:
    """The final table with a row per establishment, under its 14-digit number."""
    from cadlake.plans.pipeline import publish_establishments
    return publish_establishments(_layers(spark, root), scratch_path(spark, "establishments"))


def publish_partitioned_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold written by ano/mes partitions and read back whole."""
    from pyspark.sql import types as T
    out = scratch_path(spark, "gold")
    g = _layers(spark, root).gold
    writers.write_partitioned(g, out)
    schema = T.StructType([f for f in g.schema.fields if f.name in GOLD_COLUMNS])
    return writers.read_partitioned(spark, out, schema)


def rerun_month_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Publish Gold for all months, rebuild March 2025 alone in place, and
    rebuild the final table from the stored Gold."""
    from cadlake.plans.pipeline import rerun_month
    return rerun_month(_layers(spark, root), 3, scratch_path(spark, "gold"), scratch_path(spark, "final"))


def late_archive_months(spark: SparkSession, root: str) -> DataFrame:
    """Months whose results are stale because an archive landed late."""
    from cadlake.streaming.landing import late_archive_months as late
    L = _layers(spark, root)
    return late(L.table("landing_files"), L.lines)



def municipality_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per state: share of official municipalities with final companies."""
    L = _layers(spark, root)
    return analytics.municipality_coverage(L.final, L.authority)


def company_state_moves(spark: SparkSession, root: str) -> DataFrame:
    """Companies moving between states month over month, by (from, to)."""
    return analytics.company_state_moves(_layers(spark, root).gold)


def secondary_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per target activity code: final companies with it as primary, secondary or both."""
    L = _layers(spark, root)
    return analytics.secondary_code_profile(L.final, L.rules.codes)
