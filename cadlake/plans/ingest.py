"""Batch ingestion of the landing area: archives to parsed records, with
rejects for unreadable archives and short members, and the production run
over them."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.config import DEFAULT_RULES, FINAL_CONTRACT, Rules
from cadlake.functions.columns import month_from_path
from cadlake.operators import diagnostics, geography, gold
from cadlake.operators.joins import stored_side
from cadlake.operators.silver import build_silver
from cadlake.plans.pipeline import RunConfig, run_pipeline
from cadlake.session import ship_package
from cadlake.sinks import writers
from cadlake.sources import archives
from cadlake.sources import lines as line_src

log = logging.getLogger(__name__)

INGEST_COLUMNS = ("file_path", "member_name", "line_no", "mes_competencia", "cnpj_basico", "situacao_cadastral",
                  "cnae_principal", "cnae_secundario", "uf", "cod_mun_rfb")


@dataclass
class Ingested:
    """The archives with their outcomes, their members, the lines and parsed
    records of members with enough fields, and both reject tables."""

    archives: DataFrame
    members: DataFrame
    lines: DataFrame
    records: DataFrame
    unreadable: DataFrame
    short_members: DataFrame


def ingest_archives(spark: SparkSession, landing_root: str, rules: Rules = DEFAULT_RULES,
                    lines_path: str | None = None, year: int | None = None, month: int | None = None) -> Ingested:
    """Read the archives under ``landing_root`` into parsed records: all, or
    those of a year or month, by their paths. No other archive is opened.

    The archives are unpacked once into a Parquet line table (under the
    checkpoint folder unless ``lines_path`` is given). Members with too few
    fields are known from the same pass.
    """
    listing = archives.list_archives(spark, landing_root)
    if year is not None:
        listing = line_src.select_period(listing.withColumn("month", month_from_path("file_path")), year, month, "month").drop("month")
    inp = archives.read_archives(spark, landing_root, listing, lines_path)
    short = inp.short_members(rules.layout.min_fields)
    line_src.warn_short_members(short)
    for r in inp.unreadable.toLocalIterator():
        log.warning("skipping %s archive %s: %s", r.outcome, r.file_path, r.detail)
    lines = inp.kept_lines(rules.layout.min_fields)
    records = line_src.parse_records(lines, rules.layout, gate_members=False).select(*INGEST_COLUMNS)
    return Ingested(inp.archives, inp.members, lines, records, inp.unreadable, short)


def unreadable_with_landing(unreadable: DataFrame, landing: DataFrame) -> DataFrame:
    """Unreadable archives with the time they landed."""
    return (unreadable.join(landing.select("file_path", "landed_at"), "file_path", "left")
            .select("file_path", "landed_at", "reason"))


def register_year_run(spark: SparkSession, landing_root: str, lookup: DataFrame, areas: DataFrame,
                      exceptions: DataFrame | None, output_root: str, year: int = 2025,
                      month: int | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The production run over the landing area; returns the published final table."""
    ing = ingest_archives(spark, landing_root, rules, f"{output_root}/bronze/lines", year, month)
    config = RunConfig(output_root=output_root, year=year, month=month, rules=rules)
    manifest = run_pipeline(spark, ing.lines, lookup, areas, exceptions, config, ing.unreadable, ing.short_members)
    return spark.read.parquet(manifest["final_path"])


def reconcile_landing(spark: SparkSession, landing_root: str, landing: DataFrame, output_root: str,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ingest the landing area and account for every archive.

    Stores the parsed ``records`` and both reject tables (``rejected_archives``,
    ``rejected_members``) and returns a row per archive: whether it was read,
    damaged or unreadable, its month, when it landed, and its lines: all, those
    of skipped members, and the rest, which became records. An archive that is
    damaged anywhere gives no lines at all. A storage error fails the run.
    """
    ing = ingest_archives(spark, landing_root, rules)
    writers.write_parquet(ing.records, f"{output_root}/records")
    writers.write_parquet(ing.unreadable, f"{output_root}/rejected_archives")
    writers.write_parquet(ing.short_members, f"{output_root}/rejected_members")
    landed = landing.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    total = ing.members.groupBy("file_path").agg(F.sum("lines").alias("_lines"))
    skipped = ing.short_members.groupBy("file_path").agg(F.sum("lines").alias("_skipped"))
    account = ing.archives
    for side in (landed, total, skipped):
        account = account.join(side, "file_path", "left")
    lines, left_out = (F.coalesce(c, F.lit(0)).cast("long") for c in ("_lines", "_skipped"))
    return account.select(
        "file_path", month_from_path("file_path").alias("mes_competencia"), "landed_at",
        "outcome", lines.alias("lines"), left_out.alias("skipped_lines"),
        (lines - left_out).alias("records"))


def publish_months(spark: SparkSession, landing_root: str, lookup: DataFrame, areas: DataFrame,
                   exceptions: DataFrame | None, output_root: str, year: int = 2025,
                   months: Iterable[int] = range(1, 13), rules: Rules = DEFAULT_RULES, at_once: int = 6) -> DataFrame:
    """Run each of ``months`` on its own and return all months published so far.

    A run opens only its month's archives. It replaces that month's company
    table, city summary and sample (100 rows), and no other month's; a month
    without companies gets an empty table. Together the company tables are a
    panel with a row per company and month.

    A month has few archives, and each member is unpacked by one task, so
    ``at_once`` runs share the cluster.
    """
    ship_package(spark)
    master = stored_side(geography.build_geo_master(
        geography.read_code_lookup(lookup, rules.code_width), geography.conform_authority(areas),
        geography.load_exceptions(spark, exceptions, rules.code_width), rules), "master")

    def publish(month: int) -> None:
        lines = ingest_archives(spark, landing_root, rules, year=year, month=month).lines
        rows = geography.enrich_geography(build_silver(lines, year, month, rules, gate_members=False), master)
        companies = gold.final_table(rows.withColumn("mes_competencia", F.lit(str(month))), year=year)
        folder = f"ano={year:04d}/mes={month:02d}"
        published = spark.read.parquet(writers.write_parquet(companies, f"{output_root}/companies/{folder}"))
        writers.write_parquet(diagnostics.summary_by_city(published), f"{output_root}/summary_by_city/{folder}")
        writers.write_sample(published, f"{output_root}/sample/{folder}", form="parquet")

    with ThreadPoolExecutor(at_once) as runs:
        # Each run needs its own copy of the session's local properties.
        for run in [runs.submit(inheritable_thread_target(spark)(publish), month) for month in dict.fromkeys(months)]:
            run.result()
    return spark.read.schema(FINAL_CONTRACT).parquet(f"{output_root}/companies").select(*FINAL_CONTRACT.names)
