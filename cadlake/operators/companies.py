"""What became of each company, and how establishments spread over cities and years."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.config import DEFAULT_RULES, Rules
from cadlake.functions.columns import month_from_path
from cadlake.operators.joins import stored_side
from cadlake.operators.silver import activity_match
from cadlake.sources.lines import MEMBER_KEY, fields_frame, short_members

ESTABLISHMENT = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")

# From the outcome that counts least to the one that decides.
OUTCOMES = ("other_period", "skipped_file", "other_activity", "inactive", "published")


def company_outcomes(lines: DataFrame, year: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every company in the register: whether a year's final table has it, and if not, why.

    A company's best record decides: ``published``; ``inactive``, though it has a
    target activity; ``other_activity``; ``skipped_file``, only in members with too
    few fields; ``other_period``, not in this year at all. Records are merged per
    company in each task before the shuffle.
    """
    fields = {f: getattr(rules.layout, f) for f in ("cnpj_basico", "situacao_cadastral", "cnae_principal", "cnae_secundario")}
    short = stored_side(short_members(lines, rules.layout.min_fields).select(*MEMBER_KEY, F.lit(True).alias("_short")), "short-members")
    records = fields_frame(lines, fields, keys=MEMBER_KEY).join(short, list(MEMBER_KEY), "left").where(F.col("cnpj_basico").isNotNull())
    month = month_from_path("file_path")
    primary, secondary = activity_match(rules.codes)
    level = (F.when(~F.coalesce(month.startswith(f"{year:04d}-"), F.lit(False)), 0).when(F.col("_short"), 1)
             .when(~(primary | secondary), 2).when(F.coalesce(F.col("situacao_cadastral") != rules.active_status, F.lit(True)), 3).otherwise(4))
    return records.groupBy("cnpj_basico").agg(F.max(level).alias("_level"), F.count(F.lit(1)).alias("records"),
                                              F.min(month).alias("first_month"), F.max(month).alias("last_month")).select(
        "cnpj_basico", F.element_at(F.array(*map(F.lit, OUTCOMES)), F.col("_level") + 1).alias("outcome"), "records",
        "first_month", "last_month")


def latest_state(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Each establishment as its latest month shows it; left out if that month's records differ in ``fields``."""
    state = F.struct(*fields)
    months = records.dropna(subset=list(ESTABLISHMENT)).groupBy(*ESTABLISHMENT, "mes_competencia").agg(
        F.min(state).alias("state"), F.max(state).alias("other"))
    last = months.groupBy(*ESTABLISHMENT).agg(F.max("mes_competencia").alias("mes_competencia"),
                                               F.max_by(F.struct("state", "other"), "mes_competencia").alias("last"))
    return last.where(F.col("last.state").eqNullSafe(F.col("last.other"))).select(
        *ESTABLISHMENT, "mes_competencia", "last.state.*")


def openings_by_activity(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Establishments by target activity and year of opening, and how many of them are active.

    ``start_year`` is null for what isn't a real date.
    """
    opened = F.when(F.col("data_inicio").rlike(r"^[0-9]{8}\z"), F.year(F.try_to_date("data_inicio", "yyyyMMdd")))
    return (latest_state(records, ("situacao_cadastral", "cnae_principal", "data_inicio"))
            .where(F.col("cnae_principal").isin(*rules.codes)).groupBy("cnae_principal", opened.alias("start_year"))
            .agg(F.count(F.lit(1)).alias("establishments"), F.count_if(F.col("situacao_cadastral") == rules.active_status).alias("active")))


def branch_network(placed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which cities are linked by companies: head office in one, branches of a target activity in the other.

    ``placed`` are establishments with the official code of their city.
    """
    active = placed.where((F.col("situacao_cadastral") == rules.active_status) & F.col("codigo_ibge_7").isNotNull())
    primary, secondary = activity_match(rules.codes)
    heads = active.where(F.col("matriz_filial") == "1").select("cnpj_basico", F.col("codigo_ibge_7").alias("head_office_city")).distinct()
    branches = active.where((F.col("matriz_filial") == "2") & (primary | secondary)).groupBy(
        "cnpj_basico", F.col("codigo_ibge_7").alias("branch_city")).agg(F.count(F.lit(1)).alias("branches"))
    return heads.join(branches, "cnpj_basico").groupBy("head_office_city", "branch_city").agg(
        F.sum("branches").alias("branches"), F.count(F.lit(1)).alias("companies"))
