"""Register analytics: density, month-over-month flows, status transitions,
establishment counts and dashboard cubes.

Per-company and per-establishment work is grouped by key after map-side
partial aggregation; windows only run over already-aggregated rows whose
group size is bounded (an establishment has at most one row per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadlake.config import ACTIVE_STATUS
from cadlake.functions.columns import code_tokens, held_codes
from cadlake.operators.joins import stored_side


def company_density_by_area(final: DataFrame, authority: DataFrame) -> DataFrame:
    """Companies per km² for each official municipality with a positive area."""
    counts = (final.where(F.col("CODIGO_IBGE_7").isNotNull())
              .groupBy(F.col("CODIGO_IBGE_7").alias("codigo_ibge_7")).agg(F.count(F.lit(1)).alias("companies")))
    areas = authority.where(F.col("ar_mun_2025") > 0).select(
        F.col("cd_mun").alias("codigo_ibge_7"), F.col("ar_mun_2025").alias("area_km2"))
    return (counts.join(areas, "codigo_ibge_7", "inner")
            .withColumn("density", (F.col("companies") / F.col("area_km2")).cast("double")))


def _next_month(c: str):
    return F.date_format(F.add_months(F.to_date(F.concat(F.col(c), F.lit("-01"))), 1), "yyyy-MM")


def month_spine(year: int, first: int = 1, last: int = 12, column: str = "mes_competencia"):
    """The ``YYYY-MM`` labels of a year's months as a column expression list."""
    return F.explode(F.array(*[F.lit(f"{year:04d}-{m:02d}") for m in range(first, last + 1)])).alias(column)


def monthly_entries_exits(silver: DataFrame, year: int = 2025, first: int = 2, last: int = 12) -> DataFrame:
    """Per month: companies present, entering (absent the month before) and
    leaving (present the month before, absent now).

    One pass: each Silver row stands for "present in its month" and "was
    present in the previous month" of the next month; one grouping on
    (company, month), combined map-side, merges both, and a second grouping
    per month (a handful of rows) counts the flows. No company is gathered
    into one task, and Silver is read once.
    """
    rows = silver.where(F.col("cnpj_basico").isNotNull()).select(
        "cnpj_basico",
        F.inline(F.array(
            F.struct(F.col("mes_competencia").alias("mes_competencia"), F.lit(True).alias("now"), F.lit(False).alias("before")),
            F.struct(_next_month("mes_competencia").alias("mes_competencia"), F.lit(False).alias("now"), F.lit(True).alias("before")),
        )))
    presence = rows.groupBy("cnpj_basico", "mes_competencia").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    flows = presence.groupBy("mes_competencia").agg(
        F.count_if(F.col("now")).alias("present"),
        F.count_if(F.col("now") & ~F.col("before")).alias("entered"),
        F.count_if(~F.col("now") & F.col("before")).alias("left"))
    spine = silver.sparkSession.range(1).select(month_spine(year, first, last))
    # One row per month on both sides: bounded by the calendar.
    return (spine.join(F.broadcast(flows), "mes_competencia", "left")
            .select("mes_competencia", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("present", "entered", "left")]))


def activity_entries_by_code(silver: DataFrame, codes: tuple[str, ...], year: int = 2025, first: int = 2,
                             last: int = 12) -> DataFrame:
    """Per month and target code: companies with the code, those that had not
    held it the month before, and those that held it then but no longer.

    A company holds a code in a month when any of its rows has it as primary
    or secondary activity. Months and codes without companies give zeros.
    """
    targets = F.array(*[F.lit(c) for c in codes])
    held = silver.select("cnpj_basico", "mes_competencia", F.explode(F.array_intersect(
        held_codes("cnae_principal", "cnae_secundario"), targets)).alias("cnae"))
    rows = held.select("cnpj_basico", "cnae", F.inline(F.array(
        F.struct(F.col("mes_competencia"), F.lit(True).alias("now"), F.lit(False).alias("before")),
        F.struct(_next_month("mes_competencia").alias("mes_competencia"), F.lit(False).alias("now"), F.lit(True).alias("before")))))
    presence = rows.groupBy("cnpj_basico", "cnae", "mes_competencia").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    flows = presence.groupBy("mes_competencia", "cnae").agg(
        F.count_if(F.col("now")).alias("present"),
        F.count_if(F.col("now") & ~F.col("before")).alias("entered"),
        F.count_if(~F.col("now") & F.col("before")).alias("left"))
    spine = silver.sparkSession.range(1).select(month_spine(year, first, last)).select("mes_competencia", F.explode(targets).alias("cnae"))
    # At most one row per month and target code on both sides.
    return (spine.join(F.broadcast(flows), ["mes_competencia", "cnae"], "left")
            .select("mes_competencia", "cnae", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("present", "entered", "left")]))


def status_reason_profile(records: DataFrame, active: str = ACTIVE_STATUS) -> DataFrame:
    """Why records are not active: per month, status and reason, the records
    and the distinct establishments (a missing part of their number is a value)."""
    dropped = records.where(~F.coalesce(F.col("situacao_cadastral") == active, F.lit(False)))
    return dropped.groupBy("mes_competencia", "situacao_cadastral", "motivo_situacao").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("cnpj_basico", "cnpj_ordem", "cnpj_dv")).alias("establishments"))


def activity_pairs(silver: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Which activities companies combine with each target code.

    ``share`` of the code's companies also have ``other_code``; ``lift`` is
    that share over the other code's share among all companies, so above 1 the
    two go together more often than by chance. Only seven-digit codes count.

    Each company becomes one set of codes (no larger than the catalogue of
    activities), which gives its totals and its pairs at once. The counts, one
    row per pair of codes, are stored and then compared with each other.
    """
    valid = F.filter(held_codes("cnae_principal", "cnae_secundario"), lambda c: c.rlike(r"^[0-9]{7}\z"))
    companies = (silver.select("cnpj_basico", F.explode_outer(valid).alias("code"))
                 .groupBy("cnpj_basico").agg(F.collect_set("code").alias("held")))
    # Without a code: totals of the other one; without both: all companies.
    nobody = F.array(F.lit(None).cast("string"))
    firsts = F.concat(nobody, F.array_intersect("held", F.array(*[F.lit(c) for c in codes])))
    counts = stored_side(
        companies.select("held", F.explode(firsts).alias("code"))
        .select("code", F.explode(F.when(F.col("code").isNull(), F.concat(nobody, "held")).otherwise(F.col("held"))).alias("other_code"))
        .groupBy("code", "other_code").agg(F.count(F.lit(1)).alias("companies")), "activity-pairs")
    totals = counts.where(F.col("code").isNull())
    every = totals.where(F.col("other_code").isNull()).select(F.col("companies").cast("double")).first()
    one = totals.select(F.col("other_code").alias("code"), F.col("companies").alias("_with_code"))
    other = totals.select("other_code", F.col("companies").alias("_with_other"))
    return (counts.where(F.col("code") != F.col("other_code")).join(one, "code").join(other, "other_code")
            .select("code", "other_code", "companies", (F.col("companies") / F.col("_with_code")).alias("share"),
                    (F.col("companies") * F.lit(every[0] if every else None) / (F.col("_with_code") * F.col("_with_other"))).alias("lift")))


VERSION_FIELDS = ("situacao_cadastral", "cnae_principal", "cnae_secundario", "uf", "cod_mun_rfb")


def establishment_history(records: DataFrame) -> DataFrame:
    """Monthly full dumps as one history: each establishment's versions, with
    the first and last month in which they held.

    ``records`` are normalised (state, code). A month in which an establishment
    shows two different versions says nothing certain and is left out; months
    without it don't end a version. Repeated records are merged in each task
    before the shuffle; after it an establishment has one row per month.
    """
    est = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    fields = [F.replace(F.col(c), F.lit(" "), F.lit("")).alias(c) if c == "cnae_secundario" else F.col(c) for c in VERSION_FIELDS]
    monthly = (records.dropna(subset=list(est)).select(*est, "mes_competencia", F.struct(*fields).alias("version"))
               .groupBy(*est, "mes_competencia").agg(F.min("version").alias("version"), F.max("version").alias("_other"))
               .where(F.col("version").eqNullSafe(F.col("_other"))))
    by_month = Window.partitionBy(*est).orderBy("mes_competencia")
    changed = (~F.col("version").eqNullSafe(F.lag("version").over(by_month))).cast("int")
    runs = (monthly.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(by_month))
            .withColumn("_last", F.sum("_changed").over(Window.partitionBy(*est))))
    return (runs.groupBy(*est, "_run", "_last")
            .agg(F.min("mes_competencia").alias("valid_from"), F.max("mes_competencia").alias("valid_to"),
                 F.count(F.lit(1)).alias("months"), F.first("version").alias("version"))
            .select(*est, "valid_from", "valid_to", "months", *[F.col("version")[c].alias(c) for c in VERSION_FIELDS],
                    (F.col("_run") == F.col("_last")).alias("is_current")))


def status_transitions(records: DataFrame, status: str = "situacao_cadastral") -> DataFrame:
    """Counts of (from, to) status between consecutive months an establishment
    appears in; months where it shows more than one status are dropped."""
    est = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    keyed = records.where(F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull() & F.col("cnpj_dv").isNotNull())
    value = F.coalesce(F.col(status), F.lit("\u0000"))
    monthly = (keyed.groupBy(*est, "mes_competencia").agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
               .where(F.col("_low") == F.col("_high"))
               .withColumn("status", F.nullif("_low", F.lit("\u0000"))))
    w = Window.partitionBy(*est).orderBy("mes_competencia")
    pairs = monthly.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                           F.lag("mes_competencia").over(w).alias("_prev"))
    return (pairs.where(F.col("_prev").isNotNull())
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


def establishments_per_company(records: DataFrame) -> DataFrame:
    """Distinct branch numbers per company (two-level aggregation)."""
    return (records.where(F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull())
            .select("cnpj_basico", "cnpj_ordem").distinct()
            .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("establishments")))


def approx_branch_quantiles(records: DataFrame, qs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of establishments per company (Greenwald-Khanna
    sketches merged across tasks; relative rank error about 1/accuracy)."""
    per_company = establishments_per_company(records)
    values = per_company.agg(F.percentile_approx("establishments", list(qs), accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("long"))


def branches_per_company(records: DataFrame, k: int | None = 100, active: str = ACTIVE_STATUS) -> DataFrame:
    """Companies with the most establishments; ``active_establishments`` counts
    those whose latest month present has a record with the active status."""
    keyed = records.where(F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull())
    is_active = F.coalesce(F.col("situacao_cadastral") == active, F.lit(False)).alias("is_active")
    latest = keyed.groupBy("cnpj_basico", "cnpj_ordem").agg(F.max(F.struct("mes_competencia", is_active)).alias("_l"))
    out = latest.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("establishments"),
        F.count_if(F.col("_l.is_active")).alias("active_establishments"))
    out = out.orderBy(F.col("establishments").desc(), F.col("cnpj_basico").asc())
    return out.limit(k) if k is not None else out


def approx_companies_by_state(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per state."""
    return silver.groupBy("uf").agg(F.approx_count_distinct("cnpj_basico", rsd).cast("long").alias("companies"))


def activity_by_state_month(silver: DataFrame) -> DataFrame:
    """Rows and distinct companies per (state, month, primary activity)."""
    return silver.groupBy("uf", "mes_competencia", "cnae_principal").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("cnpj_basico").alias("companies"))


def municipality_coverage(final: DataFrame, authority: DataFrame) -> DataFrame:
    """Per state: official municipalities, those with at least one final
    company, their share, and companies per covered municipality."""
    counts = (final.where(F.col("CODIGO_IBGE_7").isNotNull())
              .groupBy(F.col("CODIGO_IBGE_7").alias("cd_mun")).agg(F.count(F.lit(1)).alias("_companies")))
    per_mun = authority.select("cd_mun", "nm_uf_sigla").join(counts, "cd_mun", "left")
    out = per_mun.groupBy(F.col("nm_uf_sigla").alias("uf")).agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.count_if(F.col("_companies").isNotNull()).alias("covered"),
        F.coalesce(F.sum("_companies"), F.lit(0)).cast("long").alias("companies"))
    return out.select(
        "uf", "municipalities", "covered",
        (F.col("covered") / F.col("municipalities")).cast("double").alias("coverage"),
        "companies",
        F.try_divide(F.col("companies").cast("double"), F.col("covered").cast("double")).alias("companies_per_covered"))


def company_state_moves(gold: DataFrame) -> DataFrame:
    """Moves of companies between states, month over month.

    Per (company, month) the first row by state, code, primary and secondary
    activity (ascending, NULLs last) is the company's location; consecutive
    months in which it appears are compared and changes counted by
    (from state, to state). The per-month reduction is a map-side combined
    aggregation, so the window sees at most one row per company and month.
    """
    first = gold.where(F.col("cnpj_basico").isNotNull()).groupBy("cnpj_basico", "mes_competencia").agg(
        F.min(F.struct(F.col("uf").isNull().alias("_n0"), F.col("uf").alias("uf"),
                       F.col("cod_mun_rfb").isNull().alias("_n1"), F.col("cod_mun_rfb").alias("cod_mun_rfb"),
                       F.col("cnae_principal").isNull().alias("_n2"), F.col("cnae_principal").alias("cnae_principal"),
                       F.col("cnae_secundario").isNull().alias("_n3"), F.col("cnae_secundario").alias("cnae_secundario"))
              ).alias("_first"))
    w = Window.partitionBy("cnpj_basico").orderBy("mes_competencia")
    pairs = first.select(F.lag("_first.uf").over(w).alias("from_uf"), F.col("_first.uf").alias("to_uf"),
                         F.lag("mes_competencia").over(w).alias("_prev"))
    return (pairs.where(F.col("_prev").isNotNull() & ~F.col("from_uf").eqNullSafe(F.col("to_uf")))
            .groupBy("from_uf", "to_uf").agg(F.count(F.lit(1)).alias("moves")))


def secondary_code_profile(final: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Per target code: final companies holding it as primary only, as a
    secondary token only, and as both."""
    tokens = F.array_distinct(code_tokens("CNAE_SECUNDARIO"))
    targets = F.array(*[F.lit(c) for c in codes])
    held = F.array_union(
        F.array_intersect(tokens, targets),
        F.when(F.col("CNAE_PRINCIPAL").isin(list(codes)), F.array(F.col("CNAE_PRINCIPAL"))).otherwise(F.array().cast("array<string>")))
    exploded = final.select("CNPJ_COMPLETO", "CNAE_PRINCIPAL", tokens.alias("_tokens"), F.explode(held).alias("code"))
    as_primary = F.col("CNAE_PRINCIPAL") == F.col("code")
    as_secondary = F.array_contains("_tokens", F.col("code"))
    return exploded.groupBy("code").agg(
        F.count_if(as_primary & ~as_secondary).alias("primary_only"),
        F.count_if(~as_primary & as_secondary).alias("secondary_only"),
        F.count_if(as_primary & as_secondary).alias("both"))
