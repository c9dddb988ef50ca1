"""Diagnostics of enriched Gold: null overlap, failures by cause and state,
orphan and unmapped codes, samples, profiles and summaries.

Every report is an aggregation whose output is bounded by small domains
(states, municipality codes, activity codes), computed with map-side partial
aggregation; the few reports that rank use a window or a top-k only over
such aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.config import DEFAULT_RULES, Rules
from cadlake.functions.columns import has_code, has_code_token, is_blank, strip_ws
from cadlake.operators.geography import master_code_summary
from cadlake.operators.joins import stored_side



def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))



def summary_by_city(final: DataFrame) -> DataFrame:
    """Companies per (state, municipality name, official code); NULLs group."""
    return final.groupBy("UF", "NOME_MUNICIPIO", "CODIGO_IBGE_7").agg(F.count(F.lit(1)).alias("companies"))


def _with_share(counts: DataFrame) -> DataFrame:
    total = F.sum("companies").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("companies") / total).cast("double"))


def distribution_by_activity(final: DataFrame, top: int | None = None, others: str = "Others") -> DataFrame:
    """Companies and share per primary code; beyond the ``top`` codes (by
    count descending, then code) one ``others`` row gathers the rest."""
    counts = final.groupBy("CNAE_PRINCIPAL").agg(F.count(F.lit(1)).alias("companies"))
    if top is not None:
        rank = F.row_number().over(Window.orderBy(F.col("companies").desc(), F.col("CNAE_PRINCIPAL").asc_nulls_last()))
        counts = (counts.withColumn("_rank", rank)
                  .withColumn("CNAE_PRINCIPAL", F.when(F.col("_rank") <= top, F.col("CNAE_PRINCIPAL")).otherwise(F.lit(others)))
                  .groupBy("CNAE_PRINCIPAL").agg(F.sum("companies").alias("companies")))
    return _with_share(counts).select("CNAE_PRINCIPAL", F.col("companies").cast("long"), "share")


def distribution_by_state(final: DataFrame) -> DataFrame:
    """Companies and share per state (NULL its own row)."""
    counts = final.groupBy("UF").agg(F.count(F.lit(1)).alias("companies"))
    return _with_share(counts).select("UF", "companies", "share")


def match_overlap(gold: DataFrame, codes: tuple[str, ...] = DEFAULT_RULES.codes) -> DataFrame:
    """Rows matching the activity rule on the primary code, on the secondary
    list and on both; ``consistent`` checks primary + secondary - both = total."""
    p, s = has_code("cnae_principal", codes), has_code_token("cnae_secundario", codes)
    agg = gold.agg(F.count(F.lit(1)).alias("total"), _count_if(p).alias("primary_matches"),
                   _count_if(s).alias("secondary_matches"), _count_if(p & s).alias("both_matches"))
    return agg.withColumn("consistent", F.col("primary_matches") + F.col("secondary_matches")
                          - F.col("both_matches") == F.col("total"))


def duplicate_groups(df: DataFrame, keys: tuple[str, ...] = ("cnpj_basico", "mes_competencia")) -> DataFrame:
    """Groups of ``keys`` holding more than one row, and the rows beyond the first."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("groups"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("excess_rows"))


def period_check(df: DataFrame, expected: str, column: str = "mes_competencia") -> DataFrame:
    """Exactly one month, and every row holds the expected one; false when empty."""
    agg = df.agg(F.count_distinct(column).alias("distinct_months"),
                 _count_if(F.col(column) == expected).alias("rows_expected"),
                 F.count(F.lit(1)).alias("total"))
    return agg.withColumn("passed", (F.col("distinct_months") == 1) & (F.col("rows_expected") == F.col("total"))
                          & (F.col("total") > 0))


def null_overlap(gold: DataFrame, name: str = "nome_municipio_rfb", code: str = "codigo_ibge_7") -> DataFrame:
    """How often name and code are missing together or alone."""
    n, c = is_blank(name), is_blank(code)
    agg = gold.agg(F.count(F.lit(1)).alias("total"), _count_if(n).alias("missing_name"),
                   _count_if(c).alias("missing_code"), _count_if(n & c).alias("both"),
                   _count_if(n | c).alias("either"), _count_if(n & ~c).alias("name_only"),
                   _count_if(c & ~n).alias("code_only"))
    return agg.withColumn("impact", _ratio(F.col("both"), F.col("total")))


def nulls_by_group(gold: DataFrame, group: str = "uf", name: str = "nome_municipio_rfb",
                   code: str = "codigo_ibge_7") -> DataFrame:
    """Per group: rows, missing names and missing codes, for groups with any missing."""
    return (gold.groupBy(group).agg(F.count(F.lit(1)).alias("total"), _count_if(is_blank(name)).alias("missing_name"),
                                    _count_if(is_blank(code)).alias("missing_code"))
            .where(F.col("missing_name") + F.col("missing_code") > 0))


def filter_missing(df: DataFrame, cols: tuple[str, ...] = ("NOME_MUNICIPIO", "CODIGO_IBGE_7"), how: str = "any") -> DataFrame:
    """Rows where any (or all) of ``cols`` is NULL or blank."""
    conds = [is_blank(c) for c in cols]
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond | c) if how == "any" else (cond & c)
    return df.where(cond)


def missing_rows_by_group(contract_rows: DataFrame, group: str = "UF") -> DataFrame:
    """Rows missing name or code per group, each row counted once."""
    return filter_missing(contract_rows).groupBy(group).agg(F.count(F.lit(1)).alias("rows"))


def top_k(df: DataFrame, order: list, k: int | None) -> DataFrame:
    """Sort by ``order`` (columns or names, the last ones breaking ties) and
    keep the first ``k`` rows; planned as a per-task top-k and one merge, never
    a full sort. ``k=None`` keeps every row, sorted."""
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def orphan_codes(contract_rows: DataFrame, lookup: DataFrame, k: int | None = 50) -> DataFrame:
    """Codes used by Gold rows but absent from the lookup (NULL included), by
    code and state (NULL state shown as ''), largest first."""
    codes = lookup.select(F.col("cod_mun_rfb").alias("COD_MUN_RFB")).distinct()
    out = (contract_rows.join(codes, "COD_MUN_RFB", "left_anti")
           .groupBy("COD_MUN_RFB", F.coalesce("UF", F.lit("")).alias("UF"))
           .agg(F.count(F.lit(1)).alias("rows")))
    return top_k(out, [F.col("rows").desc(), F.col("COD_MUN_RFB").asc_nulls_last(), F.col("UF").asc_nulls_last()], k)


def known_but_unmapped(contract_rows: DataFrame, lookup: DataFrame, master: DataFrame, k: int | None = 100) -> DataFrame:
    """Gold rows missing geography whose code is in the lookup but has no
    master row with an official code; counted by (code, lookup name, state)."""
    mapped = master.where(F.col("codigo_ibge_7").isNotNull()).select(F.col("cod_mun_rfb").alias("COD_MUN_RFB")).distinct()
    names = lookup.select(F.col("cod_mun_rfb").alias("COD_MUN_RFB"), F.col("nome_mun_rfb").alias("NOME_MUN_RFB"))
    out = (filter_missing(contract_rows)
           .join(names, "COD_MUN_RFB", "inner")
           .join(stored_side(mapped, "mapped-codes"), "COD_MUN_RFB", "left_anti")
           .groupBy("COD_MUN_RFB", "NOME_MUN_RFB", "UF").agg(F.count(F.lit(1)).alias("rows")))
    return top_k(out, [F.col("rows").desc(), F.col("COD_MUN_RFB").asc_nulls_last(), F.col("UF").asc_nulls_last(),
                       F.col("NOME_MUN_RFB").asc_nulls_last()], k)


def key_profile(df: DataFrame, column: str = "cod_mun_rfb", width: int = DEFAULT_RULES.code_width) -> DataFrame:
    """Rows, blanks, values shorter than ``width`` and the length range of a
    code column as stored (trimmed, not padded)."""
    t = strip_ws(column)
    return df.agg(F.count(F.lit(1)).alias("total"), _count_if(is_blank(column)).alias("blank"),
                  _count_if(F.col(column).isNotNull() & (F.length(t) < width)).alias("short"),
                  F.min(F.length(t)).cast("int").alias("min_len"), F.max(F.length(t)).cast("int").alias("max_len"))


def label_causes(missing_rows: DataFrame, lookup: DataFrame, master: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each row missing geography labelled with the first cause that applies:
    abroad, code unknown to the lookup, no official name match for the code,
    state outside the code's official states, or other.

    The master is reduced to one row per code first, so towns sharing a name
    never count a row twice.
    """
    known = lookup.select(F.col("cod_mun_rfb").alias("_code"), F.lit(True).alias("_known")).distinct()
    summary = master_code_summary(master).select(F.col("cod_mun_rfb").alias("_mcode"), "has_match", "ufs")
    joined = (missing_rows.join(known, F.col("COD_MUN_RFB") == F.col("_code"), "left")
              .join(stored_side(summary, "master-codes"), F.col("COD_MUN_RFB") == F.col("_mcode"), "left"))
    cause = (F.when(F.col("UF") == rules.abroad_state, "exterior")
             .when(F.col("_known").isNull(), "unknown_code")
             .when(~F.coalesce(F.col("has_match"), F.lit(False)), "name_mismatch")
             .when(~F.coalesce(F.array_contains("ufs", F.col("UF")), F.lit(False)), "state_mismatch")
             .otherwise("other"))
    return joined.withColumn("cause", cause).drop("_code", "_known", "_mcode", "has_match", "ufs")


def classify_join_failures(contract_rows: DataFrame, lookup: DataFrame, master: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Missing-geography rows counted by first cause; rows sum to the missing rows."""
    labelled = label_causes(filter_missing(contract_rows), lookup, master, rules)
    return labelled.groupBy("cause").agg(F.count(F.lit(1)).alias("rows"))


def top_failed_codes(contract_rows: DataFrame, lookup: DataFrame, master: DataFrame, k: int | None = 100,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Causes per (code, state), largest first."""
    labelled = label_causes(filter_missing(contract_rows), lookup, master, rules)
    out = labelled.groupBy("COD_MUN_RFB", "UF", "cause").agg(F.count(F.lit(1)).alias("rows"))
    return top_k(out, [F.col("rows").desc(), F.col("COD_MUN_RFB").asc_nulls_last(), F.col("UF").asc_nulls_last(),
                       F.col("cause").asc()], k)


def column_completeness(df: DataFrame) -> DataFrame:
    """NULL count and fill rate of every column (blank strings are not NULL)."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot("_total", df.columns, "column_name", "nulls")
    return long.select("column_name", F.col("nulls").cast("long"),
                       F.when(F.col("_total") > 0, 1 - F.col("nulls") / F.col("_total")).cast("double").alias("fill_rate"))


def dedup_impact(gold: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """Rows before deduplication, distinct keys after, share removed."""
    agg = gold.agg(F.count(F.lit(1)).alias("before"), F.count_distinct(key).alias("after"))
    return agg.withColumn("removed_share", _ratio(F.col("before") - F.col("after"), F.col("before")))


def head_tail(df: DataFrame, key: str = "CNPJ_COMPLETO", n: int = 5,
              cols: tuple[str, ...] = ("CNPJ_COMPLETO", "CNAE_PRINCIPAL", "UF", "NOME_MUNICIPIO", "CODIGO_IBGE_7")) -> DataFrame:
    """First and last ``n`` rows by key (two top-k scans, no full sort)."""
    head = df.orderBy(F.col(key).asc_nulls_last()).limit(n).select(F.lit("head").alias("part"), *cols)
    tail = df.orderBy(F.col(key).desc_nulls_last()).limit(n).select(F.lit("tail").alias("part"), *cols)
    return head.unionByName(tail)


def sample_missing_sorted(contract_rows: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` rows missing geography by state, code, key, then the rest."""
    cols = ["CNPJ_COMPLETO", "UF", "COD_MUN_RFB", "NOME_MUNICIPIO", "CODIGO_IBGE_7", "MES_COMPETENCIA"]
    order = ["UF", "COD_MUN_RFB", "CNPJ_COMPLETO", "NOME_MUNICIPIO", "CODIGO_IBGE_7", "MES_COMPETENCIA"]
    return (filter_missing(contract_rows).select(*cols)
            .orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n))


def sample_missing(contract_rows: DataFrame, n: int = 25) -> DataFrame:
    """Up to ``n`` rows whose municipality name is missing (repeatable: by key)."""
    cols = ["CNPJ_COMPLETO", "UF", "COD_MUN_RFB", "NOME_MUNICIPIO"]
    return (filter_missing(contract_rows, ("NOME_MUNICIPIO",)).select(*cols)
            .orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n))


def filter_period(df: DataFrame, year: int, month: int, column: str = "MES_COMPETENCIA") -> DataFrame:
    """Rows of one month, spelled ``01``, ``1`` or ``2025-01``; a table without
    the month column is returned whole."""
    if column not in df.columns:
        return df
    spellings = [f"{month:02d}", str(month), f"{year:04d}-{month:02d}"]
    return df.where(F.col(column).cast("string").isin(spellings))


def rows_of_state(final: DataFrame, state: str) -> DataFrame:
    """Final rows of one state."""
    return final.where(F.col("UF") == state)
