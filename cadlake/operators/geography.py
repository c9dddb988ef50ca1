"""Geography: the register's municipality lookup, the official authority
table, hand-kept exceptions, the master that ties them and the enrichment of
Silver rows with official municipality codes.

The dimensions hold the country's municipalities (a few thousand rows, fixed
as the facts grow). Joins among them are left to the planner, which sees
their file sizes; the master is broadcast to the facts after its size is
checked, so no fact row is shuffled to enrich it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadlake.config import DEFAULT_RULES, EXCEPTION_SCHEMA, GOLD_COLUMNS, Rules
from cadlake.functions.columns import name_key, strip_ws, zfill
from cadlake.operators.joins import stored_side

log = logging.getLogger(__name__)


def read_code_lookup(lookup: DataFrame, width: int = DEFAULT_RULES.code_width) -> DataFrame:
    """Trimmed, zero-filled codes and trimmed, upper-cased names (accents kept)."""
    return lookup.select(
        zfill(strip_ws("cod_mun_rfb"), width).alias("cod_mun_rfb"),
        F.upper(strip_ws("nome_mun_rfb")).alias("nome_mun_rfb"),
    )


def read_code_lookup_csv(spark: SparkSession, path: str, width: int = DEFAULT_RULES.code_width) -> DataFrame:
    """The lookup as delivered: headerless ``code;name`` latin1 text."""
    raw = (spark.read.schema("cod_mun_rfb STRING, nome_mun_rfb STRING")
           .options(sep=";", encoding="ISO-8859-1", header=False, quote='"', escape='"')
           .csv(path))
    return read_code_lookup(raw, width)


def conform_authority(areas: DataFrame) -> DataFrame:
    """Official municipalities with upper-cased name and state and the
    accent-free ``name_key`` used for matching."""
    return areas.select(
        F.col("cd_mun").cast("int").alias("cd_mun"),
        F.upper("nm_mun").alias("nm_mun"),
        F.upper("nm_uf_sigla").alias("nm_uf_sigla"),
        F.col("ar_mun_2025").cast("double").alias("ar_mun_2025"),
        name_key("nm_mun").alias("name_key"),
    )


def load_exceptions(spark: SparkSession, source: DataFrame | None = None,
                    width: int = DEFAULT_RULES.code_width, validate: bool = True) -> DataFrame:
    """The exception table with its fixed schema and codes zero-filled, or an
    empty table of the same schema when no source is given.

    ``validate`` stops the job when two rows share a padded code.
    """
    if source is None:
        return spark.createDataFrame([], EXCEPTION_SCHEMA)
    exc = source.select(
        zfill(strip_ws(F.col("cod_mun_rfb").cast("string")), width).alias("cod_mun_rfb"),
        F.col("uf_rfb").cast("string").alias("uf_rfb"),
        F.col("codigo_ibge_7").cast("int").alias("codigo_ibge_7"),
        F.col("uf_ibge").cast("string").alias("uf_ibge"),
        F.col("nome_municipio_ibge").cast("string").alias("nome_municipio_ibge"),
    )
    return unique_codes_checked(exc) if validate else exc


def unique_codes_checked(exceptions: DataFrame) -> DataFrame:
    """The exception table with its uniqueness check inside the plan: a
    padded code that occurs twice raises an error in whatever job reads the
    table, so the check costs no job of its own."""
    counted = exceptions.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("cod_mun_rfb")))
    checked = F.assert_true(F.col("_copies") == 1, F.concat(F.lit("exception table repeats code "), F.col("cod_mun_rfb")))
    return counted.where(checked.isNull()).drop("_copies")



def join_code_lookup(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the register's municipality name by code, keeping unmatched rows.

    The lookup is unique on its code, so the row count is unchanged. It is a
    plain table scan, so the planner sees its file size and broadcasts it.
    """
    return silver.join(lookup.select("cod_mun_rfb", "nome_mun_rfb"), "cod_mun_rfb", "left")


def join_normalized_name(lookup: DataFrame, authority: DataFrame) -> DataFrame:
    """Each lookup row paired with every official municipality of equal name
    key (any state); a lookup row without a pair keeps NULLs."""
    a = authority.select("cd_mun", "nm_uf_sigla", "ar_mun_2025", F.col("name_key").alias("a_key"))
    return (lookup.withColumn("l_key", name_key("nome_mun_rfb"))
            .join(a, F.col("l_key") == F.col("a_key"), "left")
            .select("cod_mun_rfb", "nome_mun_rfb", "cd_mun", "nm_uf_sigla", "ar_mun_2025"))


def build_geo_master(lookup: DataFrame, authority: DataFrame, exceptions: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each register code with its official state, 7-digit code and area.

    A code with an exception takes the exception's state and code (one row).
    Any other code takes every official municipality with the same name key,
    in any state, or one row of NULLs. The abroad code always gets the abroad
    state and no official code. Area is looked up by the final official code.
    """
    exc = exceptions.select(
        F.col("cod_mun_rfb").alias("e_code"), F.col("uf_ibge").alias("e_uf"),
        F.col("codigo_ibge_7").alias("e_ibge"))
    base = (lookup.join(exc, F.col("cod_mun_rfb") == F.col("e_code"), "left")
            .withColumn("is_abroad", F.col("cod_mun_rfb") == rules.abroad_code)
            .withColumn("has_exception", F.col("e_code").isNotNull()))
    direct = base.where(F.col("is_abroad") | F.col("has_exception")).select(
        "cod_mun_rfb", "nome_mun_rfb",
        F.when(F.col("is_abroad"), F.lit(rules.abroad_state)).otherwise(F.col("e_uf")).alias("uf_ibge"),
        F.when(F.col("is_abroad"), F.lit(None).cast("int")).otherwise(F.col("e_ibge")).alias("codigo_ibge_7"),
    )
    by_name = join_normalized_name(
        base.where(~F.col("is_abroad") & ~F.col("has_exception")).select("cod_mun_rfb", "nome_mun_rfb"),
        authority,
    ).select("cod_mun_rfb", "nome_mun_rfb", F.col("nm_uf_sigla").alias("uf_ibge"),
             F.col("cd_mun").alias("codigo_ibge_7"))
    areas = authority.select(F.col("cd_mun").alias("a_cd"), F.col("ar_mun_2025").alias("area_km2"))
    return (direct.unionByName(by_name)
            .join(areas, F.col("codigo_ibge_7") == F.col("a_cd"), "left")
            .select("cod_mun_rfb", "nome_mun_rfb", "uf_ibge", "codigo_ibge_7", "area_km2"))


def override_sentinel(master: DataFrame, code: str = DEFAULT_RULES.abroad_code,
                      state: str = DEFAULT_RULES.abroad_state) -> DataFrame:
    """Force one row for a sentinel code (abroad): the given state and no
    official code or area; every other row is unchanged."""
    hit = F.col("cod_mun_rfb") == code
    fixed = master.where(hit).select(
        "cod_mun_rfb", "nome_mun_rfb", F.lit(state).alias("uf_ibge"), F.lit(None).cast("int").alias("codigo_ibge_7"),
        F.lit(None).cast("double").alias("area_km2")).dropDuplicates(["cod_mun_rfb"])
    return master.where(~hit | F.col("cod_mun_rfb").isNull()).unionByName(fixed)


def master_by_code_and_state(master: DataFrame) -> DataFrame:
    """One master entry per (code, official state), the join side of enrichment.

    Two official municipalities of one state can share a name; the master then
    offers both for that state, and the smallest official code is kept so an
    enriched row never multiplies. Rows without a state cannot match any
    record and are left out.
    """
    return (master.where(F.col("uf_ibge").isNotNull())
            .groupBy("cod_mun_rfb", "uf_ibge")
            .agg(F.min("nome_mun_rfb").alias("nome_mun_rfb"), F.min("codigo_ibge_7").alias("codigo_ibge_7")))


def enrich_geography(silver: DataFrame, master: DataFrame) -> DataFrame:
    """Attach municipality name and official code by code **and** state.

    An unknown code, a name without an official match or a state other than
    the official one leave both NULL; abroad rows get the abroad name and no
    code. One output row per Silver row; further columns of Silver stay.
    """
    m = master_by_code_and_state(master).select(
        F.col("cod_mun_rfb").alias("m_code"), F.col("uf_ibge").alias("m_uf"),
        F.col("nome_mun_rfb").alias("nome_municipio_rfb"), F.col("codigo_ibge_7").cast("int").alias("codigo_ibge_7"))
    cond = (F.col("cod_mun_rfb") == F.col("m_code")) & (F.col("uf") == F.col("m_uf"))
    side = stored_side(m, "geography-master")
    extra = [c for c in silver.columns if c not in GOLD_COLUMNS]
    return silver.join(side, cond, "left").select(*GOLD_COLUMNS, *extra)


def state_conflicts(silver: DataFrame, master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Corrections for records whose state contradicts their municipality code.

    A (code, state) pair is in conflict when the master knows official states
    for the code and the recorded one is none of them (abroad aside). With one
    official candidate, its state and code are the correction; with several,
    both stay NULL and the pair awaits a manual choice. ``rows`` and
    ``companies`` say how much each pair weighs. Records are counted by pair
    first, so the master only meets one row per pair.
    """
    pairs = silver.groupBy("cod_mun_rfb", F.col("uf").alias("uf_rfb")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("cnpj_basico").alias("companies"))
    official = master.where(F.col("uf_ibge").isNotNull()).groupBy("cod_mun_rfb").agg(
        F.count(F.lit(1)).alias("candidates"), F.collect_set("uf_ibge").alias("_states"),
        F.min("uf_ibge").alias("_uf"), F.min("codigo_ibge_7").alias("_code"))
    known = F.coalesce((F.col("uf_rfb") == rules.abroad_state) | F.array_contains("_states", F.col("uf_rfb")), F.lit(False))
    single = F.col("candidates") == 1
    return pairs.join(official, "cod_mun_rfb").where(~known).select(
        "cod_mun_rfb", "uf_rfb", "rows", "companies", "candidates",
        F.when(single, F.col("_uf")).alias("uf_ibge"), F.when(single, F.col("_code")).cast("int").alias("codigo_ibge_7"))


def master_code_summary(master: DataFrame) -> DataFrame:
    """Master reduced to one row per code: ``has_match`` (some row has an
    official state) and ``ufs``, the set of official states."""
    return master.groupBy("cod_mun_rfb").agg(
        F.max(F.col("uf_ibge").isNotNull()).alias("has_match"),
        F.collect_set("uf_ibge").alias("ufs"),
        F.max(F.col("codigo_ibge_7").isNotNull()).alias("has_code"),
    )


def master_duplicates(master: DataFrame) -> DataFrame:
    """(code, official state) pairs the master holds more than once."""
    return (master.where(F.col("uf_ibge").isNotNull())
            .groupBy("cod_mun_rfb", "uf_ibge").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def warn_missing_codes(gold: DataFrame, rules: Rules = DEFAULT_RULES) -> int:
    """Log a warning with the number of Gold rows outside the exempt states
    that have no official code; returns it."""
    n = gold.where(F.col("codigo_ibge_7").isNull() & ~F.coalesce(F.col("uf").isin(list(rules.exempt_states)), F.lit(False))).count()
    if n:
        log.warning("%d enriched rows outside %s have no official municipality code", n, ",".join(rules.exempt_states))
    return n
