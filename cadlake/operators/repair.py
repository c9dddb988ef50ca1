"""The geography repair loop: suggest official matches for unmapped register
municipalities, turn unambiguous ones into exceptions and measure recovery.

Problems and candidates come from the dimensions (bounded by the number of
municipalities), and every match is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.config import FUZZY_PREFIX_LENGTH
from cadlake.functions.columns import name_key


def _exact_key(c):
    """Upper case with every space removed; accents are kept."""
    return F.replace(F.upper(c), F.lit(" "), F.lit(""))


def suggest_exact(problems: DataFrame, authority: DataFrame) -> DataFrame:
    """Per problem (code, name, state): the smallest official code of the same
    state whose space-free upper-case name equals the problem's."""
    a = authority.select(F.col("nm_uf_sigla").alias("_uf"), _exact_key("nm_mun").alias("_key"), "cd_mun")
    p = problems.select("COD_MUN_RFB", "NOME_MUN_RFB", "UF", _exact_key("NOME_MUN_RFB").alias("_pkey"))
    hits = (p.join(a, (F.col("_pkey") == F.col("_key")) & (F.col("UF") == F.col("_uf")), "left")
            .groupBy("COD_MUN_RFB", "NOME_MUN_RFB", "UF").agg(F.min("cd_mun").alias("cd_mun")))
    return hits.withColumn("status", F.when(F.col("cd_mun").isNotNull(), "found").otherwise("no match"))


def _grams(authority: DataFrame, max_len: int) -> DataFrame:
    """Every substring of length 1..max_len of each official name, so that a
    'contains the prefix' test becomes an equi-join on (length, substring)."""
    name = F.upper(F.col("nm_mun"))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(max_len)),
        lambda ln: F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - ln + 1, F.lit(0))),
                               lambda i: F.struct(ln.alias("len"), F.substring(name, i, ln).alias("gram")))))
    return (authority.select("cd_mun", "nm_uf_sigla", F.explode(F.filter(grams, lambda g: F.length(g["gram"]) > 0)).alias("g"))
            .select("cd_mun", "nm_uf_sigla", F.col("g.len").alias("_len"), F.col("g.gram").alias("_gram")).distinct())


def suggest_fuzzy(exact: DataFrame, authority: DataFrame, prefix: int = FUZZY_PREFIX_LENGTH) -> DataFrame:
    """For problems without an exact hit: official names, any state, that
    contain the first ``prefix`` characters of the problem's name (status
    fuzzy), or one NULL row (no match). Exact hits are kept as found."""
    missed = exact.where(F.col("status") == "no match").select(
        "COD_MUN_RFB", "NOME_MUN_RFB", "UF", F.substring("NOME_MUN_RFB", 1, prefix).alias("_prefix"))
    missed = missed.withColumn("_plen", F.length("_prefix"))
    grams = _grams(authority, prefix)
    cand = (missed.join(grams, (F.col("_plen") == F.col("_len")) & (F.col("_prefix") == F.col("_gram")), "left")
            .select("COD_MUN_RFB", "NOME_MUN_RFB", "UF", "cd_mun", "nm_uf_sigla",
                    F.when(F.col("cd_mun").isNotNull(), "fuzzy").otherwise("no match").alias("status")))
    found = exact.where(F.col("status") == "found").select(
        "COD_MUN_RFB", "NOME_MUN_RFB", "UF", "cd_mun", F.col("UF").alias("nm_uf_sigla"), "status")
    return found.unionByName(cand)


def exceptions_from_suggestions(suggestions: DataFrame, authority: DataFrame) -> DataFrame:
    """Codes whose suggestions name exactly one official municipality become
    exceptions: (code, state, official code, official state, official name
    upper-cased without accents). A code with an exact match in one of its
    states takes no fuzzy ones from the others."""
    names = authority.select(F.col("cd_mun").alias("_cd"), name_key("nm_mun").alias("nome_municipio_ibge"))
    hit = F.struct("cd_mun", "nm_uf_sigla", "UF")
    exact = F.col("status") == "found"
    per_code = (suggestions.where(F.col("cd_mun").isNotNull())
                .groupBy("COD_MUN_RFB").agg(
                    F.coalesce(F.min(F.when(exact, hit)), F.min(hit)).alias("_c"),
                    F.coalesce(F.max(F.when(exact, F.col("cd_mun"))), F.max("cd_mun")).alias("_largest"))
                .where(F.col("_c.cd_mun") == F.col("_largest")))
    return (per_code.join(names, F.col("_c.cd_mun") == F.col("_cd"), "left")
            .select(F.col("COD_MUN_RFB").alias("cod_mun_rfb"), F.col("_c.UF").alias("uf_rfb"),
                    F.col("_c.cd_mun").cast("int").alias("codigo_ibge_7"), F.col("_c.nm_uf_sigla").alias("uf_ibge"),
                    "nome_municipio_ibge"))
