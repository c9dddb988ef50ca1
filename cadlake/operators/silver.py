"""Silver: cleaned, active establishments that carry a target activity code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cadlake.config import DEFAULT_RULES, RECORD_FIELDS, SILVER_COLUMNS, RegisterLayout, Rules
from cadlake.functions.columns import (
    has_code,
    has_code_token,
    is_blank,
    matches_code_pattern,
    zfill,
)
from cadlake.sources.lines import LINE_KEY, fields_frame, parse_records, prune_months, select_period


def clean_strings(lines: DataFrame, layout: RegisterLayout = RegisterLayout(),
                  fields: tuple[str, ...] = RECORD_FIELDS, min_fields: int | None = None) -> DataFrame:
    """Cleaned text of the record fields, before any filter.

    Every '"' is deleted, outer white space stripped and an empty result made
    NULL; inner spaces stay. Lines shorter than the last wanted position are
    dropped (they cannot carry the fields); ``min_fields`` raises that bar.
    """
    need = min_fields if min_fields is not None else max(getattr(layout, f) for f in fields) + 1
    parsed = fields_frame(lines, {f: getattr(layout, f) for f in fields}, clean=True)
    return parsed.where(F.col("n_fields") >= need).select(*LINE_KEY, *fields)


def normalize_keys(df: DataFrame, upper_cols: tuple[str, ...] = ("uf",),
                   pad_cols: tuple[str, ...] = ("cod_mun_rfb",), width: int = DEFAULT_RULES.code_width) -> DataFrame:
    """Upper-case the state; zero-fill the municipality code when shorter."""
    return df.withColumns({**{c: F.upper(c) for c in upper_cols}, **{c: zfill(c, width) for c in pad_cols}})


def filter_status(df: DataFrame, value: str = DEFAULT_RULES.active_status,
                  column: str = "situacao_cadastral") -> DataFrame:
    """Keep rows whose status equals ``value`` exactly; NULL is dropped."""
    return df.where(F.col(column) == value)


def drop_null_keys(df: DataFrame, cols: tuple[str, ...] = ("cnpj_basico",)) -> DataFrame:
    """Drop rows whose key is NULL or blank."""
    cond = None
    for c in cols:
        keep = ~is_blank(c)
        cond = keep if cond is None else cond & keep
    return df.where(cond)


def activity_match(codes: tuple[str, ...] = DEFAULT_RULES.codes,
                   primary: str = "cnae_principal", secondary: str = "cnae_secundario"):
    """(primary matches, secondary token matches) as boolean columns."""
    return has_code(primary, codes), has_code_token(secondary, codes)


def match_codes_tokens(df: DataFrame, codes: tuple[str, ...] = DEFAULT_RULES.codes,
                       with_matched_on: bool = False) -> DataFrame:
    """Keep rows whose primary code, or some space-free secondary token, is a
    target code. ``matched_on`` says primary, secondary or both."""
    p, s = activity_match(codes)
    out = df.where(p | s)
    if with_matched_on:
        out = out.withColumn("matched_on", F.when(p & s, "both").when(p, "primary").otherwise("secondary"))
    return out


def match_codes_regex(df: DataFrame, codes: tuple[str, ...] = DEFAULT_RULES.codes) -> DataFrame:
    """Keep rows whose primary or secondary field matches the comma-anchored
    code pattern. A code after ', ' is missed; on space-free lists this keeps
    the same rows as ``match_codes_tokens``."""
    return df.where(matches_code_pattern("cnae_principal", codes) | matches_code_pattern("cnae_secundario", codes))


def build_silver(lines: DataFrame, year: int | str = 2025, month: int | str | None = None,
                 rules: Rules = DEFAULT_RULES, token_match: bool = True,
                 observation: Observation | None = None, extra: tuple[str, ...] = (),
                 gate_members: bool = True) -> DataFrame:
    """Raw lines to Silver: the six cleaned columns of active, keyed records
    with a target activity code, for one year (or one month of it).

    Cleaning happens in the parse, before any filter. Repeated records stay.
    The period filter is on the month derived from the archive path, so it
    runs right after the scan, before the fields are split. An
    ``observation`` receives ``raw_rows``, the period's parsed records, from
    the same pass that builds Silver. ``extra`` names further record fields to
    keep, cleaned like the others. Without ``gate_members``, the lines are taken
    to be those of members with enough fields.
    """
    records = parse_records(prune_months(lines, year, month), rules.layout, RECORD_FIELDS + extra,
                            gate_members=gate_members, keep_line_key=False)
    records = select_period(records, year, month)
    if observation is not None:
        records = records.observe(observation, F.count(F.lit(1)).alias("raw_rows"))
    kept = filter_status(drop_null_keys(records), rules.active_status)
    kept = match_codes_tokens(kept, rules.codes) if token_match else match_codes_regex(kept, rules.codes)
    return normalize_keys(kept, width=rules.code_width).select(*SILVER_COLUMNS, *extra)
