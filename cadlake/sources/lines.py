"""Register lines: decoding, quote-aware positional parsing and the member gate.

A line table has one row per text line of a member file inside a delivered
archive: ``file_path, member_name, line_no, raw_line`` (bytes). It is what the
archive reader emits and what a landing area already unpacked to Parquet holds.
All work here is JVM-side column expressions; no Python runs per row.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.config import RECORD_FIELDS, RegisterLayout
from cadlake.functions.columns import clean_text, month_from_path, split_fields

log = logging.getLogger(__name__)

LATIN1 = "ISO-8859-1"
MEMBER_KEY = ("file_path", "member_name")
LINE_KEY = ("file_path", "member_name", "line_no")


def decode_text(raw: Column | str, encoding: str = LATIN1) -> Column:
    """Bytes to text. ``auto`` takes valid UTF-8 as UTF-8 and anything else as
    ISO-8859-1 (which accepts every byte, so decoding never fails)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    if encoding == "auto":
        return F.when(F.is_valid_utf8(raw), F.decode(raw, "UTF-8")).otherwise(F.decode(raw, LATIN1))
    return F.decode(raw, encoding)


def detect_encoding(raw: Column | str) -> Column:
    """``utf-8`` when the bytes are valid UTF-8 (pure ASCII included), else ``latin1``."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(F.is_valid_utf8(raw), F.lit("utf-8")).otherwise(F.lit("latin1"))


def decode_lines(lines: DataFrame, encoding: str = "auto") -> DataFrame:
    """One row per line with its decoded ``text`` and the ``encoding`` chosen."""
    return lines.select(
        *LINE_KEY,
        decode_text("raw_line", encoding).alias("text"),
        detect_encoding("raw_line").alias("encoding") if encoding == "auto"
        else F.lit(encoding.lower()).alias("encoding"),
    )


def split_lines(lines: DataFrame, encoding: str = LATIN1) -> DataFrame:
    """Lines with ``fields`` (raw field texts) and ``n_fields``."""
    fields = split_fields(decode_text("raw_line", encoding))
    return (lines.select(*LINE_KEY, fields.alias("fields"))
            .withColumn("n_fields", F.size("fields")))


def field_at(position: int, array: str = "fields") -> Column:
    """Field at a 0-based position; NULL when the line is shorter."""
    return F.try_element_at(F.col(array), F.lit(position + 1))


def fields_frame(lines: DataFrame, fields: dict[str, int], clean: bool = True, encoding: str = LATIN1,
                 keys: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """``keys``, ``n_fields`` and the named fields of every line, split once.

    The split runs in one projection; the named fields come out of an
    ``inline`` generator above it. Filters on the fields cannot be pushed
    through a generator, so Catalyst never copies the split into a filter
    (it would otherwise inline it once per referenced field), while filters
    on the key columns (the month in the path) still reach the scan.
    """
    split = lines.select(*keys, split_fields(decode_text("raw_line", encoding)).alias("_fields"))
    values = [(clean_text(field_at(p, "_fields")) if clean else field_at(p, "_fields")).alias(name)
              for name, p in fields.items()]
    row = F.struct(F.size("_fields").cast("int").alias("n_fields"), *values)
    return split.select(*keys, F.inline(F.array(row)))


def parse_positional(lines: DataFrame, positions: tuple[int, ...] = (0, 5, 11, 12, 19, 20),
                     encoding: str = LATIN1) -> DataFrame:
    """``n_fields`` and the raw text of selected fields (``f<N>``), untrimmed."""
    return fields_frame(lines, {f"f{p}": p for p in positions}, clean=False, encoding=encoding)


def member_field_counts(lines: DataFrame, encoding: str = LATIN1) -> DataFrame:
    """Field count of each member, taken from its first line.

    Only ``line_no = 1`` rows are read, a filter that reaches the Parquet scan;
    the result has one row per member file, a size set by the number of files.
    """
    first = lines.where(F.col("line_no") == 1)
    return fields_frame(first, {}, clean=False, encoding=encoding).select(*MEMBER_KEY, "n_fields")


def short_members(lines: DataFrame, min_fields: int = RegisterLayout().min_fields,
                  encoding: str = LATIN1, with_line_counts: bool = False) -> DataFrame:
    """Members whose records have fewer than ``min_fields`` fields; they are
    skipped whole. With ``with_line_counts`` the member's line count is added
    (that costs one aggregation over the member keys, map-side combined)."""
    short = member_field_counts(lines, encoding).where(F.col("n_fields") < min_fields)
    if not with_line_counts:
        return short
    counts = lines.groupBy(*MEMBER_KEY).agg(F.count(F.lit(1)).alias("lines"))
    return short.join(counts, list(MEMBER_KEY), "left").select(
        *MEMBER_KEY, "n_fields", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def drop_short_members(lines: DataFrame, min_fields: int = RegisterLayout().min_fields,
                       encoding: str = LATIN1) -> DataFrame:
    """Remove every line of a member whose first line has too few fields.

    The gate holds one row per short member, a number set by the files
    delivered, not by rows, so it is broadcast and the line table isn't
    shuffled.
    """
    from cadlake.operators.joins import stored_side

    gate = short_members(lines, min_fields, encoding).select(*MEMBER_KEY)
    return lines.join(stored_side(gate, "short-members"), list(MEMBER_KEY), "left_anti")


def parse_records(lines: DataFrame, layout: RegisterLayout = RegisterLayout(),
                  fields: tuple[str, ...] = RECORD_FIELDS, encoding: str = LATIN1,
                  gate_members: bool = True, keep_line_key: bool = True) -> DataFrame:
    """Parsed, cleaned register records with the month taken from the path.

    Each field has every '"' removed and outer white space stripped; empty
    becomes NULL. Values stay text (no typing, leading zeros kept). Members
    with fewer than ``layout.min_fields`` fields are skipped whole.
    """
    src = drop_short_members(lines, layout.min_fields, encoding) if gate_members else lines
    keys = LINE_KEY if keep_line_key else ("file_path",)
    parsed = fields_frame(src, {name: getattr(layout, name) for name in fields}, clean=True,
                          encoding=encoding, keys=keys)
    return parsed.select(*keys, month_from_path("file_path").alias("mes_competencia"), *fields)


def prune_months(lines: DataFrame, year: int | str, month: int | str | None = None) -> DataFrame:
    """On a line table partitioned by ``ano``/``mes``, keep only the period's
    folders (partition pruning); other tables are returned as they are."""
    if "ano" not in lines.columns or "mes" not in lines.columns:
        return lines
    out = lines.where(F.col("ano") == f"{int(year):04d}")
    return out if month is None else out.where(F.col("mes") == f"{int(month):02d}")


def select_period(df: DataFrame, year: int | str, month: int | str | None = None,
                  column: str = "mes_competencia") -> DataFrame:
    """Rows of one year, or one month of it, by the ``YYYY-MM`` month column."""
    if month is None:
        return df.where(F.col(column).startswith(f"{int(year):04d}-"))
    return df.where(F.col(column) == f"{int(year):04d}-{int(month):02d}")


def scan_period(lines: DataFrame, year: int | str, month: int | str | None = None) -> DataFrame:
    """Line keys with their month, restricted to one month or one year."""
    with_month = lines.select(*LINE_KEY, month_from_path("file_path").alias("mes_competencia"))
    return select_period(with_month, year, month)


def warn_short_members(short: DataFrame) -> int:
    """Log one warning per skipped member; returns how many were skipped.

    The rows, one per member file, pass one partition at a time.
    """
    skipped = 0
    for r in short.select(*MEMBER_KEY, "n_fields").toLocalIterator():
        log.warning("skipping member %s of %s: %s fields per record", r.member_name, r.file_path, r.n_fields)
        skipped += 1
    return skipped
