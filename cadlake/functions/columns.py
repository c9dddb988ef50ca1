"""Scalar helpers as Spark column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# One separator and the field after it. The record is prefixed with ';' so
# every field, the first included, follows a separator and no match is empty.
# A field that opens with '"' runs to its closing quote ('""' inside is one
# quote) and then to the next ';', or to the end of the line when the quote
# never closes; any other field runs to the next ';'. A quote that does not
# open a field is literal. Possessive quantifiers keep the regex linear on
# very long fields.
FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+(?:"[^;]*+|\z)|[^;]*+)'

# Month folders of the landing area: ano=YYYY/mes=MM/... or YYYY-MM/...
PARTITIONED_MONTH_PATTERN = r"ano=(\d{4})/mes=(\d{1,2})(?:/|$)"
DASHED_MONTH_PATTERN = r"(?:^|/)(\d{4})-(\d{2})/"

# Leading or trailing white space, Unicode-aware (tabs, no-break spaces, ...).
_OUTER_WS = r"(?U)^\s+|\s+\z"


def strip_ws(c: ColumnOrName) -> Column:
    """Remove all leading and trailing white space (Spark's trim only drops ' ')."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def is_blank(c: ColumnOrName) -> Column:
    """NULL, or empty after stripping outer white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c.cast("string")) == "")


def clean_text(c: ColumnOrName) -> Column:
    """Delete every double quote, strip outer white space; empty becomes NULL."""
    return F.nullif(strip_ws(F.replace(_col(c), F.lit('"'), F.lit(""))), F.lit(""))


def zfill(c: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width`` when shorter; longer values stay whole."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def _accent_table() -> tuple[str, str]:
    """Letters of Latin-1 and Latin Extended-A whose canonical decomposition is
    an ASCII letter plus combining marks, paired with that ASCII letter."""
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def name_key(c: ColumnOrName) -> Column:
    """Upper case with diacritics removed, also those stored as marks of their
    own; spaces, hyphens, apostrophes kept."""
    return F.regexp_replace(F.translate(F.upper(_col(c)), ACCENTED, UNACCENTED), r"\p{M}+", "")


def _codes_array(codes: Iterable[str]) -> Column:
    return F.array(*[F.lit(code) for code in codes])


def has_code(c: ColumnOrName, codes: Iterable[str]) -> Column:
    """The value equals one of ``codes`` (NULL counts as no match)."""
    return F.coalesce(_col(c).isin(list(codes)), F.lit(False))


def code_tokens(c: ColumnOrName) -> Column:
    """The values of a comma-separated list without any spaces (NULL: one empty value)."""
    return F.split(F.replace(F.coalesce(_col(c), F.lit("")), F.lit(" "), F.lit("")), ",")


def has_code_token(c: ColumnOrName, codes: Iterable[str]) -> Column:
    """Some comma-separated token, after removing all spaces, equals a code.

    NULL is an empty list; a longer token that contains a code is no match.
    """
    return F.coalesce(F.arrays_overlap(code_tokens(c), _codes_array(codes)), F.lit(False))


def held_codes(primary: ColumnOrName, secondary: ColumnOrName) -> Column:
    """Distinct codes of a record: its primary one and its secondary tokens."""
    return F.array_compact(F.array_union(F.array(_col(primary)), code_tokens(secondary)))


def code_pattern(codes: Iterable[str]) -> str:
    """Comma-anchored alternation of the codes, as in a list field."""
    return "(?:^|,)(?:" + "|".join(re.escape(c) for c in codes) + r")(?:,|\z)"


def matches_code_pattern(c: ColumnOrName, codes: Iterable[str]) -> Column:
    """The field contains a code bounded by the field start or a comma on the
    left and a comma or the field end on the right. NULL never matches."""
    return F.coalesce(_col(c).rlike(code_pattern(codes)), F.lit(False))


def month_from_path(c: ColumnOrName) -> Column:
    """``YYYY-MM`` from ``ano=YYYY/mes=MM`` anywhere in the path, else from a
    ``YYYY-MM`` folder; NULL when the path names no month."""
    c = _col(c)
    year = F.regexp_extract(c, PARTITIONED_MONTH_PATTERN, 1)
    month = F.regexp_extract(c, PARTITIONED_MONTH_PATTERN, 2)
    partitioned = F.when(year != "", F.concat(year, F.lit("-"), F.lpad(month, 2, "0")))
    dashed = F.regexp_extract(c, DASHED_MONTH_PATTERN, 0)
    dashed_month = F.when(
        dashed != "",
        F.concat(F.regexp_extract(c, DASHED_MONTH_PATTERN, 1), F.lit("-"),
                 F.regexp_extract(c, DASHED_MONTH_PATTERN, 2)),
    )
    return F.coalesce(partitioned, dashed_month)


def split_fields(c: ColumnOrName) -> Column:
    """Quote-aware split of a record on ';' into an array of raw field texts.

    Field texts are kept exactly (quotes and spaces included); an empty field
    is the empty string.
    """
    return F.regexp_extract_all(F.concat(F.lit(";"), _col(c)), F.lit(FIELD_PATTERN), 1)
