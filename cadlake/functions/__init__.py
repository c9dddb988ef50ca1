"""Column expressions shared by the operators; each returns a ``Column``."""

from cadlake.functions.columns import (
    clean_text,
    has_code,
    has_code_token,
    is_blank,
    matches_code_pattern,
    month_from_path,
    name_key,
    split_fields,
    strip_ws,
    zfill,
)

__all__ = [
    "clean_text", "has_code", "has_code_token", "is_blank",
    "matches_code_pattern", "month_from_path", "name_key", "split_fields",
    "strip_ws", "zfill",
]
