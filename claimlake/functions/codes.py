"""SQL expressions for lists of diagnosis and procedure codes."""

from __future__ import annotations


def split_codes(text: str) -> str:
    """Split a `;`-separated code list, preserving order, duplicates, padding and blanks."""
    return f"split({text}, ';')"


def primary_code(codes: str) -> str:
    """Return the first code in a list, trimmed, or null if it is blank."""
    return f"nullif(trim(get({codes}, 0)), '')"


def code_set(codes: str, fold_case: bool = False) -> str:
    """Trim, deduplicate and sort a list of codes, dropping blanks."""
    code_expr = "upper(trim(code))" if fold_case else "trim(code)"
    return f"sort_array(array_remove(array_distinct(transform({codes}, code -> {code_expr})), ''))"


def normalise_id(text: str) -> str:
    """Uppercase an id and strip punctuation and leading zeros, so that `m-0042 ` matches `M42`."""
    alphanumeric = f"upper(regexp_replace({text}, '[^A-Za-z0-9]', ''))"
    return f"nullif(regexp_replace({alphanumeric}, '(?<![0-9])0+', ''), '')"
