"""Column masks for member PII."""

from __future__ import annotations

from collections.abc import Iterable

ADMIN_ROLE = "admins"

MEMBER_MASKS = {
    "email": "left(email, 1) || '*****' || regexp_extract(email, '(?s)@.*', 0)",
    "dob": "trunc(dob, 'year')",
}


def member_columns_for(role: str | None, columns: Iterable[str]) -> list[str]:
    """Build the member select list for a role. Only administrators see unmasked values."""
    masks = {} if role == ADMIN_ROLE else MEMBER_MASKS
    return [f"{masks[name]} AS {name}" if name in masks else name for name in columns]
