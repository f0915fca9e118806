"""Mergeable sketches, sized to meet the reports' accuracy guarantees."""

from __future__ import annotations

from claimlake.functions import MONEY_TYPE

# 2^14 registers give a standard error under 1%. Small sets use sparse storage and are nearly exact.
_REGISTER_BITS = 14

# This many items per level bounds the quantile rank error at about 0.04%.
_QUANTILE_ITEMS = 8192


def distinct_sketch(value: str) -> str:
    """Build a HyperLogLog sketch of non-null values, hashed first so that empty strings are counted."""
    return f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {_REGISTER_BITS})"


def money_sketch(amount: str) -> str:
    """Build a KLL quantile sketch of amounts in integer cents, since doubles can lose precision."""
    return f"kll_sketch_agg_bigint(bigint({amount} * 100), {_QUANTILE_ITEMS})"


def money_quantile(sketch: str, quantile: float) -> str:
    """Return the amount at approximately the given quantile. It is always one of the input amounts."""
    return f"CAST(kll_sketch_get_quantile_bigint({sketch}, {quantile}D) * 0.01 AS {MONEY_TYPE})"
