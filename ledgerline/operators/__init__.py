"""Reusable, column-name-agnostic operators built from DataFrame primitives."""

from ledgerline.operators.asof import asof_lookup, carry_forward_calendar
from ledgerline.operators.dedup import duplicate_groups, keep_first
from ledgerline.operators.joins import SALT, dimension_join, frequent_keys, split_hot_keys, spread_hot_rows
from ledgerline.operators.latest import latest_non_null
from ledgerline.operators.membership import flag_membership
from ledgerline.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

__all__ = [
    "DEFAULT_BROADCAST_ROWS",
    "SALT",
    "asof_lookup",
    "broadcast_if_small",
    "carry_forward_calendar",
    "dimension_join",
    "duplicate_groups",
    "flag_membership",
    "frequent_keys",
    "keep_first",
    "latest_non_null",
    "split_hot_keys",
    "spread_hot_rows",
]
