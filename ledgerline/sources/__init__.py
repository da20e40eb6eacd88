"""Reading raw inputs and storing tables."""

from ledgerline.sources.raw import RawInputs, SchemaMismatch, read_input
from ledgerline.sources.storage import register_views, replace_days, replace_table, workspace

__all__ = ["RawInputs", "SchemaMismatch", "read_input", "register_views", "replace_days", "replace_table", "workspace"]
