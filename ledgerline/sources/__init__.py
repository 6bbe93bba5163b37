"""Readers: Parquet tables, delimited text files and caller-held rows."""

from ledgerline.sources.tables import checkpoint_base, read_table, shared_dir

__all__ = ["checkpoint_base", "read_table", "shared_dir"]
