"""ledgerline: PySpark analytics for retail revenue, restaurant loyalty,
league standings and daily price bars.

Every analysis is a function from DataFrames to a lazy DataFrame: it never
collects to the driver or opens a session, and callers bring the session and
the tables. ``run_*`` functions bind an analysis to a folder of Parquet
tables, one file per table, named as in :mod:`ledgerline.sources.tables`;
``python -m ledgerline`` runs one of them from the command line.
"""

__version__ = "0.1.0"
