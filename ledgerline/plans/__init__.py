"""The analyses, one module per area.

``retail``, ``loyalty``, ``league`` and ``prices`` hold the analyses of each
area as functions from DataFrames to lazy DataFrames, plus ``run_*``
functions that read their tables from a folder. ``ratings`` holds Elo
ratings and the match result model, ``cleaning`` the jobs that split raw
tables into clean rows and a quarantine. Each ``*_sql`` module states the
same results as DuckDB SQL, used by the tests as an independent check.
"""
