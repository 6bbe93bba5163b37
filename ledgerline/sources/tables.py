"""Parquet tables and the shared working folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reads are lazy and columnar: each analysis selects only
the columns it needs, and Catalyst pushes its filters into the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without the setting, as in tests, gets one in a new
    temporary folder; on a cluster a missing setting is an error rather than
    a folder on one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="ledgerline-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for written tables and stream progress.

    It lies under the cluster's shared checkpoint folder (see
    :func:`checkpoint_base`), which every executor can reach and which
    survives the loss of any one executor.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/ledgerline/{purpose}-{uuid.uuid4().hex}"
