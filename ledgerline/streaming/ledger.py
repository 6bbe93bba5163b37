"""Exactly-once micro-batch output as a ledger partitioned by batch id.

``foreachBatch`` hands each micro-batch a batch id that a restarted query
reuses when it replays an unfinished batch. Writing the batch's rows with
overwrite into ``<path>/batch_id=<id>`` therefore makes a replay replace
its own earlier, partial output instead of adding to it: together with the
source offsets and state kept in the checkpoint folder, every input row is
counted exactly once across stops, crashes and lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import read_table


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ledger partition of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch's rows (empty, with ``schema``, before the first batch)."""
    try:
        return spark.read.parquet(path)
    except Exception as e:  # no batch has been written yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


def source_files(spark: SparkSession, folder: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files that arrive in ``folder``.

    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def source_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name``, stored as one file or as a folder.

    A file source watches a folder or a pattern, not one file; the braces
    make the table's own path a pattern that matches either form.
    """
    path = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return source_files(spark, path, read_table(spark, data_dir, name).schema,
                        max_files_per_trigger)
