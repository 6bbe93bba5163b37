"""League tables kept current while match results arrive as a stream.

Re-delivered matches are dropped by Spark's streaming de-duplication on the
match identity (division, season, home_team, away_team); its state is kept
in the checkpoint folder, so a copy is recognised however late it comes.
Each micro-batch then

1. writes its new distinct matches, partitioned by (division, season,
   batch_id) with dynamic overwrite, so a replayed batch replaces only its
   own files; and
2. rebuilds the standings of the seasons it touched from all distinct
   matches of those seasons (the same batch logic as
   :func:`ledgerline.plans.league.all_standings`) and replaces just those
   (division, season) partitions of the published table.

A season's table depends only on that season's matches, so untouched
seasons are never re-read or rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.league import (
    MATCH_COLUMNS,
    MATCH_KEY,
    MATCH_SCHEMA,
    all_standings,
    read_standings,
    write_standings,
)
from ledgerline.sources import shared_dir
from ledgerline.streaming.ledger import source_table


def touched_seasons(stored: DataFrame, batch_id: int) -> DataFrame:
    """All stored matches of the seasons that one batch added to.

    The seasons come from the batch's own partition folders, so Spark prunes
    every other season's folders before it reads any match.
    """
    touched = (stored.where(F.col("batch_id") == batch_id)
               .select("division", "season").distinct())
    return (stored.join(F.broadcast(touched), ["division", "season"], "left_semi")
            .select(*MATCH_COLUMNS))


def start_standings_stream(matches: DataFrame, matches_path: str, standings_path: str,
                           checkpoint_path: str, available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``."""
    distinct = matches.select(*MATCH_COLUMNS).dropDuplicates(MATCH_KEY)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        # Cluster by season first so each partition folder gets one file,
        # not one per task of the de-duplication.
        (batch.withColumn("batch_id", F.lit(batch_id))
         .repartition("division", "season")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("division", "season", "batch_id")
         .parquet(matches_path))
        stored = spark.read.schema(MATCH_SCHEMA + ", batch_id int").parquet(matches_path)
        write_standings(all_standings(touched_seasons(stored, batch_id)), standings_path)
        batch.unpersist()

    writer = (distinct.writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_standings_stream(spark: SparkSession, data_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Stream ``match_results`` from ``data_dir`` until caught up; return the tables."""
    work = work_dir or shared_dir(spark, "league_standings_stream")
    matches = source_table(spark, data_dir, "match_results")
    standings = os.path.join(work, "standings")
    q = start_standings_stream(matches, os.path.join(work, "matches"), standings,
                               os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return read_standings(spark, standings)
