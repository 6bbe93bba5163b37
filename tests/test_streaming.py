"""Streaming jobs: arrivals in pieces, late rows, copies and restarts.

Tables are split into several Parquet files that are dropped into a source
folder in steps. Each step runs the query until it has caught up and stops
it; the next step restarts it from the same checkpoint. The final answer
must equal the batch answer over all rows.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerline.functions import from_cents
from ledgerline.plans import league, loyalty, retail
from ledgerline.streaming import league_standings, loyalty_points, retail_revenue
from ledgerline.streaming.ledger import source_files
from tests.helpers import bag


def _drop(df, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _pieces(df, n: int, seed: int = 7):
    return df.randomSplit([1.0] * n, seed)


def test_points_stream_counts_every_row_once(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    orders = spark.read.parquet(f"{base}/diner_orders.parquet")
    menu = spark.read.parquet(f"{base}/menu_items.parquet")
    src, ledger, ckpt = f"{scratch}/src", f"{scratch}/ledger", f"{scratch}/ckpt"
    os.makedirs(src)
    for i, piece in enumerate(_pieces(orders, 3)):
        _drop(piece, f"{src}/step{i}", "data")
        stream = source_files(spark, f"{src}/step*/data", orders.schema)
        q = loyalty_points.start_points_stream(stream, menu, ledger, ckpt)
        q.awaitTermination()
    got = loyalty_points.current_points(spark, ledger).collect()
    assert bag(got) == bag(loyalty.points(orders, menu).collect())


def test_revenue_stream_joins_late_orders_and_drops_copies(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    items = spark.read.parquet(f"{base}/order_items.parquet")
    orders = spark.read.parquet(f"{base}/retail_orders.parquet")
    lsrc, osrc = f"{scratch}/lines", f"{scratch}/orders"
    ledger, ckpt = f"{scratch}/ledger", f"{scratch}/ckpt"
    line_parts = _pieces(items, 3)
    order_parts = _pieces(orders, 2)
    # Step 0: a third of the lines, no orders yet. Step 1: half the orders and
    # the second third of lines, with copies of step-0 lines. Step 2: the rest.
    steps = [(line_parts[0], None),
             (line_parts[1].unionByName(line_parts[0].limit(50)), order_parts[0]),
             (line_parts[2], order_parts[1])]
    for i, (lines, ords) in enumerate(steps):
        _drop(lines, lsrc, f"step{i}")
        if ords is not None:
            _drop(ords, osrc, f"step{i}")
        else:
            _drop(orders.limit(0), osrc, f"step{i}")
        q = retail_revenue.start_revenue_stream(
            source_files(spark, f"{lsrc}/step*", items.schema),
            source_files(spark, f"{osrc}/step*", orders.schema), ledger, ckpt)
        q.awaitTermination()
    got = retail_revenue.current_daily_revenue(spark, ledger).collect()
    t = retail.orders_with_totals(orders, items).where(F.col("order_date").isNotNull())
    want = (t.groupBy("order_date")
            .agg(from_cents(F.sum("revenue_cents")).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"))
            .collect())
    assert bag(got) == bag(want)


def test_standings_stream_matches_batch_tables(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    matches = spark.read.parquet(f"{base}/match_results.parquet")
    src = f"{scratch}/src"
    work = {k: f"{scratch}/{k}" for k in ("matches", "standings", "ckpt")}
    parts = _pieces(matches, 2)
    # The second step re-delivers some matches of the first.
    steps = [parts[0], parts[1].unionByName(parts[0].limit(30))]
    for i, piece in enumerate(steps):
        _drop(piece, src, f"step{i}")
        q = league_standings.start_standings_stream(
            source_files(spark, f"{src}/step*", matches.schema),
            work["matches"], work["standings"], work["ckpt"])
        q.awaitTermination()
    got = league.read_standings(spark, work["standings"]).collect()
    assert bag(got) == bag(league.all_standings(matches).collect())


@pytest.mark.parametrize("files", [1, 3])
def test_runs_read_tables_stored_as_files_or_folders(spark, data_root, scratch, files):
    base = os.path.join(data_root, "sf0.001")
    if files > 1:
        for name in ("diner_orders", "menu_items", "order_items", "retail_orders", "match_results"):
            table = spark.read.parquet(f"{base}/{name}.parquet")
            table.repartition(files).write.parquet(f"{scratch}/{name}.parquet")
    source = scratch if files > 1 else base
    for run, batch in ((loyalty_points.run_points_stream, loyalty.run_points),
                       (league_standings.run_standings_stream, league.run_all_standings)):
        assert bag(run(spark, source).collect()) == bag(batch(spark, base).collect())
    days = retail_revenue.run_revenue_stream(spark, source)
    lines = retail.orders_with_totals(spark.read.parquet(f"{base}/retail_orders.parquet"),
                                      spark.read.parquet(f"{base}/order_items.parquet"))
    assert sum(r.lines for r in days.collect()) == sum(
        r.lines for r in lines.where("order_date is not null").select("lines").collect())


def test_standings_stream_stopped_within_a_batch(spark, data_root, scratch, monkeypatch):
    base = os.path.join(data_root, "sf0.001")

    def stop(*_):
        raise RuntimeError("stopped before the standings were written")

    with monkeypatch.context() as patch:
        patch.setattr(league_standings, "write_standings", stop)
        with pytest.raises(StreamingQueryException):
            league_standings.run_standings_stream(spark, base, scratch)
    got = league_standings.run_standings_stream(spark, base, scratch)
    assert bag(got.collect()) == bag(league.run_all_standings(spark, base).collect())


def test_a_batch_reads_only_the_seasons_it_touched(spark, scratch):
    rows = [("D1", 2000 + i, None, "a", "b", 1, 0, "H", i) for i in range(5)]
    (spark.createDataFrame(rows, league.MATCH_SCHEMA + ", batch_id int")
     .write.partitionBy("division", "season", "batch_id").parquet(f"{scratch}/m"))
    stored = spark.read.schema(league.MATCH_SCHEMA + ", batch_id int").parquet(f"{scratch}/m")
    seasons = league_standings.touched_seasons(stored, 3)
    assert "dynamicpruning" in seasons._jdf.queryExecution().executedPlan().toString()
    assert [r.season for r in seasons.collect()] == [2003]


def test_empty_source_gives_an_empty_table(spark, data_root, scratch):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "match_results.parquet"))
    table.limit(0).write.parquet(f"{scratch}/match_results.parquet")
    assert league_standings.run_standings_stream(spark, scratch).collect() == []
