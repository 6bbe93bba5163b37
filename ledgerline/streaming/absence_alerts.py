"""Alerts on customers who stay away, while purchases arrive as a stream.

Each micro-batch adds its visits (distinct customer and day) to a ledger and then
looks again only at customers whose alerts can have changed: those in the batch, and
those whose days of grace ran out as the latest date moved on, even if nothing more
arrives from them. What changed goes to a second ledger as news: an alert that is
raised or completed with the day of return, or one that a late purchase has
disproved. Both ledgers are written per batch id, so a replayed batch replaces its
own rows and a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import iso_date
from ledgerline.sources import shared_dir
from ledgerline.streaming.ledger import read_ledger, source_table, write_batch

VISITS_SCHEMA = "customer_id string, visit date, batch_id int"
ALERT = ["customer_id", "last_visit", "alert_date", "returned_on"]
NEWS_SCHEMA = "customer_id string, last_visit date, alert_date date, returned_on date, stands boolean, batch_id int"


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct days of each customer's purchases; rows without a date or customer are left out."""
    return (purchases.select("customer_id", iso_date("order_date").alias("visit"))
            .where("customer_id is not null and visit is not null").distinct())


def absences(visits: DataFrame, latest, days: int) -> DataFrame:
    """Visits that none followed within `days` days, as far as `latest`, the last known date,
    can tell. A customer has one row a day at most, which bounds the window."""
    following = F.lead("visit").over(Window.partitionBy("customer_id").orderBy("visit"))
    due = F.date_add("visit", days + 1)
    return (visits.select("customer_id", "visit").distinct()
            .select("customer_id", F.col("visit").alias("last_visit"), due.alias("alert_date"), following.alias("returned_on"))
            .where((F.col("alert_date") <= F.lit(latest))
                   & (F.col("returned_on").isNull() | (F.col("returned_on") >= F.col("alert_date")))))


def standing(news: DataFrame) -> DataFrame:
    """The alerts that hold after all news."""
    last = F.max_by(F.struct("alert_date", "returned_on", "stands"), "batch_id").alias("last")
    return news.groupBy("customer_id", "last_visit").agg(last).where("last.stands").select(
        "customer_id", "last_visit", "last.alert_date", "last.returned_on")


def batch_news(visits: DataFrame, news: DataFrame, batch_id: int, days: int) -> DataFrame:
    """Alerts that batch `batch_id` raises, completes or withdraws."""
    visits, news = visits.where(F.col("batch_id") <= batch_id), news.where(F.col("batch_id") < batch_id)
    new = F.col("batch_id") == batch_id
    before, latest = visits.agg(F.max(F.when(~new, F.col("visit"))), F.max("visit")).first()
    due = F.date_add("visit", days + 1)
    ran_out = (due <= F.lit(latest)) & (F.lit(before is None) | (due > F.lit(before)))
    touched = visits.where(new | ran_out).select("customer_id").distinct()
    now = absences(visits.join(touched, "customer_id", "left_semi"), latest, days).withColumn("stands", F.lit(True))
    known = standing(news.join(touched, "customer_id", "left_semi"))
    raised = now.join(known.select("customer_id", "last_visit", F.col("returned_on").alias("_returned"), F.lit(True).alias("_known")),
                      ["customer_id", "last_visit"], "left")
    raised = raised.where(F.col("_known").isNull() | ~F.col("returned_on").eqNullSafe(F.col("_returned")))
    withdrawn = known.join(now, ["customer_id", "last_visit"], "left_anti").withColumn("stands", F.lit(False))
    return raised.select(*ALERT, "stands").union(withdrawn.select(*ALERT, "stands"))


def start_alert_stream(purchases: DataFrame, work_dir: str, days: int = 30, available_now: bool = True):
    """Start the streaming query, which keeps its ledgers and progress in `work_dir`."""
    spark = purchases.sparkSession
    visits_path, news_path = os.path.join(work_dir, "visits"), os.path.join(work_dir, "news")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(visit_days(batch), visits_path, batch_id)
        write_batch(batch_news(read_ledger(spark, visits_path, VISITS_SCHEMA),
                               read_ledger(spark, news_path, NEWS_SCHEMA), batch_id, days), news_path, batch_id)

    writer = purchases.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Alerts that stand now: customer_id, last_visit, alert_date, returned_on."""
    return standing(read_ledger(spark, os.path.join(work_dir, "news"), NEWS_SCHEMA))


def run_absence_alerts(spark: SparkSession, data_dir: str, days: int = 30, work_dir: str | None = None) -> DataFrame:
    """Stream ``diner_orders`` until caught up; return the standing alerts."""
    work = work_dir or shared_dir(spark, "absence_alerts")
    start_alert_stream(source_table(spark, data_dir, "diner_orders"), work, days).awaitTermination()
    return current_alerts(spark, work)
