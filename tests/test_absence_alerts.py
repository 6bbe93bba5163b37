"""Absence alerts from a stream against a plain calculation over all purchases."""

from __future__ import annotations

import random
from datetime import date, timedelta

from ledgerline.streaming.absence_alerts import NEWS_SCHEMA, current_alerts, start_alert_stream
from ledgerline.streaming.ledger import read_ledger, source_files

SCHEMA = "customer_id string, order_date string, product_id string"


def expected(rows):
    days = {}
    for customer, day, _ in rows:
        if customer and day:
            days.setdefault(customer, set()).add(date.fromisoformat(day))
    latest = max(max(d) for d in days.values())
    out = set()
    for customer, visits in days.items():
        for day in visits:
            after = min((d for d in visits if d > day), default=None)
            due = day + timedelta(31)
            if due <= latest and (after is None or after >= due):
                out.add((customer, day, due, after))
    return out


def test_alerts_follow_late_purchases_and_restarts(spark, scratch):
    rng = random.Random(4)
    # made-up customers and days, delivered in no order
    rows = [(f"G{rng.randrange(40)}", str(date(2021, 1, 1) + timedelta(rng.randrange(300))), "1") for _ in range(250)]
    rows += [("G1", None, "1"), (None, "2021-03-01", "1"), ("quiet", "2021-01-05", "99"), rows[0]]
    first = [r for r in rows if r[1] and r[1] < "2021-05-01"][::2]
    rest = [r for r in rows if r not in first]
    seen = []
    for i, part in enumerate([first, rest[::2], rest[1::2]]):
        seen += part
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/step{i}/data")
        stream = source_files(spark, f"{scratch}/in/step*/data", spark.read.schema(SCHEMA).parquet(f"{scratch}/in/step0/data").schema)
        start_alert_stream(stream, f"{scratch}/work").awaitTermination()
        assert {tuple(r) for r in current_alerts(spark, f"{scratch}/work").collect()} == expected(seen)
    news = read_ledger(spark, f"{scratch}/work/news", NEWS_SCHEMA)
    assert news.where("not stands").count() > 0
    assert news.groupBy("customer_id", "last_visit", "returned_on", "stands", "batch_id").count().where("count > 1").isEmpty()
