"""Every rule of the delivery audit on rows that break it."""

from __future__ import annotations

import json

from ledgerline.plans.delivery import delivery_audit
from ledgerline.sources.text import RETAIL_SCHEMAS

# made-up rows, broken on purpose
ROWS = {
    "departments": [(1, "Sport")],
    "categories": [(1, 1, "Balls"), (2, 8, "Nets")],
    "products": [(1, 1, "Ball", "", 2.5, None), (2, 99, "Net", None, 1.0, None), (3, None, "Bat", None, 1.0, None)],
    "customers": [(1, *["x"] * 8), (1, *["x"] * 8)],
    "retail_orders": [(1, "2014-02-28 00:00:00.0", 1, "CLOSED"), (2, "2014-02-30 00:00:00.0", 7, " "), (3, None, None, None)],
    "order_items": [(1, 1, 1, 2, 5.0, 2.5), (1, 1, 1, 2, 5.0, 2.5), (1, 1, 1, 2, 5.0, 2.5), (2, 9, 1, 1, 2.5, 2.5),
                    (3, 1, 7, 1, 2.4, 2.5), (4, 2, None, None, 2.5, 2.5), (5, 2, 2, 3, 183.96, 61.32)],
}


def test_each_rule_counts_its_rows(spark, scratch):
    tables = {name: spark.createDataFrame(ROWS[name], schema) for name, schema in RETAIL_SCHEMAS.items()}
    got = {r.rule: (r.checked, r.broken) for r in delivery_audit(spark, tables, f"{scratch}/broken").collect()}
    assert got == {
        "repeated_line": (7, 2), "unknown_order": (5, 1), "unknown_product": (5, 2), "wrong_subtotal": (5, 2),
        "bad_date": (3, 2), "no_status": (3, 2), "unknown_customer": (3, 2),
        "unknown_category": (3, 2), "unknown_department": (2, 1)}
    broken = spark.read.parquet(f"{scratch}/broken").where("rule = 'unknown_order'").collect()
    assert [json.loads(r.row)["order_item_id"] for r in broken] == [2]


def test_an_empty_delivery_has_every_rule(spark, scratch):
    tables = {name: spark.createDataFrame([], schema) for name, schema in RETAIL_SCHEMAS.items()}
    got = delivery_audit(spark, tables, f"{scratch}/broken").collect()
    assert len(got) == 9 and all(r.checked == r.broken == 0 for r in got)
