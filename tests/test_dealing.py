"""Steps that hold order lines in memory use every shuffle partition, however small the table."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import dealing
from ledgerline.plans import cleaning, retail, retail_planning
from ledgerline.sources import read_table


def _of(tables, count):
    """The first tables, in the order in which the analyses take them."""
    return list(tables.values())[:count]


ANALYSES = {
    "department_monthly_revenue": lambda t: retail.department_monthly_revenue(*_of(t, 5)),
    "order_items_clean": lambda t: cleaning.tag_order_items(t["order_items"], t["retail_orders"], t["products"]),
    "best_department_net": lambda t: retail.best_department(*_of(t, 5), exclude_statuses=("CANCELED",)),
    "best_department": lambda t: retail.best_department(*_of(t, 5)),
    "category_share": lambda t: retail.category_share(retail.category_units(*_of(t, 4))),
    "category_units": lambda t: retail.category_units(*_of(t, 4)),
    "product_revenue": lambda t: retail.product_revenue(*_of(t, 3)),
    "demand_forecast": lambda t: retail_planning.demand_forecast(*_of(t, 4)),
    "category_monthly_units": lambda t: retail.category_monthly_units(*_of(t, 4)),
    "insights": lambda t: retail.insights(t["products"].sparkSession, t),
    "also_bought": lambda t: retail_planning.also_bought(*_of(t, 3)),
}


def test_baskets_are_spread(spark, data_root):
    """Bundles and companions of a product both start from the orders' products."""
    tables = [read_table(spark, f"{data_root}/sf0.001", t) for t in ("retail_orders", "order_items", "products")]
    assert retail_planning.baskets(*tables).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("name", ANALYSES)
def test_lines_are_spread(spark, data_root, capsys, name):
    """Spark never merges partitions whose number was stated."""
    names = ("retail_orders", "order_items", "products", "categories", "departments", "customers")
    ANALYSES[name]({t: read_table(spark, f"{data_root}/sf0.001", t) for t in names}).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


#: Analyses in which a task's share of the order lines must not grow with the table.
STEADY = [
    "order_items_clean",
    "best_department_net",
    "best_department",
    "category_share",
    "category_units",
    "product_revenue",
    "demand_forecast",
    "category_monthly_units",
    "insights",
]


@pytest.fixture(scope="module")
def growing_shop(spark):
    """1,000 lines of 300 orders; every product, category and department sells."""
    def table(rows, *columns):
        return spark.range(rows).selectExpr(*columns)

    return {
        "retail_orders": table(300, "id AS order_id", "'2013-08-02' AS order_date", "id % 20 AS order_customer_id",
                               "'CLOSED' AS order_status"),
        "order_items": table(1000, "id AS order_item_id", "id % 300 AS order_item_order_id",
                             "id % 7 AS order_item_product_id", "1 AS order_item_quantity",
                             "CAST(2.5 AS FLOAT) AS order_item_subtotal",
                             "CAST(2.5 AS FLOAT) AS order_item_product_price"),
        "products": table(7, "id AS product_id", "id % 3 AS product_category_id", "'saw' AS product_name",
                          "CAST(2.5 AS FLOAT) AS product_price"),
        "categories": table(3, "id AS category_id", "id % 2 AS category_department_id", "'tools' AS category_name"),
        "departments": table(2, "id AS department_id", "'hand' AS department_name"),
        "customers": table(20, "id AS customer_id", "'An' AS customer_fname", "'By' AS customer_lname"),
    }


@pytest.mark.parametrize("name", STEADY)
def test_partitions_follow_lines(growing_shop, monkeypatch, capsys, name):
    """More lines make more partitions, not larger ones."""
    monkeypatch.setattr(dealing, "PARTITION_ROWS", 30)
    ANALYSES[name](growing_shop).explain()
    assert ", 34), REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.fixture()
def large_joins(spark):
    """Joins as between tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


#: Per analysis, the first key by which as many rows as there are order lines are shuffled.
KEYS = {
    "demand_forecast": "product_id",
    "insights": "order_item_order_id",
}


@pytest.mark.parametrize("name", KEYS)
def test_every_shuffle_of_lines_grows(growing_shop, large_joins, monkeypatch, capsys, name):
    """No step gathers the lines in a fixed number of partitions, joins included."""
    monkeypatch.setattr(dealing, "PARTITION_ROWS", 30)
    on_many_days = growing_shop["retail_orders"].withColumn(
        "order_date", F.concat(F.lit("2013-08-"), F.col("order_id") % 20 + 10))
    ANALYSES[name](growing_shop | {"retail_orders": on_many_days}).explain()
    shuffles = rf"hashpartitioning\({KEYS[name]}#\d+L(?:, [^,()]+)*, (\d+)\)"
    assert set(re.findall(shuffles, capsys.readouterr().out)) == {"34"}
