"""DuckDB SQL stating what the retail planning analyses return."""

from ledgerline.plans.retail_sql import _BASE

ALSO_BOUGHT_SQL = """WITH
held AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items
         WHERE order_item_order_id IN (SELECT order_id FROM retail_orders)
           AND order_item_product_id IN (SELECT product_id FROM products)),
n AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (SELECT a.p, b.p AS other, count(*) AS orders
          FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY 1, 2),
placed AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY orders DESC, other) AS place FROM pairs)
SELECT p AS product_id, CAST(place AS INTEGER) AS place, other AS other_product_id, orders,
       orders / n AS share
FROM placed JOIN n USING (p) WHERE place <= 5"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {_BASE},
c AS (SELECT order_customer_id AS customer_id, max(order_date) AS last_order, count(*) AS orders,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
      FROM ot WHERE order_date IS NOT NULL AND order_customer_id IN (SELECT customer_id FROM customers)
      GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM c"""

MONTHLY_REPORT_SQL = f"""WITH {_BASE},
kept AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM ot
         WHERE order_date IS NOT NULL AND order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')),
months AS (SELECT m, count(*) AS orders, count(DISTINCT customer_id) AS customers,
                  CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
           FROM kept LEFT JOIN customers ON order_customer_id = customer_id GROUP BY m),
dept AS (SELECT m, department_id, department_name, coalesce(sum(sub), 0) AS sold
         FROM kept JOIN lines ON order_item_order_id = order_id
         JOIN products ON order_item_product_id = product_id
         JOIN categories ON product_category_id = category_id
         JOIN departments ON category_department_id = department_id GROUP BY 1, 2, 3),
best AS (SELECT m, department_name FROM dept
         QUALIFY row_number() OVER (PARTITION BY m ORDER BY sold DESC, department_id) = 1)
SELECT CAST(year(a.m) AS INTEGER) AS year, CAST(month(a.m) AS INTEGER) AS month, a.orders, a.customers, a.revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(100 * (a.revenue - b.revenue) AS DOUBLE) / CAST(b.revenue AS DOUBLE) END
         AS change_pct,
       department_name AS best_department
FROM months a LEFT JOIN months b ON b.m = a.m - INTERVAL 1 MONTH LEFT JOIN best ON best.m = a.m
ORDER BY 1, 2"""
