"""DuckDB SQL stating the final results of the streaming jobs.

Once every row has arrived, a streaming job must equal these batch answers.
"""

from ledgerline.plans.league_sql import ALL_STANDINGS_SQL
from ledgerline.plans.loyalty_sql import POINTS_SQL

DAILY_REVENUE_SQL = r"""WITH
lines AS (SELECT DISTINCT order_item_id, order_item_order_id,
                 CAST(order_item_subtotal AS DECIMAL(18,2)) AS sub FROM order_items),
ord AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(order_date,
              '(\d{4}-\d{2}-\d{2})(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?')
              THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS order_date
  FROM retail_orders)
SELECT o.order_date, CAST(sum(l.sub) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT o.order_id) AS orders, count(*) AS lines
FROM lines l JOIN ord o ON l.order_item_order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date ORDER BY o.order_date"""

POINTS_STREAM_SQL = POINTS_SQL

STANDINGS_STREAM_SQL = ALL_STANDINGS_SQL

ABSENCE_ALERTS_SQL = """WITH
visits AS (SELECT DISTINCT customer_id, TRY_CAST(order_date AS DATE) AS visit FROM diner_orders
           WHERE customer_id IS NOT NULL AND TRY_CAST(order_date AS DATE) IS NOT NULL),
following AS (SELECT customer_id, visit, lead(visit) OVER (PARTITION BY customer_id ORDER BY visit) AS returned_on
              FROM visits)
SELECT customer_id, visit AS last_visit, visit + 31 AS alert_date, returned_on FROM following
WHERE visit + 31 <= (SELECT max(visit) FROM visits) AND (returned_on IS NULL OR returned_on > visit + 30)"""
