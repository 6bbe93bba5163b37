"""DuckDB SQL stating the clean tables of the cleaning jobs."""

ORDERS_CLEAN_SQL = r"""
SELECT order_id, d AS order_date, order_customer_id, order_status FROM (
  SELECT *, CASE WHEN regexp_full_match(order_date,
              '(\d{4}-\d{2}-\d{2})(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?')
              THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS d
  FROM retail_orders)
WHERE d IS NOT NULL"""

ORDER_ITEMS_CLEAN_SQL = """
SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       CAST(order_item_subtotal AS DECIMAL(18,2)) AS order_item_subtotal,
       CAST(order_item_product_price AS DECIMAL(18,2)) AS order_item_product_price
FROM order_items
WHERE order_item_order_id IN (SELECT order_id FROM retail_orders)
  AND order_item_product_id IN (SELECT product_id FROM products)"""

MATCHES_CLEAN_SQL = """
SELECT DISTINCT * FROM match_results
WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
  AND ((result = 'H' AND home_goals > away_goals) OR (result = 'A' AND home_goals < away_goals)
       OR (result = 'D' AND home_goals = away_goals))"""

PURCHASES_CLEAN_SQL = r"""
SELECT customer_id, d AS order_date, o.product_id, product_name, price
FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
                     THEN TRY_CAST(order_date AS DATE) END AS d FROM diner_orders) o
JOIN menu_items m ON o.product_id = m.product_id WHERE d IS NOT NULL"""
