"""DuckDB SQL stating what each retail analysis returns.

Each constant runs over views named after the tables (``retail_orders``,
``order_items``, ``products``, ``categories``, ``departments``,
``customers``) and is used by the tests as an independent statement of the
result. Half-up rounding of a ratio is written in integer arithmetic,
``(2N + D) // (2D)``, because DuckDB divides decimals as doubles.
"""

# Distinct lines, cent-rounded subtotals and leniently parsed order dates.
_BASE = r"""
lines AS (
  SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id,
         order_item_quantity,
         CAST(order_item_subtotal AS DECIMAL(18,2)) AS sub
  FROM order_items
),
ord AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(order_date,
              '(\d{4}-\d{2}-\d{2})(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?')
              THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS order_date,
         order_customer_id, order_status
  FROM retail_orders
),
tot AS (
  SELECT order_item_order_id AS order_id, sum(sub) AS revenue,
         count(sub) AS priced_lines, count(*) AS lines
  FROM lines GROUP BY 1
),
ot AS (SELECT * FROM ord JOIN tot USING (order_id))
"""


def _half_up(num: str, den: str, scale: int, typ: str) -> str:
    n = f"CAST(({num}) * {10 ** scale} AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d}))"
            f" * {unit} AS {typ}) END")


ORDER_COUNT_SQL = "SELECT count(*) AS order_count FROM retail_orders"

AVG_ORDER_REVENUE_SQL = f"""WITH {_BASE}
SELECT {_half_up('sum(revenue)', 'count(*)', 2, 'DECIMAL(18,2)')} AS avg_order_revenue
FROM ot"""

DAILY_AVG_REVENUE_SQL = f"""WITH {_BASE}
SELECT order_date,
       {_half_up('sum(revenue)', 'count(*)', 2, 'DECIMAL(18,2)')} AS avg_order_revenue
FROM ot WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date"""

MONTHLY_AVG_REVENUE_SQL = f"""WITH {_BASE}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       {_half_up('sum(revenue)', 'sum(priced_lines)', 2, 'DECIMAL(18,2)')} AS avg_line_revenue,
       {_half_up('sum(revenue)', 'count(*)', 2, 'DECIMAL(18,2)')} AS avg_order_revenue
FROM ot WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

_DEPT_REVENUE = """
SELECT d.department_id, d.department_name, CAST(sum(l.sub) AS DECIMAL(18,2)) AS revenue
FROM lines l
JOIN ord o ON l.order_item_order_id = o.order_id
JOIN products p ON l.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
WHERE o.order_status IS NOT NULL {extra}
GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, department_id LIMIT 1"""

BEST_DEPARTMENT_SQL = f"WITH {_BASE} {_DEPT_REVENUE.format(extra='')}"

BEST_DEPARTMENT_NET_SQL = f"""WITH {_BASE} {_DEPT_REVENUE.format(
    extra="AND o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')")}"""

MOST_EXPENSIVE_SQL = """SELECT * FROM products
WHERE product_price = (SELECT max(product_price) FROM products)"""

PRODUCT_REVENUE_SQL = f"""WITH {_BASE}
SELECT p.product_id, p.product_name, CAST(sum(l.sub) AS DECIMAL(18,2)) AS revenue
FROM lines l JOIN ord o ON l.order_item_order_id = o.order_id
JOIN products p ON l.order_item_product_id = p.product_id
GROUP BY 1, 2 ORDER BY revenue DESC NULLS LAST, product_id"""

_CATEGORY_UNITS = """
SELECT c.category_id, c.category_name,
       CAST(coalesce(sum(l.order_item_quantity), 0) AS BIGINT) AS units
FROM lines l JOIN ord o ON l.order_item_order_id = o.order_id
JOIN products p ON l.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
GROUP BY 1, 2"""

CATEGORY_UNITS_SQL = f"WITH {_BASE} {_CATEGORY_UNITS} ORDER BY units DESC, category_id"

CATEGORY_SHARE_SQL = f"""WITH {_BASE}, cu AS ({_CATEGORY_UNITS})
SELECT category_id, category_name, units,
       CAST({_half_up('100 * units', '(SELECT sum(units) FROM cu)', 1, 'DECIMAL(20,1)')}
            AS DOUBLE) AS share_pct
FROM cu"""

ORDERS_BY_STATUS_SQL = """SELECT order_status,
       CAST(sum(order_id) AS DECIMAL(38,0)) AS order_id_sum, count(*) AS order_count
FROM retail_orders GROUP BY order_status"""

LARGE_ORDERS_SQL = f"""WITH {_BASE}
SELECT order_id, CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM ot WHERE order_status = 'CANCELED' AND revenue > 1000"""

_FREQUENT = """
SELECT c.customer_id, c.customer_fname, c.customer_lname, CAST({measure} AS BIGINT) AS n
FROM customers c
JOIN ot ON ot.order_customer_id = c.customer_id
WHERE ot.order_date >= DATE '2013-08-01' AND ot.order_date < DATE '2013-09-01'
GROUP BY 1, 2, 3 HAVING {measure} > 5 ORDER BY n DESC, customer_id"""

FREQUENT_CUSTOMERS_SQL = f"WITH {_BASE} {_FREQUENT.format(measure='sum(ot.lines)')}"

FREQUENT_CUSTOMERS_ORDERS_SQL = f"WITH {_BASE} {_FREQUENT.format(measure='count(*)')}"

CUSTOMER_REVENUE_SQL = f"""WITH {_BASE}
SELECT c.customer_id, c.customer_fname, c.customer_lname,
       CAST(sum(ot.revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(ot.lines) AS BIGINT) AS lines
FROM customers c JOIN ot ON ot.order_customer_id = c.customer_id
GROUP BY 1, 2, 3 ORDER BY revenue DESC NULLS LAST, customer_id"""

STATUS_REVENUE_SQL = f"""WITH {_BASE}
SELECT o.order_status, count(*) AS orders, count(t.order_id) AS orders_with_lines,
       CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM retail_orders o LEFT JOIN tot t ON o.order_id = t.order_id
GROUP BY o.order_status"""

DEPARTMENT_MONTHLY_REVENUE_SQL = f"""WITH {_BASE}
SELECT d.department_id, d.department_name,
       CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(sum(l.sub) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT o.order_id) AS orders
FROM lines l JOIN ord o ON l.order_item_order_id = o.order_id
JOIN products p ON l.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
WHERE o.order_status IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2, 3, 4 ORDER BY 1, 3, 4"""

REPEAT_CUSTOMERS_SQL = f"""WITH {_BASE},
days AS (
  SELECT DISTINCT order_customer_id AS customer_id, order_date FROM ord
  WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL
),
nx AS (
  SELECT customer_id, order_date,
         lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date
  FROM days
),
pc AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         customer_id, bool_or(coalesce(next_date - order_date <= 30, false)) AS soon
  FROM nx GROUP BY 1, 2, 3
)
SELECT year, month, count(*) AS customers, count(*) FILTER (WHERE soon) AS repeat_customers,
       CAST((2 * 10000 * count(*) FILTER (WHERE soon) + count(*)) // (2 * count(*)) AS DOUBLE)
         / 100 AS repeat_pct
FROM pc GROUP BY 1, 2 ORDER BY 1, 2"""

CATEGORY_MONTHLY_UNITS_SQL = f"""WITH {_BASE}
SELECT c.category_id, c.category_name,
       CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(coalesce(sum(l.order_item_quantity), 0) AS BIGINT) AS units
FROM lines l JOIN ord o ON l.order_item_order_id = o.order_id
JOIN products p ON l.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
WHERE o.order_status IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2, 3, 4 ORDER BY 1, 3, 4"""

CUSTOMER_COHORTS_SQL = f"""WITH {_BASE},
months AS (
  SELECT DISTINCT order_customer_id AS customer_id,
         year(order_date) * 12 + month(order_date) - 1 AS ym
  FROM ord WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(ym) AS cohort FROM months GROUP BY 1),
counts AS (
  SELECT f.cohort, m.ym - f.cohort AS months_after, count(*) AS customers
  FROM months m JOIN firsts f USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year,
       CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(c.months_after AS INTEGER) AS months_after, c.customers,
       CAST((2 * 10000 * c.customers + s.customers) // (2 * s.customers) AS DOUBLE) / 100
         AS retention_pct
FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.months_after = 0
ORDER BY 1, 2, 3"""

BASKET_SIZE_SQL = f"""WITH {_BASE}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       avg(lines) AS mean_lines, quantile_cont(lines, 0.5) AS median_lines,
       quantile_cont(lines, 0.9) AS p90_lines
FROM ot WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

DELIVERY_AUDIT_SQL = r"""WITH
lines AS (SELECT DISTINCT * FROM order_items),
found AS (
  SELECT 'repeated_line' AS rule, (SELECT count(*) FROM order_items) AS checked,
         (SELECT count(*) FROM order_items) - (SELECT count(*) FROM lines) AS broken
  UNION ALL SELECT 'unknown_order', count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = l.order_item_order_id)) FROM lines l
  UNION ALL SELECT 'unknown_product', count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.order_item_product_id)) FROM lines l
  UNION ALL SELECT 'wrong_subtotal', count(*), count(*) FILTER (coalesce(
    CAST(order_item_subtotal AS DECIMAL(18,2)) <> order_item_quantity * CAST(order_item_product_price AS DECIMAL(18,2)),
    true)) FROM lines
  UNION ALL SELECT 'bad_date', count(*), count(*) FILTER (NOT coalesce(regexp_full_match(order_date,
    '(\d{4}-\d{2}-\d{2})(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?')
    AND TRY_CAST(substr(order_date, 1, 10) AS DATE) IS NOT NULL, false)) FROM retail_orders
  UNION ALL SELECT 'no_status', count(*), count(*) FILTER (coalesce(trim(order_status), '') = '') FROM retail_orders
  UNION ALL SELECT 'unknown_customer', count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.order_customer_id)) FROM retail_orders o
  UNION ALL SELECT 'unknown_category', count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.product_category_id)) FROM products p
  UNION ALL SELECT 'unknown_department', count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = c.category_department_id)) FROM categories c)
SELECT * FROM found"""
