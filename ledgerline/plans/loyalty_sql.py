"""DuckDB SQL stating what each loyalty analysis returns.

Views are named after the tables: ``diner_orders``, ``menu_items`` and
``memberships``.
"""

_BASE = """
p AS (
  SELECT customer_id, TRY_CAST(order_date AS DATE) AS order_date, product_id
  FROM diner_orders WHERE TRY_CAST(order_date AS DATE) IS NOT NULL
),
mp AS (SELECT p.*, m.product_name, m.price FROM p JOIN menu_items m USING (product_id)),
mem AS (SELECT customer_id, min(CAST(join_date AS DATE)) AS join_date
        FROM memberships GROUP BY customer_id)
"""

TOTAL_SPEND_SQL = f"""WITH {_BASE}
SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_spend FROM mp
GROUP BY customer_id ORDER BY total_spend DESC, customer_id"""

VISIT_DAYS_SQL = f"""WITH {_BASE}
SELECT customer_id, count(DISTINCT order_date) AS visit_days FROM p GROUP BY customer_id"""

FIRST_ITEMS_SQL = f"""WITH {_BASE}
SELECT p.customer_id, p.product_id, m.product_name
FROM p JOIN menu_items m USING (product_id)
WHERE p.order_date = (SELECT min(order_date) FROM p p2 WHERE p2.customer_id = p.customer_id)
ORDER BY p.customer_id"""

TOP_ITEM_SQL = f"""WITH {_BASE}
SELECT product_id, product_name, count(*) AS purchases FROM mp
GROUP BY 1, 2 ORDER BY purchases DESC, product_id LIMIT 1"""

FAVORITE_ITEMS_SQL = f"""WITH {_BASE}, c AS (
  SELECT customer_id, product_id, product_name, count(*) AS purchases FROM mp GROUP BY 1, 2, 3)
SELECT customer_id, product_name, purchases FROM c
WHERE purchases = (SELECT max(purchases) FROM c c2 WHERE c2.customer_id = c.customer_id)"""

FIRST_AFTER_JOIN_SQL = f"""WITH {_BASE}, a AS (
  SELECT p.* FROM p JOIN mem USING (customer_id) WHERE p.order_date >= mem.join_date)
SELECT a.customer_id, m.product_name FROM a JOIN menu_items m USING (product_id)
WHERE a.order_date = (SELECT min(order_date) FROM a a2 WHERE a2.customer_id = a.customer_id)"""

LAST_BEFORE_JOIN_SQL = f"""WITH {_BASE}, b AS (
  SELECT p.* FROM p JOIN mem USING (customer_id) WHERE p.order_date < mem.join_date)
SELECT b.customer_id, m.product_name, m.price FROM b JOIN menu_items m USING (product_id)
WHERE b.order_date = (SELECT max(order_date) FROM b b2 WHERE b2.customer_id = b.customer_id)"""

PRE_JOIN_TOTALS_SQL = f"""WITH {_BASE}
SELECT mp.customer_id, count(DISTINCT mp.product_id) AS distinct_items,
       count(*) AS purchases, CAST(sum(mp.price) AS BIGINT) AS amount_spent
FROM mp JOIN mem USING (customer_id) WHERE mp.order_date < mem.join_date
GROUP BY mp.customer_id"""

POINTS_SQL = f"""WITH {_BASE}
SELECT customer_id,
       CAST(sum(CASE WHEN product_id = '3' THEN 20 * price ELSE 10 * price END) AS BIGINT)
         AS points
FROM mp GROUP BY customer_id"""

MEMBER_FLAG_SQL = f"""WITH {_BASE}
SELECT mp.customer_id, mp.order_date, mp.product_name, mp.price,
       CASE WHEN mem.customer_id IS NOT NULL THEN 'Y' ELSE 'N' END AS ever_member
FROM mp LEFT JOIN mem USING (customer_id)"""

MEMBER_RANKING_SQL = f"""WITH {_BASE}, f AS (
  SELECT mp.customer_id, mp.order_date, mp.product_name, mp.price,
         CASE WHEN mp.order_date >= mem.join_date THEN 'Y' ELSE 'N' END AS is_member
  FROM mp LEFT JOIN mem USING (customer_id))
SELECT customer_id, order_date, product_name, price, is_member,
       CASE WHEN is_member = 'Y' THEN CAST(rank() OVER (
         PARTITION BY customer_id, is_member ORDER BY order_date) AS INTEGER) END AS rank
FROM f"""

CUSTOMER_SUMMARY_SQL = f"""WITH {_BASE}
SELECT p.customer_id, min(p.order_date) AS first_visit,
       count(DISTINCT p.order_date) AS visit_days,
       CAST(coalesce(sum(m.price), 0) AS BIGINT) AS total_spend,
       CAST(coalesce(sum(CASE WHEN p.product_id = '3' THEN 20 * m.price
                              ELSE 10 * m.price END), 0) AS BIGINT) AS points,
       CASE WHEN p.customer_id IN (SELECT customer_id FROM mem) THEN 'Y' ELSE 'N' END
         AS ever_member
FROM p LEFT JOIN menu_items m USING (product_id)
GROUP BY p.customer_id"""

MEMBER_UPLIFT_SQL = f"""WITH {_BASE},
days AS (
  SELECT p.customer_id, p.order_date, coalesce(sum(m.price), 0) AS spend
  FROM p LEFT JOIN menu_items m USING (product_id) GROUP BY 1, 2
),
g AS (
  SELECT d.customer_id, mem.join_date,
         count(*) FILTER (WHERE d.order_date < mem.join_date) AS visits_before,
         CAST(coalesce(sum(d.spend) FILTER (WHERE d.order_date < mem.join_date), 0) AS BIGINT)
           AS spend_before,
         count(*) FILTER (WHERE d.order_date >= mem.join_date) AS visits_after,
         CAST(coalesce(sum(d.spend) FILTER (WHERE d.order_date >= mem.join_date), 0) AS BIGINT)
           AS spend_after
  FROM days d JOIN mem USING (customer_id) GROUP BY 1, 2
)
SELECT *,
       CASE WHEN visits_before > 0 THEN CAST(((2 * 100 * spend_before + visits_before)
            // (2 * visits_before)) * 0.01 AS DECIMAL(18,2)) END AS per_visit_before,
       CASE WHEN visits_after > 0 THEN CAST(((2 * 100 * spend_after + visits_after)
            // (2 * visits_after)) * 0.01 AS DECIMAL(18,2)) END AS per_visit_after
FROM g"""

LAPSED_MEMBERS_SQL = f"""WITH {_BASE},
g AS (
  SELECT p.customer_id, mem.join_date, max(p.order_date) AS last_visit,
         CAST(coalesce(sum(m.price), 0) AS BIGINT) AS total_spend
  FROM p LEFT JOIN menu_items m USING (product_id) JOIN mem USING (customer_id)
  GROUP BY 1, 2
)
SELECT customer_id, join_date, last_visit,
       CAST((SELECT max(order_date) FROM p) - last_visit AS BIGINT) AS days_since, total_spend
FROM g WHERE (SELECT max(order_date) FROM p) - last_visit > 30
ORDER BY days_since DESC, customer_id"""

MONTHLY_STATEMENT_SQL = f"""WITH {_BASE},
e AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
             sum(CASE WHEN product_id = '3' THEN 20 * price ELSE 10 * price END) AS earned
      FROM mp GROUP BY 1, 2),
cal AS (SELECT customer_id, CAST(unnest(generate_series(min(month),
                 (SELECT date_trunc('month', max(order_date)) FROM p), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM e GROUP BY customer_id),
s AS (SELECT customer_id, month, CAST(coalesce(earned, 0) AS BIGINT) AS earned,
             CAST(sum(coalesce(earned, 0)) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS closing
      FROM cal LEFT JOIN e USING (customer_id, month))
SELECT customer_id, month, closing - earned AS opening, earned, closing FROM s"""

RETURN_CURVE_SQL = """WITH v AS (
  SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d FROM diner_orders WHERE order_date IS NOT NULL),
w AS (SELECT v.customer_id, d, lead(d) OVER (PARTITION BY v.customer_id ORDER BY d) AS n FROM v),
f AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM memberships m WHERE m.customer_id = w.customer_id
                               AND CAST(m.join_date AS DATE) <= w.d) THEN 'Y' ELSE 'N' END AS is_member,
             coalesce(n, (SELECT max(d) FROM v)) - d AS days, n IS NOT NULL AS finished FROM w),
c AS (SELECT a.is_member, a.days, (SELECT count(*) FROM f b WHERE b.is_member = a.is_member AND b.days >= a.days) AS at_risk,
             count(*) AS returned
      FROM f a WHERE finished GROUP BY 1, 2)
SELECT is_member, CAST(days AS INT), at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY is_member ORDER BY days) AS away_share FROM c"""
