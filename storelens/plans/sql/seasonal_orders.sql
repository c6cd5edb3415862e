-- needs: completed_purchases
, sold AS (
    SELECT l.product_id, l.quantity, p.ordered_at::DATE AS d
    FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN completed p USING (order_id) WHERE l.quantity > 0
),
-- Default season: the three full calendar months before the month of the latest sale.
b AS (SELECT date_trunc('month', max(d))::DATE - 1 AS e, (date_trunc('month', max(d)) - INTERVAL 3 MONTH)::DATE AS s FROM sold),
w AS (
    SELECT s, e, (s - INTERVAL 1 YEAR)::DATE AS ls, (e - INTERVAL 1 YEAR)::DATE AS le,
           s + CAST(ceil(0.3 * (e - s + 1)) AS INTEGER) - 1 AS ee
    FROM b
),
g AS (
    SELECT product_id, CAST(coalesce(sum(quantity) FILTER (WHERE d BETWEEN ls AND le), 0) AS BIGINT) AS last_units,
           CAST(coalesce(sum(quantity) FILTER (WHERE d BETWEEN s AND ee), 0) AS BIGINT) AS sold_early
    FROM sold, w WHERE d BETWEEN ls AND e GROUP BY product_id
)
SELECT product_id, last_units, last_units * 1.3 AS forecast, CAST(floor(last_units * 1.3 * 1.2 + 0.5) AS BIGINT) AS order_qty,
       sold_early, sold_early >= 0.5 * (last_units * 1.3) AS reorder
FROM g
