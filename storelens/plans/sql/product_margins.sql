-- needs: completed_purchases
, lines AS (
    SELECT DISTINCT * FROM purchase_lines WHERE order_id IN (SELECT order_id FROM completed)
),
agg AS (
    SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price * (1 - coalesce(discount_pct, 0))) AS revenue
    FROM lines GROUP BY product_id
),
m AS (
    SELECT a.product_id, a.units, a.revenue, a.units * c.unit_cost AS cost FROM agg a JOIN product_catalog c USING (product_id)
)
SELECT product_id, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(24, 2)) AS revenue, CAST(cost AS DECIMAL(24, 2)) AS cost,
       CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END AS margin,
       CASE WHEN units <> 0 THEN (revenue - cost) / units END AS unit_contribution,
       CASE WHEN units <> 0 AND (revenue - cost) / units > 0 THEN CAST(ceil(0 / ((revenue - cost) / units)) AS BIGINT) END AS breakeven_units
FROM m
