-- needs: completed_purchases
, sold AS (
    SELECT l.product_id, date_trunc('month', p.ordered_at)::DATE AS m, sum(l.quantity) AS u
    FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN completed p USING (order_id)
    WHERE l.quantity > 0 GROUP BY 1, 2
),
spine AS (
    SELECT product_id, CAST(unnest(generate_series(min(m), (SELECT max(m) FROM sold), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sold GROUP BY product_id
),
f AS (
    SELECT s.product_id, s.month, coalesce(x.u, 0) AS units
    FROM spine s LEFT JOIN sold x ON x.product_id = s.product_id AND x.m = s.month
),
w AS (
    SELECT product_id, month, units,
           CASE WHEN count(*) OVER prior = 3 THEN avg(units) OVER prior * 1.0 END AS forecast
    FROM f WINDOW prior AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT product_id, month, CAST(units AS BIGINT) AS units, forecast,
       CASE WHEN forecast <> 0 THEN abs(units - forecast) / forecast > 0.3 END AS miss
FROM w
