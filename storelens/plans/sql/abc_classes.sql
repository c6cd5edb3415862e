-- needs: completed_purchases
, lines AS (
    SELECT DISTINCT l.* FROM purchase_lines l WHERE l.order_id IN (SELECT order_id FROM completed)
),
rev AS (
    SELECT product_id, CAST(sum(quantity * unit_price * (1 - coalesce(discount_pct, 0))) AS DECIMAL(24, 2)) AS revenue
    FROM lines GROUP BY product_id
),
ranked AS (
    SELECT product_id, revenue, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
           count(*) OVER () AS n
    FROM rev
)
SELECT product_id, revenue, CAST(rank AS BIGINT) AS rank,
       CASE WHEN rank <= ceil(0.2 * n) THEN 'A' WHEN rank <= ceil(0.5 * n) THEN 'B' ELSE 'C' END AS class
FROM ranked
