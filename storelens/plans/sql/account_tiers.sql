-- needs: completed_purchases
, spend AS (
    SELECT s.home_store_id, p.shopper_id, CAST(sum(p.total_amount) AS DECIMAL(24, 2)) AS spend
    FROM completed p JOIN shoppers s ON s.shopper_id = p.shopper_id
    WHERE s.home_store_id IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY home_store_id ORDER BY spend DESC, shopper_id) AS INTEGER) AS rank
    FROM spend
)
SELECT home_store_id, shopper_id, spend, rank,
       CASE WHEN rank <= 8 THEN 'A' WHEN rank <= 28 THEN 'B' ELSE 'C' END AS tier
FROM ranked
