-- needs: completed_purchases
, snap AS (
    SELECT * FROM (SELECT DISTINCT * FROM stock_snapshots)
    QUALIFY snapshot_on = max(snapshot_on) OVER (PARTITION BY store_id, product_id)
),
sold AS (
    SELECT p.store_id, l.product_id, p.ordered_at::DATE AS d, sum(l.quantity) AS units
    FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN completed p USING (order_id)
    WHERE l.quantity > 0 AND p.store_id IS NOT NULL GROUP BY 1, 2, 3
),
recent AS (
    SELECT s.store_id, s.product_id, sum(x.units) AS units
    FROM snap s JOIN sold x ON x.store_id = s.store_id AND x.product_id = s.product_id
         AND x.d < s.snapshot_on AND x.d >= s.snapshot_on - 90
    GROUP BY 1, 2
)
SELECT s.store_id, s.product_id, s.snapshot_on, s.on_hand, coalesce(r.units, 0) / 90.0 AS daily_sales,
       coalesce(r.units, 0) / 90.0 * (coalesce(s.lead_days, 14) + 7) AS reorder_point,
       CASE WHEN s.on_hand IS NULL OR s.on_hand <= 0 THEN 'critical'
            WHEN s.on_hand <= coalesce(r.units, 0) / 90.0 * (coalesce(s.lead_days, 14) + 7) THEN 'red'
            WHEN s.on_hand <= coalesce(r.units, 0) / 90.0 * (coalesce(s.lead_days, 14) + 7) * 1.2 THEN 'yellow'
            ELSE 'green' END AS status
FROM snap s LEFT JOIN recent r USING (store_id, product_id)
