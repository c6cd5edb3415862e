-- needs: completed_purchases
, ln AS (
    SELECT l.quantity, l.quantity * l.unit_price * (1 - CAST(coalesce(l.discount_pct, 0) AS DECIMAL(12, 6))) AS rev,
           l.quantity * c.unit_cost AS cost, coalesce(l.discount_pct, 0) AS d, l.bundle_code IS NOT NULL AS is_bundle
    FROM (SELECT DISTINCT * FROM purchase_lines) l
    JOIN product_catalog c ON c.product_id = l.product_id AND c.unit_cost IS NOT NULL
    WHERE l.order_id IN (SELECT order_id FROM completed)
),
base AS (SELECT CASE WHEN sum(rev) <> 0 THEN (sum(rev) - sum(cost))::DOUBLE / sum(rev)::DOUBLE END AS bm FROM ln WHERE d = 0),
g AS (
    SELECT d AS discount_pct, is_bundle, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(rev) AS DECIMAL(24, 2)) AS revenue,
           CAST(sum(cost) AS DECIMAL(24, 2)) AS cost
    FROM ln GROUP BY 1, 2
)
SELECT discount_pct, is_bundle, units, revenue, cost, margin,
       CASE WHEN bm - discount_pct > 0 THEN bm / (bm - discount_pct) - 1 END AS volume_needed, margin < 0.2 AS below_floor
FROM (SELECT g.*, CASE WHEN revenue <> 0 THEN (revenue - cost)::DOUBLE / revenue::DOUBLE END AS margin FROM g), base
