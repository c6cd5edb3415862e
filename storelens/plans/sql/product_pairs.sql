-- needs: completed_purchases
, b AS (
    SELECT DISTINCT l.order_id, l.product_id FROM purchase_lines l
    WHERE l.quantity > 0 AND l.order_id IN (SELECT order_id FROM completed)
),
sized AS (
    SELECT * FROM b WHERE order_id IN (SELECT order_id FROM b GROUP BY order_id HAVING count(*) BETWEEN 2 AND 50)
),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM sized),
item AS (SELECT product_id, count(*) AS baskets FROM sized GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
    FROM sized x JOIN sized y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, p.baskets, p.baskets * 1.0 / n.baskets AS support,
       p.baskets * 1.0 / a.baskets AS confidence_ab,
       (p.baskets * 1.0 / n.baskets) / ((a.baskets * 1.0 / n.baskets) * (bb.baskets * 1.0 / n.baskets)) AS lift
FROM pairs p, n, item a, item bb WHERE a.product_id = p.product_a AND bb.product_id = p.product_b
