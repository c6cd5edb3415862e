-- needs: completed_purchases
, b AS (
    SELECT DISTINCT order_id, product_id FROM purchase_lines WHERE quantity > 0 AND order_id IN (SELECT order_id FROM completed)
    QUALIFY count(DISTINCT product_id) OVER (PARTITION BY order_id) BETWEEN 2 AND 50
),
pairs AS (
    SELECT x.product_id AS own, y.product_id AS other, count(*) AS baskets
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL HAVING count(*) >= 5
),
partners AS (SELECT own, other, baskets / (SELECT count(*) FROM b WHERE product_id = own) AS confidence FROM pairs),
owned AS (
    SELECT shopper_id, product_id, max(ordered_at::DATE) AS bought_on
    FROM completed JOIN purchase_lines USING (order_id) WHERE quantity > 0 AND shopper_id <> 1 GROUP BY ALL
),
offers AS (
    SELECT o.shopper_id, p.other AS product_id, p.own AS because_of, p.confidence, o.bought_on
    FROM owned o JOIN partners p ON p.own = o.product_id
    WHERE NOT EXISTS (FROM owned x WHERE x.shopper_id = o.shopper_id AND x.product_id = p.other)
    QUALIFY row_number() OVER (PARTITION BY o.shopper_id, p.other ORDER BY p.confidence DESC, p.own) = 1
)
SELECT shopper_id, CAST(row_number() OVER (PARTITION BY shopper_id ORDER BY confidence DESC, product_id) AS INT) AS position,
       product_id, because_of, confidence, bought_on + 7 AS offer_on
FROM offers QUALIFY position <= 3
