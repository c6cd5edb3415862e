WITH t AS (
    SELECT DISTINCT touch_id, visitor_id, lower(trim(event_type)) AS e, occurred_at, duration_ms FROM touches
    WHERE visitor_id <> 1
),
v AS (SELECT * FROM t WHERE NOT coalesce(e IN ('page_view', 'product_view') AND duration_ms < 5000, false)),
a AS (SELECT max(occurred_at) AS as_of FROM touches),
g AS (
    SELECT visitor_id, max(occurred_at) AS last_event,
           bool_or(e = 'purchase' AND occurred_at >= as_of - INTERVAL 30 DAY) AS buyer,
           bool_or(e = 'add_to_cart' AND occurred_at >= as_of - INTERVAL 7 DAY) AS cart,
           bool_or(e = 'product_view' AND occurred_at >= as_of - INTERVAL 14 DAY) AS viewer,
           bool_or(occurred_at >= as_of - INTERVAL 30 DAY) AS engager,
           bool_or(occurred_at >= as_of - INTERVAL 60 DAY) AS visitor
    FROM v, a WHERE occurred_at <= as_of GROUP BY visitor_id
)
SELECT visitor_id, CASE WHEN cart THEN 'cart_abandoner' WHEN viewer THEN 'product_viewer' WHEN engager THEN 'engager'
                        WHEN visitor THEN 'visitor' END AS tier, last_event
FROM g WHERE NOT buyer AND (cart OR viewer OR engager OR visitor)
