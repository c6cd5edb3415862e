WITH t AS (
    SELECT DISTINCT touch_id, visitor_id, lower(trim(event_type)) AS e, occurred_at FROM touches WHERE visitor_id <> 1
),
s1 AS (SELECT visitor_id, min(occurred_at) AS ts FROM t WHERE e = 'product_view' GROUP BY visitor_id),
s2 AS (
    SELECT s.visitor_id, min(t.occurred_at) AS ts FROM s1 s JOIN t ON t.visitor_id = s.visitor_id AND t.e = 'add_to_cart' AND t.occurred_at > s.ts
    GROUP BY s.visitor_id
),
s3 AS (
    SELECT s.visitor_id, min(t.occurred_at) AS ts FROM s2 s JOIN t ON t.visitor_id = s.visitor_id AND t.e = 'checkout_start' AND t.occurred_at > s.ts
    GROUP BY s.visitor_id
),
s4 AS (
    SELECT s.visitor_id, min(t.occurred_at) AS ts FROM s3 s JOIN t ON t.visitor_id = s.visitor_id AND t.e = 'purchase' AND t.occurred_at > s.ts
    GROUP BY s.visitor_id
),
c AS (
    SELECT 1 AS step, 'product_view' AS event_type, (SELECT count(*) FROM s1) AS visitors
    UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'checkout_start', (SELECT count(*) FROM s3)
    UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)
),
r AS (
    SELECT step, event_type, visitors,
           CASE WHEN step = 1 THEN 1.0 ELSE visitors * 1.0 / lag(visitors) OVER (ORDER BY step) END AS step_conversion,
           visitors * 1.0 / first_value(visitors) OVER (ORDER BY step) AS cumulative,
           CASE WHEN step = 1 THEN 0 ELSE lag(visitors) OVER (ORDER BY step) - visitors END AS lost
    FROM c
)
SELECT CAST(step AS INTEGER) AS step, event_type, CAST(visitors AS BIGINT) AS visitors, step_conversion, cumulative,
       CAST(lost AS BIGINT) AS lost, step = (SELECT step FROM r ORDER BY lost DESC, step LIMIT 1) AS biggest_leak
FROM r
