-- needs: completed_purchases
, p AS (SELECT shopper_id, ordered_at, total_amount FROM completed WHERE shopper_id IS NOT NULL),
a AS (SELECT max(ordered_at) AS as_of FROM p),
segs AS (
    SELECT *, sum(CASE WHEN ordered_at > prev + INTERVAL 365 DAY THEN 1 ELSE 0 END)
                  OVER (PARTITION BY shopper_id ORDER BY ordered_at) AS seg
    FROM (SELECT *, lag(ordered_at) OVER (PARTITION BY shopper_id ORDER BY ordered_at) AS prev FROM p)
),
per AS (
    SELECT shopper_id, max(ordered_at) AS last, sum(floor(total_amount / 1000)) FILTER (WHERE seg = last_seg) AS pts
    FROM (SELECT *, max(seg) OVER (PARTITION BY shopper_id) AS last_seg FROM segs) GROUP BY shopper_id
)
SELECT shopper_id, balance, CASE WHEN balance >= 10000 THEN 'gold' WHEN balance >= 3000 THEN 'silver' ELSE 'basic' END AS tier,
       active_90
FROM (
    SELECT shopper_id, CAST(CASE WHEN last + INTERVAL 365 DAY < as_of THEN 0 ELSE pts END AS BIGINT) AS balance,
           last + INTERVAL 90 DAY >= as_of AS active_90
    FROM per, a
)
