-- Purchases of identified visitors and their qualifying touches in the 30 days before (shared expressions).
ct AS (
    SELECT DISTINCT touch_id, visitor_id, lower(trim(event_type)) AS e, coalesce(lower(trim(channel)), 'unknown') AS ch,
           occurred_at, value
    FROM touches
),
conv AS (SELECT touch_id AS cid, visitor_id, occurred_at AS conv_at, coalesce(value, 0) AS value FROM ct WHERE e = 'purchase' AND visitor_id <> 1),
q AS (
    SELECT c.cid, c.conv_at, c.value, x.ch, x.occurred_at, x.touch_id
    FROM conv c JOIN ct x ON x.visitor_id = c.visitor_id AND x.e <> 'purchase' AND x.ch <> 'unknown'
         AND x.occurred_at < c.conv_at AND x.occurred_at >= c.conv_at - INTERVAL 30 DAY
)
