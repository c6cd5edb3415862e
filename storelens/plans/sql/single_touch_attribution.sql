WITH t AS (
    SELECT DISTINCT touch_id, visitor_id, lower(trim(event_type)) AS e, coalesce(lower(trim(channel)), 'unknown') AS ch,
           occurred_at, value
    FROM touches
),
conv AS (SELECT touch_id AS cid, visitor_id, occurred_at AS at, coalesce(value, 0) AS value FROM t WHERE e = 'purchase' AND visitor_id <> 1),
q AS (
    SELECT c.cid, x.ch, x.occurred_at, x.touch_id
    FROM conv c JOIN t x ON x.visitor_id = c.visitor_id AND x.e <> 'purchase' AND x.ch <> 'unknown'
         AND x.occurred_at < c.at AND x.occurred_at >= c.at - INTERVAL 30 DAY
),
ends AS (
    SELECT cid, arg_min(ch, (occurred_at, touch_id)) AS first, arg_max(ch, (occurred_at, touch_id)) AS last FROM q GROUP BY cid
)
SELECT model, channel, count(*) AS conversions, sum(value) AS value
FROM (
    SELECT 'first' AS model, coalesce(e.first, 'none') AS channel, c.value FROM conv c LEFT JOIN ends e USING (cid)
    UNION ALL
    SELECT 'last', coalesce(e.last, 'none'), c.value FROM conv c LEFT JOIN ends e USING (cid)
)
GROUP BY 1, 2
