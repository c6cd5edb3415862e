WITH t AS (
    SELECT DISTINCT ON (touch_id) *, occurred_at::DATE < as_of - INTERVAL 12 MONTH AS old
    FROM touches, (SELECT max(occurred_at::DATE) AS as_of FROM touches) WHERE occurred_at::DATE >= as_of - INTERVAL 24 MONTH
)
SELECT touch_id, CASE WHEN NOT old THEN visitor_id END AS visitor_id, CASE WHEN NOT old THEN session_id END AS session_id,
       occurred_at, received_at, event_type, channel, campaign, page_url, product_id,
       CASE WHEN NOT old THEN order_id END AS order_id, value, duration_ms, CASE WHEN NOT old THEN device_id END AS device_id
FROM t
