WITH n AS (
    SELECT visitor_id, count(DISTINCT touch_id) FILTER (kind = 'email_open') AS opens,
           count(DISTINCT touch_id) FILTER (kind = 'email_click') AS clicks,
           count(DISTINCT touch_id) FILTER (kind = 'product_view') AS product_views,
           bool_or(kind IN ('purchase', 'unsubscribe')) AS gone
    FROM (SELECT *, lower(trim(event_type)) AS kind FROM touches) WHERE visitor_id <> 1 GROUP BY visitor_id
)
SELECT visitor_id, opens, clicks, product_views, 5 * opens + 10 * clicks + 25 * product_views AS score,
       CASE WHEN score > 80 THEN 'hot_lead' WHEN score > 50 THEN 'engaged' END AS tag
FROM n WHERE NOT gone AND opens + clicks + product_views > 0
