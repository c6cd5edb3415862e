WITH t AS (SELECT visitor_id, occurred_at::DATE AS d FROM touches WHERE visitor_id <> 1),
a AS (SELECT max(occurred_at)::DATE AS as_of FROM touches),
per AS (
    SELECT visitor_id, max(d) AS last_active,
           CAST(count(DISTINCT d) FILTER (WHERE d >= as_of - 29) AS INTEGER) AS active_days_30,
           datediff('day', max(d), as_of) AS idle
    FROM t, a WHERE d <= as_of GROUP BY visitor_id, as_of
)
SELECT visitor_id, last_active, active_days_30,
       CASE WHEN idle >= 30 THEN 'inactive' WHEN active_days_30 >= 20 THEN 'daily'
            WHEN active_days_30 >= 4 THEN 'weekly' ELSE 'occasional' END AS usage,
       CASE WHEN idle >= 120 THEN 'lapsed_120' WHEN idle >= 60 THEN 'lapsed_60' WHEN idle >= 30 THEN 'lapsed_30' END AS lapse
FROM per
