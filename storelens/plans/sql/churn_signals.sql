WITH a AS (SELECT max(effective_at)::DATE AS as_of FROM subscription_events),
e AS (
    SELECT shopper_id, sub_event_id, effective_at, lower(trim(event_type)) AS t,
           CASE WHEN lower(trim(event_type)) = 'cancel' THEN 0 ELSE mrr END AS v
    FROM subscription_events
),
c AS (
    SELECT e.*, last_value(v IGNORE NULLS) OVER (PARTITION BY shopper_id ORDER BY effective_at, sub_event_id
                                                ROWS UNBOUNDED PRECEDING) AS cur
    FROM e, a WHERE effective_at < as_of + INTERVAL 1 DAY
),
subs AS (
    SELECT shopper_id FROM c GROUP BY shopper_id HAVING coalesce(arg_max(cur, (effective_at, sub_event_id)), 0) > 0
),
tt AS (SELECT DISTINCT touch_id, visitor_id, occurred_at::DATE AS d, lower(trim(event_type)) AS e FROM touches WHERE visitor_id <> 1),
tc AS (
    SELECT visitor_id AS shopper_id,
           count(DISTINCT touch_id) FILTER (WHERE d BETWEEN as_of - 13 AND as_of) AS n14,
           count(DISTINCT touch_id) FILTER (WHERE d BETWEEN as_of - 29 AND as_of) AS n30,
           count(DISTINCT touch_id) FILTER (WHERE d BETWEEN as_of - 59 AND as_of - 30) AS p30,
           count(DISTINCT touch_id) FILTER (WHERE d BETWEEN as_of - 29 AND as_of AND e = 'support_ticket') AS k30,
           count(DISTINCT touch_id) FILTER (WHERE d BETWEEN as_of - 59 AND as_of - 30 AND e = 'support_ticket') AS kp30
    FROM tt, a GROUP BY visitor_id
),
ev AS (
    SELECT shopper_id, bool_or(t = 'downgrade') AS dg, bool_or(t = 'payment_failed') AS fp
    FROM e, a WHERE effective_at::DATE BETWEEN as_of - 29 AND as_of GROUP BY shopper_id
),
f AS (
    SELECT s.shopper_id, coalesce(n14, 0) = 0 AS idle_14,
           coalesce(p30, 0) > 0 AND coalesce(n30, 0) < coalesce(p30, 0) / 2.0 AS usage_drop,
           coalesce(k30, 0) >= 3 AND coalesce(k30, 0) >= coalesce(kp30, 0) * 3 AS tickets_up,
           coalesce(dg, false) AS downgraded, coalesce(fp, false) AS failed_payment
    FROM subs s LEFT JOIN tc USING (shopper_id) LEFT JOIN ev USING (shopper_id)
)
SELECT *, CAST(idle_14::INTEGER + usage_drop::INTEGER + tickets_up::INTEGER + downgraded::INTEGER + failed_payment::INTEGER
               AS INTEGER) AS signal_count
FROM f
