WITH e AS (
    SELECT shopper_id, sub_event_id, effective_at, lower(trim(event_type)) AS t, reason FROM subscription_events
),
c AS (
    SELECT x.*,
           (SELECT max(s.effective_at) FROM e s WHERE s.shopper_id = x.shopper_id AND s.t IN ('start', 'reactivate')
              AND (s.effective_at, s.sub_event_id) < (x.effective_at, x.sub_event_id)) AS started,
           (SELECT max(s.effective_at) FROM e s WHERE s.shopper_id = x.shopper_id AND s.t = 'payment_failed'
              AND (s.effective_at, s.sub_event_id) < (x.effective_at, x.sub_event_id)) AS failed
    FROM e x WHERE x.t = 'cancel'
),
rows AS (
    SELECT 'tenure' AS dimension,
           CASE WHEN datediff('day', started::DATE, effective_at::DATE) <= 30 THEN '0-30d'
                WHEN datediff('day', started::DATE, effective_at::DATE) <= 182 THEN '1-6m' ELSE 'longer' END AS value
    FROM c
    UNION ALL
    SELECT 'reason', coalesce(lower(trim(reason)), 'unknown') FROM c
    UNION ALL
    SELECT 'involuntary', 'after_failed_payment' FROM c WHERE failed >= effective_at - INTERVAL 30 DAY
)
SELECT dimension, value, count(*) AS cancels, count(*) * 1.0 / (SELECT count(*) FROM c) AS share
FROM rows GROUP BY 1, 2
