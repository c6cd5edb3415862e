WITH t AS (
    SELECT DISTINCT ON (touch_id) touch_id, visitor_id, lower(trim(event_type)) AS e, campaign FROM touches
),
r AS (
    SELECT campaign, count(DISTINCT visitor_id) FILTER (WHERE e LIKE 'email%' OR e IN ('spam_complaint', 'unsubscribe')) AS sends,
           count(DISTINCT visitor_id) FILTER (WHERE e = 'email_open') AS opens,
           count(DISTINCT visitor_id) FILTER (WHERE e = 'email_click') AS clicks,
           count(DISTINCT visitor_id) FILTER (WHERE e = 'email_bounce') AS bounces,
           count(DISTINCT visitor_id) FILTER (WHERE e = 'spam_complaint') AS complaints,
           count(DISTINCT visitor_id) FILTER (WHERE e = 'unsubscribe') AS unsubs
    FROM t WHERE campaign IS NOT NULL GROUP BY campaign
)
SELECT campaign, sends, opens * 1.0 / sends AS open_rate, clicks * 1.0 / sends AS click_rate,
       bounces * 1.0 / sends AS bounce_rate, complaints * 1.0 / sends AS complaint_rate,
       unsubs * 1.0 / sends AS unsubscribe_rate,
       (bounces * 1.0 / sends > 0.02) OR (complaints * 1.0 / sends > 0.001) OR (unsubs * 1.0 / sends > 0.005) AS over_limit
FROM r WHERE sends > 0
