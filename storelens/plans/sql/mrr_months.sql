-- Per shopper and month end: MRR, the previous month end's MRR and whether it was positive earlier (shared expressions).
sub_events AS (
    SELECT shopper_id, sub_event_id, effective_at,
           CASE WHEN lower(trim(event_type)) = 'cancel' THEN 0 ELSE mrr END AS v
    FROM subscription_events
),
carried AS (
    SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY shopper_id ORDER BY effective_at, sub_event_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
    FROM sub_events
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(effective_at)), date_trunc('month', max(effective_at)),
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sub_events
),
grid AS (
    SELECT s.shopper_id, m.month
    FROM (SELECT shopper_id, date_trunc('month', min(effective_at))::DATE AS first_m FROM sub_events GROUP BY 1) s
    JOIN months m ON m.month >= s.first_m
),
shopper_month AS (
    SELECT g.shopper_id, g.month,
           coalesce((SELECT arg_max(c.cur, (c.effective_at, c.sub_event_id)) FROM carried c
                     WHERE c.shopper_id = g.shopper_id AND c.effective_at < g.month + INTERVAL 1 MONTH), 0) AS mrr
    FROM grid g
),
moves AS (
    SELECT *, coalesce(lag(mrr) OVER (PARTITION BY shopper_id ORDER BY month), 0) AS prev,
           coalesce(max(CASE WHEN mrr > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY shopper_id ORDER BY month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 AS was_positive
    FROM shopper_month
),
monthly AS (
    SELECT month, sum(mrr) AS mrr, count_if(mrr > 0) AS customers,
           sum(CASE WHEN prev = 0 AND mrr > 0 AND NOT was_positive THEN mrr ELSE 0 END) AS new,
           sum(CASE WHEN prev = 0 AND mrr > 0 AND was_positive THEN mrr ELSE 0 END) AS reactivation,
           sum(CASE WHEN prev > 0 AND mrr > prev THEN mrr - prev ELSE 0 END) AS expansion,
           sum(CASE WHEN prev > 0 AND mrr > 0 AND mrr < prev THEN prev - mrr ELSE 0 END) AS contraction,
           sum(CASE WHEN prev > 0 AND mrr = 0 THEN prev ELSE 0 END) AS churned,
           count_if(prev > 0 AND mrr = 0) AS lost_customers
    FROM moves GROUP BY month
)
