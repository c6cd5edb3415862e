WITH t AS (
    SELECT DISTINCT ON (touch_id) touch_id, visitor_id, session_id, occurred_at, lower(trim(event_type)) AS kind,
           coalesce(lower(trim(channel)), 'unknown') AS channel
    FROM touches WHERE visitor_id <> 1
),
gaps AS (
    SELECT *, coalesce(occurred_at - lag(occurred_at) OVER w > INTERVAL 30 MINUTE, true) AS new
    FROM t WHERE kind NOT IN ('email_open', 'email_bounce', 'unsubscribe', 'spam_complaint')
    WINDOW w AS (PARTITION BY visitor_id, session_id ORDER BY occurred_at, touch_id)
),
numbered AS (
    SELECT *, sum(new::INT) OVER (PARTITION BY visitor_id, session_id ORDER BY occurred_at, touch_id) AS n FROM gaps
),
visits AS (
    SELECT visitor_id, arg_min(channel, (occurred_at, touch_id)) AS channel,
           CAST(date_trunc('month', min(occurred_at)) AS DATE) AS month,
           epoch_us(max(occurred_at)) - epoch_us(min(occurred_at)) AS us, count(*) AS touches,
           count(*) FILTER (kind IN ('page_view', 'product_view')) AS pageviews, bool_or(kind = 'purchase') AS bought
    FROM numbered GROUP BY visitor_id, session_id, n
),
g AS (
    SELECT month, channel, count(*) AS sessions, count(DISTINCT visitor_id) AS users,
           CAST(sum(pageviews) AS BIGINT) AS pageviews, avg(us) / 1e6 AS mean_seconds,
           count(*) FILTER (touches = 1 AND NOT bought) / count(*) AS bounce_rate,
           count(*) FILTER (bought) AS conversions, count(*) FILTER (bought) / count(*) AS conversion_rate
    FROM visits GROUP BY month, channel
)
SELECT g.*, (g.sessions - m.sessions) / m.sessions AS sessions_mom, (g.sessions - y.sessions) / y.sessions AS sessions_yoy
FROM g LEFT JOIN g m ON m.channel = g.channel AND m.month = g.month - INTERVAL 1 MONTH
       LEFT JOIN g y ON y.channel = g.channel AND y.month = g.month - INTERVAL 1 YEAR
