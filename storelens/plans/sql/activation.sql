WITH s AS (
    SELECT shopper_id, signed_up_at FROM shoppers WHERE shopper_id <> 1 AND signed_up_at IS NOT NULL
),
per AS (
    SELECT s.shopper_id, s.signed_up_at,
           min(t.occurred_at) FILTER (WHERE lower(trim(t.event_type)) = 'purchase') AS first_purchase,
           bool_or(t.occurred_at::DATE > s.signed_up_at::DATE) AS returned
    FROM s LEFT JOIN touches t ON t.visitor_id = s.shopper_id
         AND t.occurred_at >= s.signed_up_at AND t.occurred_at <= s.signed_up_at + INTERVAL 7 DAY
    GROUP BY 1, 2
)
SELECT date_trunc('month', signed_up_at)::DATE AS month, count(*) AS signups,
       count(first_purchase) * 1.0 / count(*) AS activation_rate,
       count_if(coalesce(returned, false)) * 1.0 / count(*) AS return_rate,
       quantile_disc(epoch_us(first_purchase) / 3.6e9 - epoch_us(signed_up_at) / 3.6e9, 0.5) AS median_hours
FROM per GROUP BY 1
