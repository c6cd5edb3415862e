-- Segments of all shoppers at the latest order date and 90 days earlier (shared expressions).
dates AS (
    SELECT unnest([max(ordered_at::DATE), max(ordered_at::DATE) - 90]) AS as_of, unnest([true, false]) AS now
    FROM completed WHERE shopper_id IS NOT NULL
),
spend AS (
    SELECT now, shopper_id, datediff('day', max(ordered_at::DATE), as_of) AS r, count(*) AS f, sum(total_amount) AS m
    FROM completed JOIN dates ON ordered_at::DATE <= as_of WHERE shopper_id IS NOT NULL GROUP BY now, as_of, shopper_id
),
placed AS (SELECT now, m, row_number() OVER (PARTITION BY now ORDER BY m) AS i, count(*) OVER (PARTITION BY now) AS n FROM spend),
-- Only one cut decides a segment: the third, from which the spend score is 4.
cuts AS (SELECT now, m AS cut FROM placed WHERE i = ceil(3 * n / 5.0)),
segments AS (
    SELECT now, shopper_id, m AS monetary,
           CASE WHEN r < 30 AND f >= 6 AND m >= cut THEN 'champions' WHEN f >= 6 THEN 'loyal' WHEN r >= 90 AND f >= 3 THEN 'at_risk'
                WHEN r < 30 AND f = 1 THEN 'new' WHEN r >= 90 THEN 'hibernating' ELSE 'other' END AS segment
    FROM spend JOIN cuts USING (now)
)
