-- needs: completed_purchases
, s AS (
    SELECT shopper_id, signed_up_at, lower(trim(acquisition_channel)) AS channel, date_trunc('month', signed_up_at)::DATE AS month
    FROM shoppers WHERE signed_up_at IS NOT NULL
),
early AS (
    SELECT p.shopper_id, sum(p.total_amount) AS early
    FROM completed p JOIN s ON s.shopper_id = p.shopper_id
    WHERE p.shopper_id IS NOT NULL AND p.ordered_at >= s.signed_up_at AND p.ordered_at < s.signed_up_at + INTERVAL 90 DAY
    GROUP BY p.shopper_id
),
nw AS (
    SELECT channel, month, count(*) AS new_shoppers, sum(coalesce(e.early, 0)) AS early_rev
    FROM s LEFT JOIN early e USING (shopper_id) GROUP BY channel, month
),
spend AS (
    SELECT lower(trim(channel)) AS channel, date_trunc('month', stat_day)::DATE AS month, sum(spend) AS spend
    FROM ad_stats GROUP BY 1, 2
),
j AS (
    SELECT coalesce(nw.channel, sp.channel) AS channel, coalesce(nw.month, sp.month) AS month,
           coalesce(nw.new_shoppers, 0) AS n, nw.early_rev, sp.spend
    FROM nw FULL OUTER JOIN spend sp ON sp.channel = nw.channel AND sp.month = nw.month
),
o AS (
    SELECT channel, month, n, spend, CASE WHEN n > 0 THEN spend::DOUBLE / n END AS cac,
           CASE WHEN n > 0 THEN early_rev::DOUBLE / 3 / n END AS c
    FROM j
)
SELECT channel, month, CAST(n AS BIGINT) AS new_shoppers, CAST(spend AS DECIMAL(24, 2)) AS spend, cac, c * 12 AS ltv,
       CASE WHEN cac <> 0 THEN c * 12 / cac END AS ratio,
       CASE WHEN cac <> 0 THEN CASE WHEN c * 12 / cac < 1 THEN 'poor' WHEN c * 12 / cac < 3 THEN 'ok' ELSE 'good' END END AS band,
       CASE WHEN c <> 0 THEN cac / c END AS payback_months
FROM o
