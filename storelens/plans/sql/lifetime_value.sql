-- needs: completed_purchases
, p AS (SELECT * FROM completed WHERE shopper_id IS NOT NULL),
span AS (SELECT datediff('day', min(ordered_at::DATE), max(ordered_at::DATE)) / 365.25 AS years FROM p),
per AS (
    SELECT shopper_id, count(*) AS n, sum(total_amount) AS rev,
           (datediff('day', min(ordered_at::DATE), max(ordered_at::DATE)) + 1) / 365.25 AS life
    FROM p GROUP BY shopper_id
),
seg AS (
    SELECT s.segment, count(*) AS shoppers, sum(per.n) AS purchases, sum(per.rev) AS revenue, avg(per.life) AS lifespan_years
    FROM per LEFT JOIN shoppers s USING (shopper_id) GROUP BY s.segment
)
SELECT segment, shoppers, revenue::DOUBLE / purchases AS avg_order_value,
       purchases * 1.0 / shoppers / (SELECT years FROM span) AS purchases_per_year, lifespan_years,
       revenue::DOUBLE / purchases * (purchases * 1.0 / shoppers / (SELECT years FROM span)) * lifespan_years AS ltv,
       revenue::DOUBLE / purchases * (purchases * 1.0 / shoppers / (SELECT years FROM span)) * lifespan_years * 1.0 AS ltv_margin
FROM seg
