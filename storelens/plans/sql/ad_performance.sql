WITH m AS (
    SELECT campaign_id, date_trunc('month', stat_day)::DATE AS month, sum(spend) AS spend, sum(impressions) AS imp,
           sum(clicks) AS clicks, sum(coalesce(conversions, 0)) AS conv, sum(conversion_value) AS value
    FROM (SELECT DISTINCT * FROM ad_stats) GROUP BY 1, 2
),
r AS (
    SELECT *, CASE WHEN spend <> 0 THEN value::DOUBLE / spend::DOUBLE END AS roas,
           CASE WHEN conv <> 0 THEN spend::DOUBLE / conv END AS cpa,
           CASE WHEN imp <> 0 THEN clicks * 1.0 / imp END AS ctr,
           CASE WHEN clicks <> 0 THEN spend::DOUBLE / clicks END AS cpc,
           CASE WHEN clicks <> 0 THEN conv * 1.0 / clicks END AS cvr
    FROM m
)
SELECT r.campaign_id, r.month, CAST(r.spend AS DECIMAL(24, 2)) AS spend, CAST(r.value AS DECIMAL(24, 2)) AS value,
       r.roas, r.cpa, r.ctr, r.cpc, r.cvr,
       CASE WHEN p.roas IS NOT NULL AND p.roas <> 0 AND r.roas IS NOT NULL THEN (r.roas - p.roas) / p.roas END AS roas_change,
       r.cpa > 0.5 * (r.value::DOUBLE / r.conv) AS high_cpa
FROM r LEFT JOIN r p ON p.campaign_id = r.campaign_id AND p.month = (r.month - INTERVAL 1 MONTH)::DATE
