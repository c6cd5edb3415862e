-- needs: mrr_months
SELECT month, CAST(mrr AS DECIMAL(24, 2)) AS mrr, CAST(mrr * 12 AS DECIMAL(24, 2)) AS arr, customers,
       CASE WHEN customers > 0 THEN mrr::DOUBLE / customers END AS arpu,
       CAST(new AS DECIMAL(24, 2)) AS new, CAST(reactivation AS DECIMAL(24, 2)) AS reactivation,
       CAST(expansion AS DECIMAL(24, 2)) AS expansion, CAST(contraction AS DECIMAL(24, 2)) AS contraction,
       CAST(churned AS DECIMAL(24, 2)) AS churned
FROM monthly
