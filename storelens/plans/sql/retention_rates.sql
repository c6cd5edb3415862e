-- needs: mrr_months
SELECT month, CAST(opening_mrr AS DECIMAL(24, 2)) AS opening_mrr, opening_customers,
       CASE WHEN opening_customers > 0 THEN lost_customers * 1.0 / opening_customers END AS customer_churn,
       CASE WHEN opening_mrr <> 0 THEN churned::DOUBLE / opening_mrr::DOUBLE END AS revenue_churn,
       CASE WHEN opening_mrr <> 0 THEN (opening_mrr + expansion - contraction - churned)::DOUBLE / opening_mrr::DOUBLE END AS nrr,
       CASE WHEN opening_mrr <> 0 THEN (opening_mrr - contraction - churned)::DOUBLE / opening_mrr::DOUBLE END AS grr
FROM (
    SELECT *, lag(mrr) OVER (ORDER BY month) AS opening_mrr, lag(customers) OVER (ORDER BY month) AS opening_customers
    FROM monthly
)
WHERE opening_mrr IS NOT NULL
