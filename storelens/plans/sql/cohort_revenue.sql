-- needs: completed_purchases
, c AS (
    SELECT shopper_id, date_trunc('month', ordered_at)::DATE AS month, total_amount
    FROM completed WHERE shopper_id IS NOT NULL
),
first AS (SELECT shopper_id, min(month) AS cohort FROM c GROUP BY shopper_id),
ages AS (
    SELECT cohort, CAST(unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM c)) + 1)) AS INTEGER) AS age
    FROM (SELECT DISTINCT cohort FROM first)
),
rev AS (
    SELECT f.cohort, CAST(datediff('month', f.cohort, c.month) AS INTEGER) AS age, sum(c.total_amount) AS revenue
    FROM c JOIN first f USING (shopper_id) GROUP BY 1, 2
)
SELECT a.cohort, a.age, CAST(coalesce(r.revenue, 0) AS DECIMAL(24, 2)) AS revenue,
       CAST(sum(coalesce(r.revenue, 0)) OVER (PARTITION BY a.cohort ORDER BY a.age) AS DECIMAL(24, 2)) AS cumulative
FROM ages a LEFT JOIN rev r USING (cohort, age)
