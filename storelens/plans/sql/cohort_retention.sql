-- needs: completed_purchases
, c AS (
    SELECT DISTINCT shopper_id, date_trunc('month', ordered_at)::DATE AS month FROM completed WHERE shopper_id IS NOT NULL
),
first AS (SELECT shopper_id, min(month) AS cohort FROM c GROUP BY shopper_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
ages AS (SELECT cohort, cohort_size, CAST(unnest(range(0, 7)) AS INTEGER) AS age FROM sizes),
act AS (
    SELECT f.cohort, CAST(datediff('month', f.cohort, c.month) AS INTEGER) AS age, count(DISTINCT c.shopper_id) AS active
    FROM c JOIN first f USING (shopper_id) GROUP BY 1, 2
)
SELECT a.cohort, a.age, a.cohort_size, coalesce(act.active, 0) AS active, coalesce(act.active, 0) * 1.0 / a.cohort_size AS share
FROM ages a LEFT JOIN act USING (cohort, age)
WHERE date_add(a.cohort, to_months(a.age)) <= (SELECT max(month) FROM c)
