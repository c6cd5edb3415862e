-- needs: completed_purchases
, p AS (SELECT * FROM completed WHERE shopper_id IS NOT NULL),
a AS (SELECT max(ordered_at::DATE) AS as_of FROM p),
per AS (
    SELECT shopper_id, CAST(datediff('day', max(ordered_at::DATE), as_of) AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(24, 2)) AS monetary
    FROM p, a WHERE ordered_at::DATE <= as_of GROUP BY shopper_id, as_of
),
ord AS (SELECT monetary, row_number() OVER (ORDER BY monetary) AS i, count(*) OVER () AS n FROM per),
cuts AS (SELECT list(monetary ORDER BY k) AS c FROM (
    SELECT k, (SELECT monetary FROM ord WHERE i = ceil(k * n / 5.0)) AS monetary FROM (SELECT DISTINCT n FROM ord), range(1, 5) r(k)
)),
s AS (
    SELECT per.*,
           CAST(CASE WHEN recency_days < 7 THEN 5 WHEN recency_days < 30 THEN 4 WHEN recency_days < 90 THEN 3
                     WHEN recency_days < 180 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
           CAST(CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 6 THEN 4 WHEN frequency >= 3 THEN 3
                     WHEN frequency >= 2 THEN 2 ELSE 1 END AS INTEGER) AS f_score,
           CAST(1 + len(list_filter(c, lambda x: x <= monetary)) AS INTEGER) AS m_score
    FROM per, cuts
)
SELECT shopper_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champions'
            WHEN f_score >= 4 THEN 'loyal'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
            WHEN r_score >= 4 AND f_score = 1 THEN 'new'
            WHEN r_score <= 2 THEN 'hibernating' ELSE 'other' END AS segment
FROM s
