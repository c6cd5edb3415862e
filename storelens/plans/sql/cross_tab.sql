WITH r AS (
    SELECT coalesce(s.segment, 'unknown') AS segment, r.score
    FROM survey_responses r LEFT JOIN shoppers s ON s.shopper_id = r.shopper_id
    WHERE r.survey = 'csat' AND r.submitted_at IS NOT NULL AND r.score BETWEEN 1 AND 5
)
SELECT segment, score, count, count * 1.0 / total AS share, total < 30 AS small_group
FROM (
    SELECT segment, score, count(*) AS count, sum(count(*)) OVER (PARTITION BY segment) AS total
    FROM r GROUP BY 1, 2
)
