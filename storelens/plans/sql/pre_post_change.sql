WITH valid AS (
    SELECT * FROM survey_responses
    WHERE submitted_at IS NOT NULL AND shopper_id IS NOT NULL
      AND score BETWEEN (CASE WHEN survey = 'nps' THEN 0 ELSE 1 END) AND (CASE WHEN survey = 'nps' THEN 10 ELSE 5 END)
),
per AS (
    SELECT survey, shopper_id, count(*) AS n,
           arg_min(score, (submitted_at, response_id)) AS first, arg_max(score, (submitted_at, response_id)) AS last
    FROM valid GROUP BY 1, 2
)
SELECT survey, count(*) AS respondents, avg(last - first) AS mean_change, avg(CASE WHEN last > first THEN 1.0 ELSE 0.0 END) AS improved_share
FROM per WHERE n >= 2 GROUP BY survey
