WITH valid AS (
    SELECT survey, score FROM survey_responses
    WHERE submitted_at IS NOT NULL
      AND score BETWEEN (CASE WHEN survey = 'nps' THEN 0 ELSE 1 END) AND (CASE WHEN survey = 'nps' THEN 10 ELSE 5 END)
),
dist AS (
    SELECT survey, map(list(score ORDER BY score), list(n ORDER BY score)) AS distribution
    FROM (SELECT survey, score, count(*) AS n FROM valid GROUP BY 1, 2) GROUP BY survey
),
stats AS (
    SELECT survey, avg(score) AS mean, CAST(quantile_disc(score, 0.5) AS INTEGER) AS median FROM valid GROUP BY survey
),
counts AS (
    SELECT survey, count(*) AS invited, count(submitted_at) AS responded FROM survey_responses GROUP BY survey
)
SELECT c.survey, c.invited, c.responded, c.responded * 1.0 / c.invited AS rate,
       c.responded * 1.0 / c.invited < 0.2 AS low_response, s.mean, s.median, d.distribution
FROM counts c LEFT JOIN stats s USING (survey) LEFT JOIN dist d USING (survey)
