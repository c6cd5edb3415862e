SELECT date_trunc('month', submitted_at)::DATE AS month, touchpoint, count(*) AS responses,
       count_if(score >= 4) * 1.0 / count(*) AS csat, count_if(score >= 4) * 1.0 / count(*) < 0.8 AS below_target
FROM survey_responses
WHERE survey = 'csat' AND submitted_at IS NOT NULL AND score BETWEEN 1 AND 5
GROUP BY 1, 2
