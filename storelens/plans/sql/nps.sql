WITH m AS (
    SELECT date_trunc('month', submitted_at)::DATE AS month, touchpoint, count(*) AS responses,
           100.0 * (count_if(score >= 9) - count_if(score <= 6)) / count(*) AS nps
    FROM survey_responses
    WHERE survey = 'nps' AND submitted_at IS NOT NULL AND score BETWEEN 0 AND 10
    GROUP BY 1, 2
)
SELECT m.month, m.touchpoint, m.responses, m.nps,
       CASE WHEN m.nps < 0 THEN 'poor' WHEN m.nps < 30 THEN 'good' WHEN m.nps < 50 THEN 'great'
            WHEN m.nps < 70 THEN 'excellent' ELSE 'world_class' END AS band,
       m.nps - p.nps AS change
FROM m LEFT JOIN m p ON p.touchpoint = m.touchpoint AND p.month = (m.month - INTERVAL 1 MONTH)::DATE
