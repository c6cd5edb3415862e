-- needs: store_facts
SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS group_value, count(*) AS rows, min(day) AS first_day,
       max(day) AS last_day, count(DISTINCT store_id) AS stores FROM facts
UNION ALL
SELECT 'store_type', store_type, count(*), min(day), max(day), count(DISTINCT store_id) FROM facts GROUP BY store_type
UNION ALL
SELECT 'tier', tier, count(*), min(day), max(day), count(DISTINCT store_id) FROM facts GROUP BY tier
