-- needs: store_facts, week_store_kpis
SELECT store_name, store_type, tier, 'low_cr' AS flag, cr AS value
FROM ranked WHERE year_offset = 0 AND cr < 0.15 AND visits > 0
UNION ALL
SELECT c.store_name, c.store_type, c.tier, 'traffic_down', (c.visits - l.visits) * 1.0 / l.visits
FROM ranked c JOIN ranked l ON l.year_offset = 1 AND l.store_name = c.store_name
WHERE c.year_offset = 0 AND l.visits > 0 AND (c.visits - l.visits) * 1.0 / l.visits < -0.05
