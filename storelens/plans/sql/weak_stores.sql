-- needs: store_facts, week_store_kpis
SELECT CAST(row_number() OVER (ORDER BY coalesce(revenue, 0), store_name, store_type, tier) AS INTEGER) AS position,
       store_name, store_type, tier, revenue, visits, CASE WHEN len(r) = 0 THEN ['traffic'] ELSE r END AS issues
FROM (
    SELECT *,
           list_filter([
               CASE WHEN coalesce(cr, 0) <> 0 AND peer_cr <> 0 AND cr < 0.85 * peer_cr THEN 'cr' END,
               CASE WHEN coalesce(atv, 0) <> 0 AND peer_atv <> 0 AND atv < 0.85 * peer_atv THEN 'atv' END,
               CASE WHEN coalesce(upt, 0) <> 0 AND peer_upt <> 0 AND upt < 0.85 * peer_upt THEN 'upt' END,
               CASE WHEN coalesce(greeting_rate, 0) <> 0 AND greeting_rate < 0.5 THEN 'greeting' END,
               CASE WHEN coalesce(interaction_rate, 0) <> 0 AND interaction_rate < 0.3 THEN 'interaction' END
           ], lambda x: x IS NOT NULL) AS r
    FROM week WHERE visits > 50
)
QUALIFY position <= 5
