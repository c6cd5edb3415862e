-- needs: store_facts, week_store_kpis
, weak AS (
    SELECT *, list_filter([
               CASE WHEN cr <> 0 AND peer_cr <> 0 AND cr < 0.85 * peer_cr THEN 'cr' END,
               CASE WHEN atv <> 0 AND peer_atv <> 0 AND atv < 0.85 * peer_atv THEN 'atv' END,
               CASE WHEN upt <> 0 AND peer_upt <> 0 AND upt < 0.85 * peer_upt THEN 'upt' END,
               CASE WHEN greeting_rate <> 0 AND greeting_rate < 0.5 THEN 'greeting' END,
               CASE WHEN interaction_rate <> 0 AND interaction_rate < 0.3 THEN 'interaction' END
           ], lambda x: x IS NOT NULL) AS issues
    FROM week WHERE visits > 50
    QUALIFY row_number() OVER (ORDER BY coalesce(revenue, 0), store_name, store_type, tier) <= 5
),
actions AS (SELECT *, unnest(CASE WHEN len(issues) = 0 THEN ['traffic'] ELSE issues END) AS issue FROM weak)
SELECT cw_start AS week_start, store_name, store_type, tier, issue,
       CAST(CASE issue WHEN 'cr' THEN cr WHEN 'atv' THEN atv WHEN 'upt' THEN upt WHEN 'greeting' THEN greeting_rate
                       WHEN 'interaction' THEN interaction_rate ELSE visits END AS DOUBLE) AS current,
       CASE issue WHEN 'cr' THEN peer_cr * 1.05 WHEN 'atv' THEN peer_atv * 1.03 WHEN 'upt' THEN peer_upt * 1.03
                  WHEN 'interaction' THEN 0.5 END AS target
FROM actions, anchor
