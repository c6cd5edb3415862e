-- needs: store_facts, week_changes
SELECT side, CAST(position AS INTEGER) AS position, store_name, store_type, tier, cw_revenue, lw_revenue, revenue_delta,
       cw_visits, lw_visits, cw_transactions, lw_transactions
FROM (
    SELECT *, CASE WHEN revenue_delta > 0 THEN 'growth' ELSE 'decline' END AS side,
           row_number() OVER (PARTITION BY revenue_delta > 0 ORDER BY abs(revenue_delta) DESC, store_name, store_type, tier) AS position
    FROM week_changes WHERE revenue_delta <> 0
) WHERE position <= 5
