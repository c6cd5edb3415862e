-- Per (name, type, tier) this week against the whole prior week of the same store name (a CTE).
week_changes AS (
    SELECT cw.store_name, cw.store_type, cw.tier, cw.revenue AS cw_revenue, coalesce(lw.revenue, 0)::DOUBLE AS lw_revenue,
           cw.revenue - coalesce(lw.revenue, 0) AS revenue_delta,
           cw.visits AS cw_visits, coalesce(lw.visits, 0)::BIGINT AS lw_visits,
           cw.transactions AS cw_transactions, coalesce(lw.transactions, 0)::BIGINT AS lw_transactions
    FROM (
        SELECT store_name, store_type, tier, sum(net_sales_amount)::DOUBLE AS revenue, sum(visits)::BIGINT AS visits,
               sum(net_sales_transactions)::BIGINT AS transactions
        FROM open_facts, anchor WHERE day BETWEEN cw_start AND a GROUP BY ALL
    ) cw
    LEFT JOIN (
        SELECT store_name, sum(net_sales_amount)::DOUBLE AS revenue, sum(visits)::BIGINT AS visits,
               sum(net_sales_transactions)::BIGINT AS transactions
        FROM open_facts, anchor WHERE day BETWEEN lw_start AND lw_end GROUP BY ALL
    ) lw USING (store_name)
)
