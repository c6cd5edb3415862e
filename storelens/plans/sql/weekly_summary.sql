-- needs: store_facts, week_changes
SELECT cw_start, cw_end, lw_start, lw_end, lw_visits, lw_transactions, lw_revenue,
       CASE WHEN lw_visits > 0 THEN lw_transactions * 1.0 / lw_visits ELSE 0 END AS lw_cr,
       CASE WHEN lw_transactions > 0 THEN lw_revenue / lw_transactions ELSE 0 END AS lw_atv,
       growth_count, decline_count
FROM (
    SELECT cw_start, a AS cw_end, lw_start, lw_end,
           (SELECT coalesce(sum(visits), 0)::BIGINT FROM open_facts, anchor WHERE day BETWEEN lw_start AND lw_end) AS lw_visits,
           (SELECT coalesce(sum(net_sales_transactions), 0)::BIGINT FROM open_facts, anchor WHERE day BETWEEN lw_start AND lw_end) AS lw_transactions,
           (SELECT coalesce(sum(net_sales_amount), 0)::DOUBLE FROM open_facts, anchor WHERE day BETWEEN lw_start AND lw_end) AS lw_revenue,
           (SELECT count(*) FROM week_changes WHERE revenue_delta > 0) AS growth_count,
           (SELECT count(*) FROM week_changes WHERE revenue_delta < 0) AS decline_count
    FROM anchor
)
