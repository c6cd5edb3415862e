-- needs: store_facts
SELECT year_offset, store_name, store_type, tier, visits, transactions, revenue, cr, atv, upt,
       interaction_rate, greeting_rate,
       CAST(row_number() OVER (PARTITION BY year_offset ORDER BY revenue DESC NULLS LAST, store_name, store_type, tier) AS INTEGER) AS rank
FROM (
    SELECT y.year_offset, store_name, store_type, tier,
           sum(visits)::BIGINT AS visits, sum(net_sales_transactions)::BIGINT AS transactions,
           sum(net_sales_amount)::DOUBLE AS revenue,
           CASE WHEN sum(visits) > 0 THEN sum(net_sales_transactions) * 1.0 / sum(visits) ELSE 0 END AS cr,
           CASE WHEN sum(net_sales_transactions) > 0 THEN sum(net_sales_amount) / sum(net_sales_transactions) ELSE 0 END AS atv,
           CASE WHEN sum(net_sales_transactions) > 0 THEN sum(net_sales_items) * 1.0 / sum(net_sales_transactions) ELSE 0 END AS upt,
           avg(interaction_rate) AS interaction_rate, avg(greeting_rate) AS greeting_rate
    FROM open_facts, anchor,
         (SELECT 0 AS year_offset UNION ALL SELECT 1) y
    WHERE (y.year_offset = 0 AND day BETWEEN cw_start AND a) OR (y.year_offset = 1 AND day BETWEEN cw_start_ly AND a_ly)
    GROUP BY y.year_offset, store_name, store_type, tier
)
