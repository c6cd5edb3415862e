-- needs: store_facts
SELECT day, coalesce(sum(visits), 0)::BIGINT AS visits, coalesce(sum(net_sales_transactions), 0)::BIGINT AS transactions,
       coalesce(sum(net_sales_amount), 0)::DOUBLE AS revenue,
       CASE WHEN sum(visits) > 0 THEN coalesce(sum(net_sales_transactions), 0) * 1.0 / sum(visits) ELSE 0 END AS cr,
       CASE WHEN sum(net_sales_transactions) > 0 THEN coalesce(sum(net_sales_amount), 0) / sum(net_sales_transactions) ELSE 0 END AS atv
FROM open_facts, anchor
WHERE day BETWEEN a - 29 AND a
GROUP BY day
